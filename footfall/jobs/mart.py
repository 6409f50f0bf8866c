"""Load the client data mart from its four sources."""

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import mart, pivots
from footfall.operators.logs import extract_mart_visits
from footfall.scratch import materialize, scratch_scope
from footfall.session import temporary_setting
from footfall.sources.files import read_web_logs
from footfall.sources.stores import Source, Target


@dataclass(frozen=True)
class MartSources:
    """Mart inputs: typically a key-value store, search index, database table and JSONL directory."""

    clients: Source
    shop_visits: Source
    domain_cats: Source
    web_logs_path: str


@scratch_scope()
def load_client_mart(
    spark: SparkSession,
    sources: MartSources,
    target: Target,
    before_ms: int | None = None,
) -> None:
    """Build the mart and overwrite the rows of `target`.

    Existing target columns are preserved, and a column is added for each new category. If
    `before_ms` is set, only activity before that timestamp is included.
    """
    shop_visits = sources.shop_visits.read(spark)
    web_visits = extract_mart_visits(read_web_logs(spark, sources.web_logs_path))
    if before_ms is not None:
        shop_visits = shop_visits.filter(F.col("ts_ms") < before_ms)
        web_visits = web_visits.filter(F.col("ts_ms") < before_ms)
    cells = mart.build_activity_cells(
        shop_visits, web_visits, sources.domain_cats.read(spark)
    )
    with case_sensitive_columns(spark):
        existing_columns = mart.get_count_columns(target.definition(spark).names)
        target.replace_rows(
            mart.build_mart(sources.clients.read(spark), cells, keep=existing_columns)
        )


def read_mart_cells(spark: SparkSession, table: Source) -> DataFrame:
    """Unpivot the mart to one row per client and count column: profile columns, column_name, n."""
    with case_sensitive_columns(spark):
        wide_df = table.read(spark)
        count_columns = mart.get_count_columns(wide_df.columns)
        packed_df = pivots.pack_columns(wide_df, count_columns, "counts")
        # Column names that differ only by case resolve only while case sensitivity is enabled.
        if len({name.lower() for name in count_columns}) < len(count_columns):
            packed_df = materialize(packed_df, "mart-copy")
    return pivots.unpivot_array(packed_df, count_columns, "counts")


def case_sensitive_columns(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable case sensitivity, as site categories like 'Jobs' and 'jobs' are distinct."""
    return temporary_setting(spark, "spark.sql.caseSensitive", "true")
