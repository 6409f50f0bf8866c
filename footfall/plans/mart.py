"""Query plans for the client mart and its components."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import utc_ms
from footfall.jobs.mart import MartSources, load_client_mart, read_mart_cells
from footfall.operators import mart
from footfall.operators.filters import filter_not_null
from footfall.plans import inputs, sql
from footfall.scratch import materialize, create_workspace
from footfall.sources.stores import ParquetTable
from footfall.sources.tables import read_table

_ACTIVITY = f"""{sql.WEB_VISITS}, {sql.CLIENTS},
activity AS (
    SELECT uid, ts_ms, 'shop_' || {sql.slug("category")} AS column_name
    FROM shop_visits WHERE category NOT NULL
    UNION ALL
    SELECT uid, ts_ms, 'web_' || category
    FROM web_visits JOIN domain_cats ON mart_domain = domain WHERE category NOT NULL
)"""


def _counts_sql(prefix: str) -> str:
    return f"""
WITH {_ACTIVITY}
SELECT uid, column_name, count(*) AS n FROM activity
WHERE uid NOT NULL AND starts_with(column_name, '{prefix}') GROUP BY ALL"""


def _mart_cells_sql(condition: str = "true") -> str:
    return f"""(
    WITH counts AS (
        SELECT uid, column_name, count(*) AS n FROM activity WHERE {condition} GROUP BY ALL
    )
    SELECT uid, gender, age_cat, column_name,
        CASE WHEN count(n) OVER (PARTITION BY uid) > 0 THEN coalesce(n, 0) END AS n
    FROM (SELECT *, unnest((SELECT list(DISTINCT column_name) FROM counts)) AS column_name
          FROM clients)
    LEFT JOIN counts USING (uid, column_name)
)"""


def _prepare_sources(spark: SparkSession, data_dir: str) -> MartSources:
    return inputs.build_mart_sources(
        data_dir, inputs.export_as_json(spark, data_dir, "web_logs")
    )


def client_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client profiles with age replaced by an age band."""
    return mart.with_age_bands(read_table(spark, data_dir, "client_profiles"))


CLIENT_AGE_BANDS_SQL = f"WITH {sql.CLIENTS} SELECT * FROM clients"


def shop_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop events per category for each non-null uid, including non-clients."""
    return mart.count_shop_cells(
        filter_not_null(read_table(spark, data_dir, "shop_visits"), "uid")
    )


SHOP_CATEGORY_COUNTS_SQL = _counts_sql("shop_")


def web_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count web visits per site category for each non-null uid, including non-clients."""
    visits = filter_not_null(inputs.load_mart_visits(spark, data_dir), "uid")
    return mart.count_web_cells(visits, read_table(spark, data_dir, "domain_cats"))


WEB_CATEGORY_COUNTS_SQL = _counts_sql("web_")


def client_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mart job and unpivot its output to one row per client and count column."""
    table = ParquetTable(create_workspace(spark, "mart"))
    load_client_mart(spark, _prepare_sources(spark, data_dir), table)
    return read_mart_cells(spark, table)


CLIENT_MART_SQL = f"WITH {_ACTIVITY} SELECT * FROM {_mart_cells_sql()}"


def client_mart_refresh(
    spark: SparkSession, data_dir: str, cut: str = inputs.DEFAULT_CUT
) -> DataFrame:
    """Load the mart as of `cut`, run a full refresh and return the cells that increased."""
    sources = _prepare_sources(spark, data_dir)
    table = ParquetTable(create_workspace(spark, "mart"))
    load_client_mart(spark, sources, table, before_ms=utc_ms(cut))
    before_df = materialize(read_mart_cells(spark, table), "cells-before")
    load_client_mart(spark, sources, table)
    return mart.find_increased_cells(before_df, read_mart_cells(spark, table))


CLIENT_MART_REFRESH_SQL = f"""
WITH {_ACTIVITY}
SELECT uid, column_name, earlier.n AS n_before, later.n
FROM {_mart_cells_sql()} later
LEFT JOIN {_mart_cells_sql(f"ts_ms < {sql.epoch_ms(inputs.DEFAULT_CUT)}")} earlier USING (uid, column_name)
WHERE coalesce(later.n, 0) > coalesce(earlier.n, 0)"""


def mart_demographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mart column's reach and total by gender and age band, with subtotals."""
    cells = mart.build_activity_cells(
        read_table(spark, data_dir, "shop_visits"),
        inputs.load_mart_visits(spark, data_dir),
        read_table(spark, data_dir, "domain_cats"),
    )
    return mart.build_demographic_rollup(
        read_table(spark, data_dir, "client_profiles"), cells
    )


MART_DEMOGRAPHIC_ROLLUP_SQL = f"""
WITH {_ACTIVITY}
SELECT coalesce(g, '(all)') AS gender, coalesce(a, '(all)') AS age_cat, column_name,
    count(*) AS n_clients, count(*) FILTER (n > 0) AS n_active,
    coalesce(sum(n), 0)::BIGINT AS total, n_active / n_clients AS reach
FROM (
    SELECT coalesce(gender, '(unknown)') AS g, coalesce(age_cat, '(unknown)') AS a, column_name, n
    FROM {_mart_cells_sql()}
)
GROUP BY column_name, CUBE (g, a)"""
