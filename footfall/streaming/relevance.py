"""Daily rankings of a segment's most relevant domains, updated as log files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.operators import relevance
from footfall.operators.filters import filter_not_null, with_column_no_pushdown
from footfall.operators.logs import to_unit_counts, clean_logs
from footfall.scratch import materialize
from footfall.sources.files import stream_raw_logs
from footfall.sources.stores import Source
from footfall.streaming.schedule import StreamConfig
from footfall.streaming.tables import CounterTable, UpsertTable


def traffic_table(path: str) -> CounterTable:
    """Return the table of visit counts by day and domain used to compute the rankings."""
    schema = "visit_day date, domain string, segment_visits bigint, visits bigint"
    return CounterTable(f"{path}/traffic", schema, ["visit_day", "domain"])


def ranking_table(path: str) -> UpsertTable:
    """Return the table of rankings written by `track_daily_relevance`."""
    schema = (
        "visit_day date, place int, domain string, segment_visits bigint, rel double"
    )
    return UpsertTable(f"{path}/ranking", schema, ["visit_day", "place"])


def track_daily_relevance(
    spark: SparkSession,
    logs_path: str,
    segment_docs: Source,
    path: str,
    schedule: StreamConfig,
    limit: int = relevance.REPORT_LIMIT,
) -> StreamingQuery:
    """Add each micro-batch of log files to the daily counts and rerank the affected days."""
    traffic = traffic_table(path)
    ranking = ranking_table(path)
    visit_day = times.utc_day(times.epoch_ms(F.col("ts")))
    visits = with_column_no_pushdown(
        clean_logs(stream_raw_logs(spark, logs_path)), "visit_day", visit_day
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_spark = batch_df.sparkSession
        members = relevance.extract_segment_members(segment_docs.read(batch_spark))
        new_traffic = relevance.aggregate_weighted_traffic(
            to_unit_counts(batch_df, "visit_day"), members, "visit_day"
        )
        new_traffic = materialize(new_traffic, "new-traffic")
        traffic.add(new_traffic, batch_id)
        affected_days = new_traffic.agg(F.collect_set("visit_day")).first()[0]
        daily_traffic = materialize(
            traffic.read(batch_spark, where=F.col("visit_day").isin(affected_days)),
            "days",
        )
        ranking.upsert(
            relevance.rank_domains(daily_traffic, ["visit_day"], limit), batch_id
        )

    return schedule.for_each_batch(
        filter_not_null(visits, "visit_day").drop("ts"), process_batch
    )
