"""Streaming metrics aggregated by event-time hour."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.functions.demographics import fill_unknown
from footfall.operators import metrics
from footfall.operators.events import decode_events, filter_timestamped_events
from footfall.operators.joins import lookup_join
from footfall.operators.mart import with_age_bands
from footfall.operators.sketches import approx_distinct_users
from footfall.sources.stores import Source
from footfall.sources.topics import MessageSink, Topic
from footfall.streaming.schedule import (
    StreamConfig,
    to_event_timestamp,
    use_latest_watermark,
    with_event_time,
)
from footfall.streaming.tables import CounterTable, UpsertTable

WATERMARK_DELAY = "1 hour"

_HOURLY_STATE_PARTITIONS = 4


def publish_hourly_metrics(
    spark: SparkSession,
    topic: Topic,
    target: MessageSink,
    schedule: StreamConfig,
    lateness: str = WATERMARK_DELAY,
    max_ahead: str | None = None,
) -> StreamingQuery:
    """Publish each hourly window's running totals as a JSON message whenever they change.

    A window is finalized once event time is `lateness` past its end: its state is evicted and late
    events are dropped. Consumers should keep the latest message per start_ts.

    A single far-future timestamp would advance the watermark and finalize all earlier windows. Set
    `max_ahead` (e.g. '1 day') to skip events more than that far ahead of their broker timestamp,
    leaving them to the backfill.
    """
    events = filter_timestamped_events(decode_events(topic.stream(spark), "broker_ts"))
    if max_ahead is not None:
        max_event_ts = F.col("broker_ts") + F.lit(max_ahead).cast("interval")
        events = events.filter(F.col("event_ms") <= F.unix_millis(max_event_ts))
    # The initial watermark is the epoch, so clamp pre-epoch events to avoid dropping them as late.
    clamped_ms = F.greatest("event_ms", F.lit(0))
    events = events.withColumn(
        "clock", to_event_timestamp(clamped_ms - clamped_ms % times.SECOND_MS)
    )
    hourly_metrics = metrics.compute_hourly_metrics(
        events.withWatermark("clock", lateness), F.window("clock", "1 hour")
    )
    messages = hourly_metrics.select(
        metrics.to_json_message(hourly_metrics).alias("value")
    )
    writer = target.writer(messages).outputMode("update")
    with use_latest_watermark(spark):
        return _with_hourly_state_config(schedule, on_disk=False).start(spark, writer)


def parse_metrics(messages: DataFrame) -> DataFrame:
    """Parse the JSON `value` column and replace it with the six metric fields."""
    parsed = messages.withColumn("value", F.from_json("value", metrics.METRICS_SCHEMA))
    return parsed.select("*", "value.*").drop("value")


def get_latest_metrics(messages: DataFrame) -> DataFrame:
    """Return the latest metrics for each hour by batch_id, as a consumer would see them."""
    updates = parse_metrics(messages)
    metric_cols = [
        name for name in updates.columns if name not in ("batch_id", "start_ts")
    ]
    latest_values = [F.max_by(name, "batch_id").alias(name) for name in metric_cols]
    return updates.groupBy("start_ts").agg(*latest_values)


def unique_visitors_table(path: str) -> UpsertTable:
    """Return the output table of `track_unique_visitors`."""
    schema = (
        "start_ts bigint, visitors bigint, unique_visitors bigint, unique_buyers bigint"
    )
    return UpsertTable(path, schema, ["start_ts"])


def track_unique_visitors(
    spark: SparkSession,
    topic: Topic,
    path: str,
    schedule: StreamConfig,
    lateness: str | None = None,
) -> StreamingQuery:
    """Estimate distinct visitors and buyers per hour, keeping two sketches per window in state."""
    events = with_event_time(decode_events(topic.stream(spark)), lateness)
    hourly_counts = events.groupBy(F.window("event_ts", "1 hour")).agg(
        F.count("uid").alias("visitors"),
        approx_distinct_users().alias("unique_visitors"),
        approx_distinct_users(metrics.is_buy()).alias("unique_buyers"),
    )
    updates = hourly_counts.withColumn("start_ts", F.unix_seconds("window.start"))
    return _with_hourly_state_config(schedule).for_each_batch(
        updates, unique_visitors_table(path).upsert
    )


def demographic_sales_table(path: str) -> CounterTable:
    """Return the output table of `track_demographic_sales`."""
    schema = (
        "start_ts bigint, gender string, age_cat string, "
        "events bigint, purchases bigint, revenue double"
    )
    return CounterTable(path, schema, ["start_ts", "gender", "age_cat"])


def track_demographic_sales(
    spark: SparkSession,
    topic: Topic,
    path: str,
    schedule: StreamConfig,
    clients: Source,
) -> StreamingQuery:
    """Aggregate hourly events, purchases and revenue by gender and age band.

    Each micro-batch is pre-aggregated by user and hour before it is joined to the client profiles.
    Profiles are reloaded for every batch to pick up new clients.
    """
    table = demographic_sales_table(path)
    dimensions = ("gender", "age_cat")
    measures = {
        "events": F.count("*"),
        "purchases": F.count_if(metrics.is_buy()),
        "revenue": F.sum(metrics.event_revenue()),
    }

    def process_batch(events: DataFrame, batch_id: int) -> None:
        user_totals = events.groupBy(
            "uid", times.hour_start(F.col("event_ms")).alias("start_ts")
        ).agg(*[measure.alias(name) for name, measure in measures.items()])
        profiles = with_age_bands(clients.read(events.sparkSession)).select(
            "uid", *dimensions
        )
        demographic_totals = (
            lookup_join(user_totals, profiles, "uid", "left")
            .groupBy(
                "start_ts",
                *[fill_unknown(F.col(name)).alias(name) for name in dimensions]
            )
            .agg(*[F.sum(name).alias(name) for name in measures])
        )
        table.add(demographic_totals, batch_id)

    return schedule.for_each_batch(
        filter_timestamped_events(decode_events(topic.stream(spark))), process_batch
    )


def _with_hourly_state_config(
    schedule: StreamConfig, on_disk: bool = True
) -> StreamConfig:
    """Use few state partitions on any cluster, since each task shuffles only one row per hour."""
    return replace(schedule, partitions=_HOURLY_STATE_PARTITIONS, on_disk=on_disk)
