"""Hourly shop metrics, shared by the streaming job and the batch backfill."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators.events import offset_slice, filter_timestamped_events
from footfall.operators.ordering import with_preceding_aggregates
from footfall.sources.schemas import BUY

METRICS_SCHEMA = "start_ts bigint, end_ts bigint, revenue double, visitors bigint, purchases bigint, aov double"
ALLOWED_LATENESS_MINUTES = (0, 10, 60, 360, 1440)


def is_buy() -> Column:
    """Return whether the event is a purchase."""
    return F.col("event_type") == BUY


def event_revenue() -> Column:
    """Return the event's revenue: its price if it is a purchase with a price, otherwise 0."""
    return F.coalesce(F.when(is_buy(), F.col("price")), F.lit(0.0))


def compute_hourly_metrics(
    timestamped_events: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Compute revenue, visitors, purchases and average order value per UTC hour with events.

    `visitors` counts events with a uid, not distinct users. `revenue` is null for hours containing
    only purchases without a price, and `aov` is null for hours with no purchases.
    """
    window_start = times.hour_start(F.col("event_ms")).alias("start_ts")
    totals = timestamped_events.groupBy(*extra_keys, window_start).agg(
        F.sum(F.when(is_buy(), F.col("price")).otherwise(0.0)).alias("revenue"),
        F.count("uid").alias("visitors"),
        F.count_if(is_buy()).alias("purchases"),
    )
    return totals.select(
        "start_ts",
        (F.col("start_ts") + times.HOUR_SECONDS).alias("end_ts"),
        "revenue",
        "visitors",
        "purchases",
        F.try_divide("revenue", "purchases").alias("aov"),
    )


def to_json_message(df: DataFrame) -> Column:
    """Serialize each row as a JSON object, omitting null fields."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "true"})


def build_corrections(
    expected_metrics: DataFrame, live_metrics: DataFrame
) -> DataFrame:
    """Return hours that are missing or incorrect in the live feed, each with a correction message.

    Revenue can differ due to rounding, so only the counts and whether revenue is null are compared.
    """
    metric_cols = ("revenue", "visitors", "purchases")
    live_cols = [f"live_{name}" for name in metric_cols]
    live = live_metrics.select("start_ts", *metric_cols).toDF("start_ts", *live_cols)
    expected = expected_metrics.withColumn("message", to_json_message(expected_metrics))
    joined = expected.join(live, "start_ts", "left")
    is_match = (
        F.col("visitors").eqNullSafe(F.col("live_visitors"))
        & F.col("purchases").eqNullSafe(F.col("live_purchases"))
        & (F.isnull("revenue") == F.isnull("live_revenue"))
    )
    return joined.filter(~is_match).select(
        "start_ts", "end_ts", *live_cols, *metric_cols, "aov", "message"
    )


def compute_lateness_profile(
    events: DataFrame,
    allowed_lateness_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """Compute the events and revenue dropped per topic partition at each allowed lateness.

    An event is late if its hour ended at least the allowed lateness before the maximum event time
    at any lower offset. Each partition is processed in offset ranges rather than in a single task.
    """
    arrivals = with_preceding_aggregates(
        filter_timestamped_events(events).select(
            "msg_partition", "msg_offset", "event_ms", event_revenue().alias("takings")
        ),
        group_by=["msg_partition"],
        order_by=["msg_offset"],
        slice_by=offset_slice(),
        maxima={"newest_ms": F.col("event_ms")},
    )
    hour_end_ms = (
        times.period_index(F.col("event_ms"), times.HOUR_MS) + 1
    ) * times.HOUR_MS

    def aggregate_late_events(minutes: int) -> Column:
        is_late = F.col("newest_ms") - hour_end_ms >= minutes * times.MINUTE_MS
        return F.struct(
            F.lit(minutes).alias("allowance_minutes"),
            F.count("*").alias("events"),
            F.count_if(is_late).alias("late_events"),
            F.sum(F.when(is_late, F.col("takings")).otherwise(0.0)).alias(
                "late_revenue"
            ),
        )

    per_partition = arrivals.groupBy("msg_partition").agg(
        F.array(*map(aggregate_late_events, allowed_lateness_minutes)).alias("losses")
    )
    return per_partition.select("msg_partition", F.inline("losses"))
