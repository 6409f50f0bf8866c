"""Sessionization based on an inactivity gap.

Time is bucketed into slots as long as the gap. A slot cannot contain a session boundary, so its
events are pre-aggregated into one span with a plain groupBy. Only the spans are sorted, and each
user has at most one per slot, regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators.filters import filter_not_null
from footfall.operators.joins import shuffle_join
from footfall.scratch import materialize

SESSION_GAP_MS = 30 * times.MINUTE_MS


def aggregate_slot_spans(
    events: DataFrame,
    group_by: Sequence[str],
    time_col: str,
    gap_ms: int,
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate timestamped events by group and `slot` into start_ms, end_ms and `agg_exprs`."""
    slot = times.period_index(F.col(time_col), gap_ms).alias("slot")
    bounds = F.min(time_col).alias("start_ms"), F.max(time_col).alias("end_ms")
    return events.groupBy(*group_by, slot).agg(*bounds, *agg_exprs)


def span_bounds() -> tuple[Column, Column]:
    """Return aggregates for the earliest start and latest end of a group of spans."""
    return F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")


def assign_session_numbers(
    spans: DataFrame, group_by: Sequence[str], gap_ms: int
) -> DataFrame:
    """Add a 1-based `session_no` and an `opens` flag marking each session's first span.

    Spans may overlap. A gap of exactly `gap_ms` does not end a session.
    """
    window = Window.partitionBy(*group_by).orderBy("start_ms")
    prev_max_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.col("start_ms") - prev_max_end > gap_ms, F.lit(True)
    )
    session_no = F.count_if("opens").over(window).cast("int")
    return spans.withColumn("opens", is_session_start).withColumn(
        "session_no", session_no
    )


def sessionize_visits(visits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return each user's web sessions with visit count, distinct domain count and entry domain."""
    valid_visits = filter_not_null(visits, "uid", "ts_ms")
    domain_spans = aggregate_slot_spans(
        valid_visits, ["uid", "domain"], "ts_ms", gap_ms, F.count("*").alias("n")
    )
    domain_spans = materialize(domain_spans, "stays")
    slots = assign_session_numbers(
        domain_spans.groupBy("uid", "slot").agg(*span_bounds()), ["uid"], gap_ms
    )

    entry_sort_key = F.when(F.col("domain").isNotNull(), F.struct("start_ms", "domain"))
    return (
        shuffle_join(
            domain_spans, slots.select("uid", "slot", "session_no"), ["uid", "slot"]
        )
        .groupBy("uid", "session_no", "domain")
        .agg(*span_bounds(), F.sum("n").alias("n"))
        .groupBy("uid", "session_no")
        .agg(
            *span_bounds(),
            F.sum("n").alias("visits"),
            F.count("domain").alias("domains"),
            F.min(entry_sort_key)["domain"].alias("entry_domain"),
        )
    )
