"""Ingest events from the shop topic into the event lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.events import (
    decode_events,
    build_landing_datasets,
    build_landing_rows,
)
from footfall.operators.filters import filter_event_types
from footfall.operators.joins import shuffle_join
from footfall.scratch import materialize, scratch_scope
from footfall.sources.lake import EventLake
from footfall.sources.schemas import LANDED_EVENT_TYPES, RECORD_KEY
from footfall.sources.topics import (
    EARLIEST,
    OffsetRange,
    StartOffsets,
    Topic,
    lookup_partition_offset,
    offset_spans,
)

UNDATED = "none"


def land_events(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    start: StartOffsets = EARLIEST,
    keep_other_days: bool = False,
    skip_if_empty: bool = False,
) -> dict[int, OffsetRange]:
    """Write buy and view events from `start` onwards as two date-partitioned JSON datasets.

    Both datasets are fully overwritten unless `keep_other_days` is set, in which case only the
    partitions that receive events are. End offsets are captured up front and returned, so both
    datasets cover the same records even while producers keep writing. With `skip_if_empty`, a run
    with no records leaves the lake unchanged.
    """
    records = topic.read(spark, start)
    offset_ranges = offset_spans(records)
    if skip_if_empty and not offset_ranges:
        return offset_ranges
    if start != EARLIEST:
        records = _add_file_pruning_filter(records, offset_ranges)
    end_offset = lookup_partition_offset(
        {partition: offsets.last_offset for partition, offsets in offset_ranges.items()}
    )
    datasets = build_landing_datasets(records.filter(F.col("msg_offset") <= end_offset))
    lake = EventLake(output_path)
    if keep_other_days:
        lake.replace_days(datasets)
    else:
        lake.replace(datasets)
    return offset_ranges


def _add_file_pruning_filter(
    records: DataFrame, offset_ranges: dict[int, OffsetRange]
) -> DataFrame:
    """Add a broker timestamp lower bound that prunes files but keeps all of `offset_ranges`.

    Offsets are a poor pruning predicate: old offsets in a high-volume partition exceed new offsets
    in a low-volume one.
    """
    start_times_ms = [
        offsets.since_ms
        for offsets in offset_ranges.values()
        if offsets.since_ms is not None
    ]
    if not start_times_ms:
        return records
    broker_ts = F.col("broker_ts")
    return records.filter(
        broker_ts.isNull()
        | (broker_ts >= F.timestamp_millis(F.lit(min(start_times_ms))))
    )


@scratch_scope()
def merge_events(
    spark: SparkSession, topic: Topic, output_path: str, start: StartOffsets = EARLIEST
) -> None:
    """Append new buy and view events, including late arrivals, to their date partitions.

    Records already in the lake are skipped, so the job is idempotent and can be resumed. Only the
    partitions that receive events are read, and no existing file is rewritten or deleted.
    """
    events = materialize(
        build_landing_rows(decode_events(topic.read(spark, start))), "landing"
    )
    lake = EventLake(output_path)
    if lake.exists(spark):
        partition_date = F.coalesce("p_date", F.lit(UNDATED))
        affected_dates = events.agg(F.collect_set(partition_date)).first()[0]
        existing_keys = (
            lake.read(spark)
            .filter(partition_date.isin(affected_dates))
            .select(*RECORD_KEY)
        )
        new_events = shuffle_join(events, existing_keys, list(RECORD_KEY), "left_anti")
        events = materialize(new_events, "new-events")
    lake.append(
        {
            event_type: filter_event_types(events, event_type)
            for event_type in LANDED_EVENT_TYPES
        }
    )


def summarise_partitions(spark: SparkSession, output_path: str) -> DataFrame:
    """Count events and distinct users per partition, reporting a null date as 'none'."""
    partition_date = F.coalesce("p_date", F.lit(UNDATED)).alias("p_date")
    return (
        EventLake(output_path)
        .read(spark)
        .groupBy("event_type", partition_date)
        .agg(F.count("*").alias("events"), F.count_distinct("uid").alias("users"))
    )
