"""Streaming sessionization for shopping sessions and abandoned-view reminders.

By default an arbitrarily late event can still extend a session or merge two. All sessions are then
retained in Spark's state store, in hash buckets, and each micro-batch updates only the buckets its
events belong to. With a `lateness` watermark delay, only open sessions are retained, and each is
written once, when it closes.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from footfall.functions.times import DAY_MS, LIMIT_MS, period_index
from footfall.operators.events import (
    decode_events,
    filter_item_events,
    filter_timestamped_events,
)
from footfall.operators.filters import filter_not_null
from footfall.operators.metrics import is_buy, event_revenue
from footfall.operators.sessions import SESSION_GAP_MS
from footfall.scratch import materialize
from footfall.session import temporary_setting
from footfall.sources.schemas import RECORD_KEY, VIEW
from footfall.sources.topics import Topic
from footfall.streaming.schedule import (
    StreamConfig,
    to_event_timestamp,
    use_latest_watermark,
)
from footfall.streaming.tables import UpsertTable

REMINDER_DELAY_MS = DAY_MS

# State is keyed by bucket, so a checkpoint can only be resumed with the same bucket count.
STATE_BUCKETS = 1 << 14

_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def sessions_table(path: str) -> UpsertTable:
    """Return the output table of `track_shop_sessions`."""
    schema = (
        "uid string, start_ms bigint, end_ms bigint, "
        "events bigint, views bigint, purchases bigint, revenue double"
    )
    return UpsertTable(path, schema, ["start_ms", "uid"])


def track_shop_sessions(
    spark: SparkSession,
    topic: Topic,
    path: str,
    schedule: StreamConfig,
    lateness: str | None = None,
) -> StreamingQuery:
    """Sessionize events by user. A session ends after more than 30 minutes of inactivity."""
    table = sessions_table(path)

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        table.upsert(
            changes.where("NOT removed"), batch_id, deleted=changes.where("removed")
        )

    events = filter_not_null(decode_events(topic.stream(spark), "broker_ts"), "uid")
    measures = {
        "events": F.lit(1).cast("long"),
        **_build_view_purchase_flags(),
        "revenue": event_revenue(),
    }
    return _track_sessions(
        events, ["uid"], SESSION_GAP_MS, measures, write_batch, schedule, lateness
    )


def item_sessions_table(path: str) -> UpsertTable:
    """Return the table of user-item sessions written by `track_item_spells`, sorted by end time."""
    schema = "uid string, item string, start_ms bigint, end_ms bigint, views bigint, purchases bigint"
    return UpsertTable(f"{path}/spells", schema, ["end_ms", "uid", "item"])


def reminders_table(path: str) -> UpsertTable:
    """Return the table of reminders that `track_item_spells` has issued and not retracted."""
    schema = "uid string, item string, first_ms bigint, last_ms bigint, views bigint"
    return UpsertTable(f"{path}/reminders", schema, ["last_ms", "uid", "item"])


def track_item_spells(
    spark: SparkSession,
    topic: Topic,
    path: str,
    schedule: StreamConfig,
    lateness: str | None = None,
) -> StreamingQuery:
    """Sessionize events by user and item, and issue reminders for abandoned sessions.

    A session ends after a day of inactivity. If it has no purchase, a reminder is due once broker
    time is a day past its end. The reminder is retracted or updated if a late event changes the
    session.
    """
    sessions = item_sessions_table(path)
    reminders = reminders_table(path)
    cutoffs = _reminder_cutoff_table(path)

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        batch_spark = changes.sparkSession
        end_ms = F.col("end_ms")
        prev_cutoff = _read_reminder_cutoff(batch_spark, path, batch_id)
        cutoff_expr = F.greatest(
            F.max("broker_ms") - REMINDER_DELAY_MS, F.lit(prev_cutoff)
        )
        cutoff = changes.agg(cutoff_expr).first()[0]
        upserts = changes.where("NOT removed")
        deletes = changes.where("removed")
        sessions.upsert(upserts, batch_id, deleted=deletes)

        newly_due = sessions.read(
            batch_spark, where=(end_ms >= prev_cutoff) & (end_ms < cutoff)
        )
        due = newly_due.unionByName(
            upserts.where(end_ms < prev_cutoff).select(*sessions.columns)
        )
        reminders.upsert(
            _filter_abandoned_sessions(due),
            batch_id,
            deleted=_filter_abandoned_sessions(deletes.where(end_ms < prev_cutoff)),
        )
        single_row = batch_spark.range(1, numPartitions=1)
        cutoffs.upsert(
            single_row.withColumn("horizon_ms", F.lit(cutoff).cast("long")), batch_id
        )

    events = filter_item_events(decode_events(topic.stream(spark), "broker_ts"))
    key_cols = ["uid", "item"]
    measures = _build_view_purchase_flags()
    return _track_sessions(
        events, key_cols, REMINDER_DELAY_MS, measures, write_batch, schedule, lateness
    )


def read_pending_reminders(spark: SparkSession, path: str) -> DataFrame:
    """Return the reminders that `track_item_spells` will issue unless their sessions change."""
    open_sessions = item_sessions_table(path).read(
        spark, where=F.col("end_ms") >= _read_reminder_cutoff(spark, path)
    )
    return _filter_abandoned_sessions(open_sessions)


def _filter_abandoned_sessions(sessions: DataFrame) -> DataFrame:
    abandoned = sessions.where(F.col("purchases") == 0).drop("purchases")
    return abandoned.withColumnsRenamed({"start_ms": "first_ms", "end_ms": "last_ms"})


def _reminder_cutoff_table(path: str) -> UpsertTable:
    return UpsertTable(f"{path}/horizon", "id bigint, horizon_ms bigint", ["id"])


def _read_reminder_cutoff(
    spark: SparkSession, path: str, before: int | None = None
) -> int:
    """Read the reminder cutoff time. Sessions that ended before it have already been processed."""
    row = _reminder_cutoff_table(path).read(spark, before).first()
    return row["horizon_ms"] if row else -LIMIT_MS


def _build_view_purchase_flags() -> dict[str, Column]:
    flags = {"views": F.col("event_type") == VIEW, "purchases": is_buy()}
    return {name: flag.eqNullSafe(True).cast("long") for name, flag in flags.items()}


def _track_sessions(
    events: DataFrame,
    key_cols: list[str],
    gap_ms: int,
    measures: Mapping[str, Column],
    write_batch: Callable[[DataFrame, int], None],
    schedule: StreamConfig,
    lateness: str | None,
) -> StreamingQuery:
    """Sessionize `events` and pass each micro-batch's session changes to `write_batch`.

    Each change has the key columns, start_ms, end_ms, the summed measures, broker_ms and removed.
    """

    def materialize_and_write(changes: DataFrame, batch_id: int) -> None:
        write_batch(materialize(changes, "changed-spans"), batch_id)

    df = filter_timestamped_events(events).withColumns(
        {**measures, "broker_ms": F.unix_millis("broker_ts")}
    )
    if lateness is None:
        changes = _merge_session_updates(
            _preaggregate_time_buckets(df, key_cols, gap_ms, list(measures)),
            key_cols,
            gap_ms,
        )
        return schedule.for_each_batch(changes, materialize_and_write)
    spark = events.sparkSession
    closed_sessions = _aggregate_closed_sessions(
        df, key_cols, gap_ms, list(measures), lateness
    )
    with temporary_setting(spark, _MERGE_BEFORE_SHUFFLE, "true"), use_latest_watermark(
        spark
    ):
        return schedule.for_each_batch(
            closed_sessions, materialize_and_write, mode="append"
        )


def _aggregate_closed_sessions(
    events: DataFrame,
    key_cols: list[str],
    gap_ms: int,
    measure_cols: list[str],
    lateness: str,
) -> DataFrame:
    """Aggregate sessions closed by the watermark, dropping events that arrive at or behind it."""
    # The initial watermark is the epoch, so shift event time forward to accept pre-epoch events.
    shifted = events.withColumn(
        "clock", to_event_timestamp(F.col("event_ms") + LIMIT_MS // 2)
    )
    # dropDuplicates discards late events, which session_window alone accepts for the gap duration.
    on_time = shifted.withWatermark("clock", lateness).dropDuplicates(
        [*RECORD_KEY, "clock"]
    )
    return on_time.groupBy(
        *key_cols, F.session_window("clock", f"{gap_ms} milliseconds")
    ).agg(
        F.min("event_ms").alias("start_ms"),
        F.max("event_ms").alias("end_ms"),
        *[F.sum(name).alias(name) for name in measure_cols],
        F.max("broker_ms").alias("broker_ms"),
        F.lit(False).alias("removed"),
    )


def _preaggregate_time_buckets(
    events: DataFrame, key_cols: list[str], gap_ms: int, measure_cols: list[str]
) -> DataFrame:
    """Pre-aggregate events map-side into `gap_ms` time buckets, so hot keys shuffle few rows.

    This uses mapInArrow because Spark allows no streaming aggregation before the next stateful step.
    """
    event_ms = F.col("event_ms")
    intervals = events.select(
        *key_cols,
        "broker_ms",
        event_ms.alias("start_ms"),
        event_ms.alias("end_ms"),
        *measure_cols,
    )
    output_cols, aggregations = intervals.columns, [
        ("broker_ms", "max"),
        ("start_ms", "min"),
        ("end_ms", "max"),
    ]
    aggregations += [(name, "sum") for name in measure_cols]

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by([*key_cols, "slot"], use_threads=False)
                .aggregate(aggregations)
            )
            yield from aggregated.drop_columns("slot").rename_columns(
                output_cols
            ).to_batches()

    time_bucket = period_index(F.col("start_ms"), gap_ms)
    return intervals.withColumn("slot", time_bucket).mapInArrow(
        aggregate_batches, intervals.schema
    )


def _merge_session_updates(
    partial_sessions: DataFrame, key_cols: list[str], gap_ms: int
) -> DataFrame:
    """Merge partial sessions into state, emitting new sessions and deletes for those they replace.

    Spark calls Python once per state key, which costs more than merging hundreds of sessions. Keys
    are therefore hashed into buckets, and each call merges a whole bucket. `broker_ms` is the
    bucket's latest broker timestamp in the micro-batch.
    """
    value_schema = partial_sessions.drop(*key_cols, "broker_ms").schema
    output_cols = ["members", "changes", "broker_ms"]

    def merge_bucket(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        # Each interval is a numeric row: index into `bucket_keys`, start, end, then the measures.
        bucket_keys, existing = state.get if state.exists else ("[]", b"")
        key_to_id = {
            tuple(key): key_id for key_id, key in enumerate(json.loads(bucket_keys))
        }
        existing = np.frombuffer(existing).reshape(-1, 1 + len(value_schema))
        blocks, broker_times = [existing], []
        for pdf in pdfs:
            keys = zip(*(pdf[name].tolist() for name in key_cols))
            key_ids = [key_to_id.setdefault(key, len(key_to_id)) for key in keys]
            values = np.array(pdf["numbers"].tolist())
            blocks.append(np.column_stack([key_ids, values[:, 1:]]))
            broker_times.append(values[:, 0].max())
        intervals = np.vstack(blocks)
        sort_order = np.lexsort((intervals[:, 1], intervals[:, 0]))
        intervals = intervals[sort_order]
        is_new = sort_order >= len(existing)

        # With each key's ends sorted independently, any gap lies between an end and the next start.
        key_ids, starts, ends = intervals[:, :3].T
        ends = ends[np.lexsort((ends, key_ids))]
        is_session_start = np.append(
            True, (key_ids[1:] != key_ids[:-1]) | (starts[1:] - ends[:-1] > gap_ms)
        )
        start_indices = np.flatnonzero(is_session_start)
        merged = np.add.reduceat(intervals, start_indices)
        merged[:, :2], merged[:, 2] = intervals[start_indices, :2], np.maximum.reduceat(
            ends, start_indices
        )
        bucket_keys = list(key_to_id)
        state.update((json.dumps(bucket_keys), merged.tobytes()))

        is_changed = np.logical_or.reduceat(is_new, start_indices)
        changes = np.vstack(
            [
                merged[is_changed],
                intervals[~is_new & is_changed[np.cumsum(is_session_start) - 1]],
            ]
        )
        changed_keys = [
            bucket_keys[key_id] for key_id in changes[:, 0].astype(int).tolist()
        ]
        is_removed = np.arange(len(changes)) >= is_changed.sum()
        value_arrays = np.vstack([changes[:, 1:].T, is_removed]).tolist()
        row = list(map(list, zip(*changed_keys))), value_arrays, int(max(broker_times))
        yield pd.DataFrame([row], columns=output_cols)

    bucket = F.pmod(F.xxhash64(*key_cols), STATE_BUCKETS).alias("bucket")
    packed_values = (
        F.array("broker_ms", *value_schema.names).cast("array<double>").alias("numbers")
    )
    output_schema = (
        "members array<array<string>>, changes array<array<double>>, broker_ms bigint"
    )
    bucket_updates = (
        partial_sessions.select(bucket, *key_cols, packed_values)
        .groupBy("bucket")
        .applyInPandasWithState(
            merge_bucket,
            output_schema,
            "members string, spans binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    # Each bucket returns one row with an array per output column. Explode it to one row per change.
    arrays = [F.col("members")[i].alias(name) for i, name in enumerate(key_cols)]
    arrays += [
        F.col("changes")[i].alias(name)
        for i, name in enumerate([*value_schema.names, "removed"])
    ]
    exploded_cols = F.inline(F.arrays_zip(*key_cols, *value_schema.names, "removed"))
    session_updates = bucket_updates.select("broker_ms", *arrays).select(
        "broker_ms", exploded_cols
    )
    value_cols = [F.col(field.name).cast(field.dataType) for field in value_schema]
    return session_updates.select(
        *key_cols, *value_cols, "broker_ms", F.col("removed").cast("boolean")
    )
