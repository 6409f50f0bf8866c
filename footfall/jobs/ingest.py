"""Incremental ingestion of a topic into the event lake and matrix, counting records exactly once.

Each run writes its consumed offsets to a ledger, then saves its snapshot. A ledger entry counts as
committed only while the latest complete snapshot lists it in `deliveries`. Offsets therefore advance
atomically with the matrix, and records consumed by a failed run are reprocessed by the next one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.arrays import literal_array
from footfall.jobs.landing import land_events
from footfall.jobs.matrix import (
    UPDATE,
    get_base_snapshot,
    build_next_snapshot,
    read_increment,
)
from footfall.operators.matrix import unpivot_matrix
from footfall.scratch import materialize, scratch_scope
from footfall.sources.files import replace_parquet
from footfall.sources.folders import Folder
from footfall.sources.snapshots import Snapshot, SnapshotStore
from footfall.sources.topics import EARLIEST, StartOffsets, Topic, resolve_start_offsets

_SPAN_SCHEMA = "msg_partition int, first_offset bigint, last_offset bigint, records bigint, landed bigint"
_LEDGER_ENTRY_SCHEMA = f"run int, spans array<struct<{_SPAN_SCHEMA}>>, matrix_total bigint, positions array<array<long>>"


@scratch_scope()
def ingest(
    spark: SparkSession,
    topic: Topic,
    events_path: str,
    matrix_path: str,
    mode: str = UPDATE,
    start: StartOffsets = EARLIEST,
    run: int | None = None,
    resume: bool = True,
) -> str | None:
    """Land the records not yet consumed by a completed run and merge them into the latest snapshot.

    `start` applies only to partitions without a committed offset; mode 'full' rebuilds from scratch.
    If `resume` is False, committed offsets are ignored and the caller must ensure all records are new.
    `run` is the ledger entry's run number and defaults to the previous one plus one. Returns the
    latest snapshot's date, or None if there is no snapshot because no dated event has been ingested.
    """
    store = SnapshotStore(matrix_path)
    base = get_base_snapshot(spark, store, mode)
    last_entry = (
        _entries(spark, _list_ledger_entry_paths(spark, matrix_path, base)[-1:]).first()
        if base
        else None
    )
    next_offsets = dict(last_entry["positions"]) if last_entry else {}
    if next_offsets and resume:
        start_offsets = resolve_start_offsets(start)
        start = (
            dict.fromkeys(topic.partitions(spark))
            if start_offsets is None
            else start_offsets
        ) | next_offsets

    offset_ranges = land_events(
        spark, topic, events_path, start, skip_if_empty=bool(next_offsets)
    )
    increment = read_increment(spark, events_path) if offset_ranges else None
    if increment is None or not (base or increment.date):
        return base and base.date

    run = run or (last_entry["run"] + 1 if last_entry else 1)
    entry_name = f"run-{len(base.deliveries) + 1 if base else 1}-{increment.fingerprint}".replace(
        ":", "-"
    )
    increment = increment._replace(fingerprint=entry_name)
    base_cells = materialize(unpivot_matrix(base.rows), "known-cells") if base else None
    snapshot = build_next_snapshot(base, increment, keep_latest=True, known=base_cells)
    previous_cells = base_cells if base else increment.cells.limit(0)
    for partition, offset_range in offset_ranges.items():
        next_offsets[partition] = max(
            offset_range.last_offset + 1,
            next_offsets.get(partition, offset_range.last_offset),
        )
    consumed_ranges = [
        {
            "msg_partition": partition,
            **offset_range._asdict(),
            "landed": increment.landed.get(partition, 0),
        }
        for partition, offset_range in offset_ranges.items()
    ]
    entry = previous_cells.agg(
        F.lit(run).alias("run"),
        literal_array(consumed_ranges, f"struct<{_SPAN_SCHEMA}>").alias("spans"),
        (F.zeroifnull(F.sum("n")) + increment.total).alias("matrix_total"),
        literal_array(next_offsets.items(), "array<long>").alias("positions"),
    )
    replace_parquet(entry, _ledger_folder(spark, matrix_path).child(entry_name).path)
    store.save(snapshot)
    return snapshot.date


def read_ledger(spark: SparkSession, matrix_path: str) -> DataFrame:
    """Return each completed run's offset range per partition and the matrix total after that run."""
    paths = _list_ledger_entry_paths(
        spark, matrix_path, SnapshotStore(matrix_path).latest(spark)
    )
    return _entries(spark, paths).select("run", F.inline("spans"), "matrix_total")


def _ledger_folder(spark: SparkSession, matrix_path: str) -> Folder:
    return Folder(spark, matrix_path).child("ledger")


def _list_ledger_entry_paths(
    spark: SparkSession, matrix_path: str, snapshot: Snapshot | None
) -> list[str]:
    entry_names = (
        [name for name in snapshot.deliveries if name.startswith("run-")]
        if snapshot
        else []
    )
    return [_ledger_folder(spark, matrix_path).child(name).path for name in entry_names]


def _entries(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(*paths)
