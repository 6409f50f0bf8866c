"""Build and incrementally update dated snapshots of the user-item matrix."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import matrix
from footfall.operators.events import is_item_event, filter_item_events
from footfall.scratch import materialize, scratch_scope
from footfall.sources.lake import EventLake
from footfall.sources.schemas import EVENT_FIELDS, RECORD_KEY, VIEW
from footfall.sources.snapshots import Snapshot, SnapshotStore

FULL = "full"
UPDATE = "update"
MODES = (FULL, UPDATE)

_log = logging.getLogger(__name__)


class MatrixIncrement(NamedTuple):
    """Matrix cell counts from one batch of landed events, with record counts per topic partition.

    `total` is the sum of the cell counts.
    """

    cells: DataFrame
    date: str | None
    fingerprint: str
    landed: dict[int, int]
    total: int


@scratch_scope()
def save_matrix(
    spark: SparkSession,
    mode: str,
    input_path: str,
    output_path: str,
    keep_latest: bool = False,
) -> str | None:
    """Aggregate the events under `input_path` and save a snapshot under `output_path`.

    In 'full' mode the snapshot contains only these events. In 'update' mode they are added to the
    latest complete snapshot, unless it already includes this exact increment. In both modes the
    snapshot is named after the increment's latest date. If that precedes the latest snapshot,
    later updates will not build on it; set `keep_latest` to use the later of the two dates.

    Returns the date of the snapshot containing the increment, or None if none of its events has a
    date, in which case nothing is saved.
    """
    store = SnapshotStore(output_path)
    base = get_base_snapshot(spark, store, mode)
    increment = read_increment(spark, input_path)
    if increment.date is None and not (keep_latest and base):
        return None
    if base and increment.fingerprint in base.deliveries:
        return base.date
    snapshot = build_next_snapshot(base, increment, keep_latest)
    store.save(snapshot)
    return snapshot.date


def get_base_snapshot(
    spark: SparkSession, store: SnapshotStore, mode: str
) -> Snapshot | None:
    """Recover any interrupted swap, then return the latest snapshot, or None in 'full' mode."""
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {MODES}, not {mode!r}.")
    store.recover(spark)
    return store.latest(spark) if mode == UPDATE else None


def build_next_snapshot(
    base: Snapshot | None,
    increment: MatrixIncrement,
    keep_latest: bool,
    known: DataFrame | None = None,
) -> Snapshot:
    """Build a snapshot from `increment`, merged into `base` if there is one.

    Pass the non-zero cells of `base` as `known` if they are already materialized.
    """
    if base is None:
        return Snapshot(
            increment.date,
            matrix.build_matrix(increment.cells),
            [increment.fingerprint],
        )
    date = max(base.date, increment.date or "") if keep_latest else increment.date
    if date < base.date:
        _log.warning("Later updates will build on %s, not on %s.", base.date, date)
    merged_df = matrix.add_cells(base.rows, increment.cells, known)
    return Snapshot(date, merged_df, [*base.deliveries, increment.fingerprint])


def read_increment(spark: SparkSession, input_path: str) -> MatrixIncrement:
    """Compute the cell counts, date and fingerprint of the landed events in a single scan.

    The date is that of the latest view, whether or not it counts towards the matrix, falling back
    to the latest buy. The fingerprint depends only on the records, not on their path, file layout
    or order.
    """
    record_hash = F.xxhash64(*RECORD_KEY, *EVENT_FIELDS).cast("decimal(20, 0)")
    event_counts = (
        EventLake(input_path)
        .read(spark)
        .groupBy("uid", "event_type", "item_id", "msg_partition")
        .agg(
            F.count("*").alias("n"),
            F.max(F.col("p_date").try_cast("int")).alias("day"),
            F.sum(record_hash).alias("checksum"),
        )
    )
    event_counts = materialize(event_counts, "delivery")
    last_view_day = F.max(F.when(F.col("event_type") == VIEW, F.col("day")))
    partition_stats = event_counts.groupBy("msg_partition").agg(
        last_view_day.alias("view_day"),
        F.max("day").alias("day"),
        *[F.sum(name).alias(name) for name in ("n", "checksum")],
        F.sum(F.when(is_item_event(), F.col("n")).otherwise(0)).alias("counted"),
    )
    totals = partition_stats.collect()
    view_days = [row.view_day for row in totals if row.view_day]
    days = view_days or [row.day for row in totals if row.day]
    return MatrixIncrement(
        cells=filter_item_events(event_counts).select(
            "uid", matrix.cell_column_name(), "n"
        ),
        date=f"{max(days):08}" if days else None,
        fingerprint=f"{sum(row.n for row in totals)}:{sum(int(row.checksum) for row in totals)}",
        landed={row.msg_partition: row.n for row in totals},
        total=sum(row.counted for row in totals),
    )
