"""Dated Parquet snapshots of a per-user table, with one directory per date."""

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import replace_parquet
from footfall.sources.folders import Folder

_SNAPSHOT_FOLDER = re.compile(r"(?:staged-[0-9a-f]+-)?(?P<date>[0-9]{8})")
_DELIVERIES = "footfall.deliveries"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """A snapshot's rows and the IDs of the input batches (deliveries) it includes."""

    date: str
    rows: DataFrame
    deliveries: Sequence[str]


def read_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Read the snapshot at `path`, taking its date from the directory name's suffix."""
    df = spark.read.parquet(path)
    delivery_ids = df.schema["uid"].metadata.get(_DELIVERIES, [])
    date = Folder(spark, path).name.rpartition("-")[2]
    return Snapshot(date, df.withMetadata("uid", {}), delivery_ids)


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots stored under `<path>/<yyyyMMdd>`.

    Incomplete directories and those with unrecognized names are ignored. Delivery IDs are stored
    in the Parquet schema metadata, so they are committed atomically with the rows.
    """

    path: str

    @staticmethod
    def is_snapshot_name(name: str) -> bool:
        """Return whether `name` matches a final or staging snapshot directory."""
        return bool(_SNAPSHOT_FOLDER.fullmatch(name))

    def dates(self, spark: SparkSession) -> list[str]:
        """Return the dates that have a complete snapshot, oldest first."""
        return sorted(self._current_folders(spark))

    def read(self, spark: SparkSession, date: str) -> Snapshot:
        """Read the complete snapshot for `date`."""
        folder = self._current_folders(spark).get(date)
        if folder is None:
            raise FileNotFoundError(f"No complete snapshot {date} under {self.path}.")
        return read_snapshot(spark, folder.path)

    def latest(self, spark: SparkSession) -> Snapshot | None:
        """Return the complete snapshot with the latest date, or None if there are none."""
        dates = self.dates(spark)
        return self.read(spark, dates[-1]) if dates else None

    def save(self, snapshot: Snapshot) -> None:
        """Save a snapshot, overwriting any for the same date, even one its rows are read from.

        An existing complete snapshot is not modified until its replacement is fully written to a
        sibling staging directory, so a failure at any point leaves one of the two readable.
        """
        spark = snapshot.rows.sparkSession
        df = snapshot.rows.withMetadata("uid", {_DELIVERIES: list(snapshot.deliveries)})
        root = Folder(spark, self.path)
        target = root.child(snapshot.date)
        if not target.is_complete():
            replace_parquet(df, target.path)
            return
        staging = root.child(f"staged-{uuid.uuid4().hex}-{snapshot.date}")
        try:
            replace_parquet(df, staging.path)
        except Exception:
            staging.remove()
            raise
        replace_parquet(spark.read.parquet(staging.path), target.path)
        staging.remove()

    def recover(self, spark: SparkSession) -> None:
        """Finish any overwrite that was interrupted after its staging write completed.

        A failed write leaves the target directory empty, so the staging directory is renamed to
        replace it. If a killed process left files in the target, they are overwritten with a copy
        of the staged snapshot and the staging directory is retained.
        """
        for date, folder in self._current_folders(spark).items():
            target = Folder(spark, self.path).child(date)
            if folder.name != date and target.is_empty():
                folder.take_place_of(target)
            elif folder.name != date:
                replace_parquet(spark.read.parquet(folder.path), target.path)
                _log.warning("%s is no longer needed and can be deleted.", folder.path)

    def _current_folders(self, spark: SparkSession) -> dict[str, Folder]:
        """Map each date to its last completed directory, preferring final over staging on ties."""
        completed = [
            (match["date"], folder)
            for folder in Folder(spark, self.path).subfolders()
            if (match := _SNAPSHOT_FOLDER.fullmatch(folder.name))
            and folder.is_complete()
        ]
        completed.sort(
            key=lambda entry: (entry[1].completed_at(), entry[1].name == entry[0])
        )
        return dict(completed)
