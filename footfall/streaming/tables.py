"""Parquet tables maintained incrementally by streaming queries.

Each micro-batch writes only its changes to a segment directory named after the batch ID, so a
retried batch overwrites its own output and writes are idempotent. Segments are merged on read.
Tiered compaction merges every `merge_width` segments (16 by default) into one segment of the next
tier, which keeps the segment count low without repeatedly rewriting the whole table.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.joins import lookup_join
from footfall.sources.files import replace_parquet
from footfall.sources.folders import Folder

_SEGMENT_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)")


class _Segment(NamedTuple):
    """A directory holding the changes from batches `first` through `last`, inclusive."""

    first: int
    last: int


class StreamTable(ABC):
    """Base class for a table with the given `schema` and unique `keys`, written by one stream.

    Each file is sorted by the first key, so filters on that column benefit from data skipping.
    """

    def __init__(
        self, path: str, schema: str, keys: Sequence[str], merge_width: int = 16
    ):
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._merge_width = merge_width
        self._own_parts: set[_Segment] = set()

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        where: Column | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot preceding batch ID `before`.

        Both filters are applied before any shuffle. The `where` predicate must remain true when a
        row is updated. `matching` holds the values to look up for a subset of the key columns.
        """
        df = self._scan(spark, self._live_parts(spark, before))
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = lookup_join(
                df, matching.distinct(), matching.columns, "left_semi", stored=True
            )
        return self._merge(df).filter(F.col("_version") % 2 == 1).select(*self.columns)

    def superseded(self, spark: SparkSession) -> list[str]:
        """Return the segment paths no longer needed by readers or by a retry of the last batch.

        A stream deletes only the segments it wrote itself. Those left over from before a restart
        are listed here for external cleanup.
        """
        active = self._live_parts(spark)
        latest_batch_id = max((segment.last for segment in active), default=-1)
        retained = {*active, *self._live_parts(spark, before=latest_batch_id)}
        obsolete = [
            s
            for s in self._parts(spark)
            if s.last < latest_batch_id and s not in retained
        ]
        return [self._folder(spark, segment).path for segment in obsolete]

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge stored rows into one row per key, tagged with the latest version."""

    def _combine(self, df: DataFrame, agg_func: Callable[[str], Column]) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name in self.columns if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(
            *agg_exprs, F.max("_version").alias("_version")
        )

    def _versioned(
        self, df: DataFrame, batch_id: int, deleted: bool = False
    ) -> DataFrame:
        """Add `_version`: odd for a batch's rows, the preceding even number for its tombstones."""
        version = F.lit(2 * batch_id + (not deleted)).cast("long")
        return df.select(*self.columns, version.alias("_version"))

    def _commit(self, changes_df: DataFrame, batch_id: int) -> None:
        spark = changes_df.sparkSession
        batch_segment = _Segment(batch_id, batch_id)
        if any(segment.last > batch_id for segment in self._live_parts(spark)):
            raise ValueError(
                f"{self.path} was written by a stream with another state folder."
            )
        self._write(changes_df, batch_segment)

        span = 1
        while (batch_id + 1) % (span * self._merge_width) == 0:
            span *= self._merge_width
        if span == 1:
            return
        compacted = _Segment(batch_id + 1 - span, batch_id)
        previous = self._live_parts(spark, batch_id)
        to_compact = [
            segment for segment in previous if segment.first >= compacted.first
        ]
        self._write(
            self._merge(self._scan(spark, [*to_compact, batch_segment])), compacted
        )
        # Retain this compaction's inputs until the next one, for active readers and batch retries.
        for segment in self._own_parts - {*previous, batch_segment, compacted}:
            self._folder(spark, segment).remove()
            self._own_parts.remove(segment)

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        folder = self._folder(df.sparkSession, segment)
        if not folder.exists():
            self._own_parts.add(segment)
        replace_parquet(df.sortWithinPartitions(self.keys[0]), folder.path)

    def _scan(self, spark: SparkSession, segments: list[_Segment]) -> DataFrame:
        paths = [self._folder(spark, segment).path for segment in segments]
        return spark.read.schema(f"{self.schema}, _version bigint").parquet(*paths)

    def _folder(self, spark: SparkSession, segment: _Segment) -> Folder:
        return Folder(spark, self.path).child(f"batches-{segment.first}-{segment.last}")

    def _parts(self, spark: SparkSession) -> list[_Segment]:
        matches = (
            _SEGMENT_NAME_PATTERN.fullmatch(folder.name)
            for folder in Folder(spark, self.path).subfolders()
        )
        segments = [_Segment(*map(int, match.groups())) for match in matches if match]
        return sorted(segments, key=lambda segment: (segment.first, -segment.last))

    def _live_parts(
        self, spark: SparkSession, before: int | None = None
    ) -> list[_Segment]:
        """Return the fully written segments that are not superseded by a compacted segment."""
        active: list[_Segment] = []
        for segment in self._parts(spark):
            is_superseded = bool(active) and segment.last <= active[-1].last
            in_snapshot = before is None or segment.last < before
            if (
                in_snapshot
                and not is_superseded
                and self._folder(spark, segment).is_complete()
            ):
                active.append(segment)
        return active


class UpsertTable(StreamTable):
    """A table with last-write-wins semantics per key."""

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Delete the stored rows listed in `deleted`, then upsert the rows in `df`."""
        changes_df = self._versioned(df, batch_id)
        if deleted is not None:
            changes_df = changes_df.unionByName(
                self._versioned(deleted, batch_id, deleted=True)
            )
        self._commit(changes_df, batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return self._combine(df, lambda name: F.max_by(name, "_version"))


class CounterTable(StreamTable):
    """A table that aggregates values per key: max for the columns in `maxima`, sum for the rest."""

    def __init__(self, *args, maxima: Sequence[str] = (), **options):
        super().__init__(*args, **options)
        self._maxima = maxima

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add the values in `df` to the running aggregates for their keys."""
        self._commit(self._versioned(df, batch_id), batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return self._combine(
            df, lambda name: (F.max if name in self._maxima else F.sum)(name)
        )


class AppendTable(StreamTable):
    """An append-only table in which each key is written once and never updated."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._commit(self._versioned(df, batch_id), batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return df
