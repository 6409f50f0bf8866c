"""Trigger, checkpoint, state store and watermark configuration for streaming queries."""

from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.times import LIMIT_MS, WEEK_MS
from footfall.operators.events import filter_timestamped_events
from footfall.operators.joins import get_shuffle_partitions
from footfall.scratch import scratch_scope
from footfall.session import temporary_setting

BATCH_INTERVAL = "5 seconds"

# RocksDB state store with changelog checkpointing, so each batch uploads only its changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Trigger, checkpoint and state store settings for a streaming query.

    A micro-batch runs every `interval`. If it is None, the query processes available data and stops.
    `partitions` is the number of state partitions and defaults to the session's shuffle partitions.
    It is fixed when the query first starts, and each partition adds a few file writes per batch.
    State is stored off-heap in RocksDB unless `on_disk` is false.
    """

    state_path: str
    interval: str | None = BATCH_INTERVAL
    partitions: int | None = None
    on_disk: bool = True

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start `writer`, resuming from the checkpoint if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.state_path).trigger(**trigger)
        num_partitions = self.partitions or get_shuffle_partitions(spark)
        settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
        with ExitStack() as stack:
            for key, value in (
                settings | (_ROCKSDB_STATE_CONF if self.on_disk else {})
            ).items():
                stack.enter_context(temporary_setting(spark, key, value))
            return writer.start()

    def for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch's new or updated rows."""
        writer = df.writeStream.outputMode(mode).foreachBatch(
            scratch_scope()(process_batch)
        )
        return self.start(df.sparkSession, writer)


def with_event_time(events: DataFrame, lateness: str | None) -> DataFrame:
    """Keep timestamped events and add `event_ts`, with a watermark if `lateness` is set."""
    timestamped = filter_timestamped_events(events).withColumn(
        "event_ts", to_event_timestamp(F.col("event_ms"))
    )
    return (
        timestamped
        if lateness is None
        else timestamped.withWatermark("event_ts", lateness)
    )


def to_event_timestamp(epoch_ms: Column) -> Column:
    """Convert to a timestamp, clamped a week inside the type's range so windows cannot overflow."""
    bound = LIMIT_MS - WEEK_MS
    return F.timestamp_millis(
        F.least(F.greatest(epoch_ms, F.lit(-bound)), F.lit(bound))
    )


def use_latest_watermark(spark: SparkSession) -> AbstractContextManager:
    """Filter late events by the current watermark. Spark defaults to the previous batch's."""
    return temporary_setting(
        spark, "spark.sql.streaming.statefulOperator.allowMultiple", "false"
    )
