"""Replay recorded rows through an unmodified streaming job in numbered batches (deliveries).

A replay reproduces the job's output on historical data, including across stops and restarts.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.scratch import create_workspace
from footfall.sources.folders import Folder
from footfall.streaming.schedule import StreamConfig

NUM_DELIVERIES = 3


class StreamReplay:
    """Stage `rows` as files and move them to the `inbox` source directory in `delivery` order.

    `output` is the job's output path, and `schedule` provides its checkpoint location.
    """

    def __init__(
        self, rows: DataFrame, delivery: Column, file_format="parquet", **options: str
    ):
        spark = rows.sparkSession
        workspace = Folder(spark, create_workspace(spark, "replay"))
        self._pending = workspace.child("pending")
        self._inbox = workspace.child("inbox")
        self.inbox = self._inbox.path
        self.output = workspace.child("output").path

        self._inbox.create()
        writer = rows.withColumn("delivery", delivery).write.partitionBy("delivery")
        writer.format(file_format).options(**options).save(self._pending.path)
        parallelism = spark.sparkContext.defaultParallelism
        self.schedule = StreamConfig(
            workspace.child("state").path, interval=None, partitions=parallelism
        )

    def deliver(self, delivery_id: int) -> None:
        """Move a delivery's staged files, if any, into the inbox with a single rename."""
        staged_dir = self._pending.child(f"delivery={delivery_id}")
        if staged_dir.exists():
            staged_dir.rename(self._inbox.child(f"delivery-{delivery_id}"))

    def deliveries(self) -> Iterator[int]:
        """Move each pending delivery into the inbox in order, yielding its ID."""
        dir_names = [folder.name for folder in self._pending.subfolders()]
        for delivery_id in sorted(int(name.partition("=")[2]) for name in dir_names):
            self.deliver(delivery_id)
            yield delivery_id

    def run(self, start_job: Callable[[], StreamingQuery]) -> None:
        """Run the job once per delivery, resuming from its checkpoint each time."""
        query = None
        for _ in self.deliveries():
            query = start_job()
            query.awaitTermination()
        if query is None:
            start_job().awaitTermination()

    def feed(self, start_job: Callable[[], StreamingQuery]) -> None:
        """Run a single query, adding the next delivery after each non-empty micro-batch."""
        query, batches_with_input = None, set()
        try:
            for num_delivered, _ in enumerate(self.deliveries(), start=1):
                query = query or start_job()
                while len(
                    batches_with_input
                ) < num_delivered and not query.awaitTermination(0.1):
                    reports = query.recentProgress
                    batches_with_input.update(
                        report.batchId for report in reports if report.numInputRows
                    )
        finally:
            if query is not None:
                query.stop()


def assign_deliveries_by_arrival(
    records: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign delivery IDs by splitting topic records into equal broker-time ranges."""
    arrival_ms = F.unix_millis("broker_ts")
    min_ms, max_ms = records.agg(F.min(arrival_ms), F.max(arrival_ms)).first()
    if min_ms is None:
        return F.lit(0)
    return F.floor((arrival_ms - min_ms) * num_deliveries / (max_ms - min_ms + 1))


def assign_deliveries_with_backlog(
    records: DataFrame, steps: int, step_ms: int
) -> Column:
    """Assign delivery IDs to the last `steps` broker-time intervals, and 0 to the prior backlog."""
    arrival_ms = F.unix_millis("broker_ts")
    max_ms = records.agg(F.max(arrival_ms)).first()[0] or 0
    return F.greatest(steps - F.floor((max_ms - arrival_ms) / step_ms), F.lit(0))


def assign_deliveries_by_hash(
    *columns: str, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign delivery IDs by hashing `columns`, for rows without an arrival timestamp."""
    return F.pmod(F.xxhash64(*columns), num_deliveries)
