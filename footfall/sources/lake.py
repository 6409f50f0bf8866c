"""The event lake: `buy` and `view` JSON datasets, each partitioned by event date."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.folders import Folder
from footfall.sources.schemas import LANDED_EVENTS_SCHEMA, LANDED_EVENT_TYPES

# Spark's directory names for null partition values and for a file sink's commit log.
NULL_PARTITION_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_STREAM_METADATA_FOLDER = "_spark_metadata"

Datasets = Mapping[str, DataFrame]


@dataclass(frozen=True)
class EventLake:
    """Events stored under `<path>/<event type>/p_date=<yyyyMMdd>`.

    Events without a date go to Spark's default partition and are read back with a null p_date.
    Lakes written by a streaming query can also be read. Write methods take one DataFrame per
    event type.
    """

    path: str

    def dataset_path(self, event_type: str) -> str:
        """Return the dataset path for `event_type`."""
        return f"{self.path}/{event_type}"

    def exists(self, spark: SparkSession) -> bool:
        """Return whether a batch or streaming job has written to this lake."""
        return self.is_streamed(spark) or bool(self._landed_paths(spark))

    def is_streamed(self, spark: SparkSession) -> bool:
        """Return whether this is a streaming sink (`event_type=<type>` layout and a commit log)."""
        return Folder(spark, self.path).child(_STREAM_METADATA_FOLDER).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all landed events. Filtering on p_date enables partition pruning."""
        paths = [self.path] if self.is_streamed(spark) else self._landed_paths(spark)
        if not paths:
            raise FileNotFoundError(f"No buy or view dataset under {self.path}.")
        dfs = [spark.read.schema(LANDED_EVENTS_SCHEMA).json(path) for path in paths]
        return reduce(DataFrame.unionByName, dfs)

    def replace(self, events_by_type: Datasets) -> None:
        """Fully overwrite both datasets, dropping date partitions absent from `events_by_type`."""
        self._write(events_by_type, "overwrite", partitionOverwriteMode="static")

    def replace_days(self, events_by_type: Datasets) -> None:
        """Overwrite only the date partitions present in `events_by_type`."""
        self._write(events_by_type, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, events_by_type: Datasets) -> None:
        """Append events to their date partitions."""
        self._write(events_by_type, "append")

    def _landed_paths(self, spark: SparkSession) -> list[str]:
        paths = map(self.dataset_path, LANDED_EVENT_TYPES)
        return [path for path in paths if Folder(spark, path).exists()]

    def _write(self, events_by_type: Datasets, mode: str, **options: str) -> None:
        """Write the datasets concurrently, so each job can use cores the other leaves idle."""
        spark = next(iter(events_by_type.values())).sparkSession
        if self.is_streamed(spark):
            raise ValueError(
                f"{self.path} belongs to a stream; land batches elsewhere."
            )

        @inheritable_thread_target(spark)
        def write_dataset(event_type: str) -> None:
            # Rebalance so small partitions get one file and skewed ones are split across tasks.
            rebalanced_df = events_by_type[event_type].hint("rebalance", "p_date")
            writer = (
                rebalanced_df.write.mode(mode).options(**options).partitionBy("p_date")
            )
            writer.json(self.dataset_path(event_type))

        with ThreadPoolExecutor(len(events_by_type)) as pool:
            list(pool.map(write_dataset, events_by_type))
