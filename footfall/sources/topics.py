"""Topic sources and sinks, backed by Kafka or by files.

Kafka topics and their Parquet archives share a schema (msg_offset, msg_partition, broker_ts,
value), so every job runs unchanged against either.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from footfall.sources import schemas
from footfall.sources.folders import Folder

EARLIEST = "earliest"

StartOffsets = str | int | Mapping[int, int | None]

# The Kafka connector's sentinel value for a partition's earliest offset.
_KAFKA_EARLIEST_OFFSET = -2


class OffsetRange(NamedTuple):
    """Offset bounds, record count and earliest broker timestamp of a read from one partition."""

    first_offset: int
    last_offset: int
    records: int
    since_ms: int | None = None


def resolve_start_offsets(start: StartOffsets) -> dict[int, int | None] | None:
    """Return the starting offset for each partition, or None to read the whole topic.

    `start` is 'earliest', a single offset for partition 0, or a partition-to-offset mapping. The
    last two may also be JSON strings. Unlisted partitions are skipped, and a partition mapped to
    None is read from its earliest offset.
    """
    if start == EARLIEST:
        return None
    try:
        parsed = json.loads(start) if isinstance(start, str) else start
        pairs = parsed.items() if isinstance(parsed, Mapping) else [(0, parsed)]
        return {
            int(part): None if offset is None else int(offset) for part, offset in pairs
        }
    except (TypeError, ValueError) as error:
        raise ValueError(
            f"Not 'earliest', an offset or offsets by partition: {start!r}"
        ) from error


def lookup_partition_offset(offsets: Mapping[int, int | None]) -> Column:
    """Look up each record's partition in `offsets`, returning null if it has no offset."""
    offset_map = F.from_json(F.lit(json.dumps(dict(offsets))), "map<string, bigint>")
    return F.try_element_at(offset_map, F.col("msg_partition").cast("string"))


def offset_spans(records: DataFrame) -> dict[int, OffsetRange]:
    """Return the current offset range of each non-empty partition."""
    ranges = records.groupBy("msg_partition").agg(
        F.min("msg_offset"),
        F.max("msg_offset"),
        F.count("*"),
        F.unix_millis(F.min("broker_ts")),
    )
    return {partition: OffsetRange(*stats) for partition, *stats in ranges.collect()}


class Topic(Protocol):
    """A source of topic records."""

    def read(self, spark: SparkSession, start: StartOffsets = EARLIEST) -> DataFrame:
        """Batch-read the available records from the `start` offsets."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""

    def partitions(self, spark: SparkSession) -> list[int]:
        """Return the topic's current partition IDs."""


class MessageSink(Protocol):
    """A sink for text messages without keys."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes the `value` column."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, e.g. security settings or `maxOffsetsPerTrigger`.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, start: StartOffsets = EARLIEST) -> DataFrame:
        """Batch-read the available records, splitting large partitions across tasks."""
        reader = spark.read.format("kafka")
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        return to_topic_records(reader.options(**self.batch_options(start)).load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic. New queries start at the latest offsets unless `options` override it."""
        reader = spark.readStream.format("kafka").options(**self.stream_options())
        return to_topic_records(reader.load())

    def partitions(self, spark: SparkSession) -> list[int]:
        """Fetch partition IDs from the brokers using the connector's Kafka AdminClient."""
        properties = spark._jvm.java.util.Properties()
        for key, value in self._with_connection().items():
            if key.startswith("kafka."):
                properties.setProperty(key.removeprefix("kafka."), str(value))
        admin = spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(properties)
        try:
            description = (
                admin.describeTopics([self.name]).allTopicNames().get().get(self.name)
            )
            return [info.partition() for info in description.partitions()]
        finally:
            admin.close()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes `value` with at-least-once semantics."""
        return (
            messages.select("value")
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )

    def batch_options(self, start: StartOffsets) -> dict[str, str]:
        """Build connector options for a batch read."""
        offsets = resolve_start_offsets(start)
        if offsets is None:
            return self._with_connection(subscribe=self.name, startingOffsets=EARLIEST)
        offsets = {
            part: _KAFKA_EARLIEST_OFFSET if offset is None else offset
            for part, offset in offsets.items()
        }
        return self._with_connection(
            assign=json.dumps({self.name: sorted(offsets)}),
            startingOffsets=json.dumps({self.name: offsets}),
        )

    def stream_options(self) -> dict[str, str]:
        """Build connector options for a streaming read."""
        return self._with_connection(subscribe=self.name)

    def sink_options(self) -> dict[str, str]:
        """Build connector options for writing to the topic."""
        return self._with_connection(topic=self.name)

    def _with_connection(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options, **options}


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the topic record schema."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("broker_ts"),
        "value",
    )


@dataclass(frozen=True)
class ArchivedTopic:
    """A topic archived as Parquet files, read recursively from `path`.

    `since_ms` (inclusive) and `until_ms` (exclusive) filter records by broker timestamp.
    """

    path: str
    since_ms: int | None = None
    until_ms: int | None = None

    def read(self, spark: SparkSession, start: StartOffsets = EARLIEST) -> DataFrame:
        """Batch-read the archived records from the `start` offsets."""
        records = self._load(spark.read)
        offsets = resolve_start_offsets(start)
        if offsets is None:
            return records
        records = records.filter(F.col("msg_partition").isin(list(offsets)))
        if offsets and None not in offsets.values():
            # Unlike the lookup below, this predicate is pushed down to the Parquet scan.
            records = records.filter(F.col("msg_offset") >= min(offsets.values()))
        return records.filter(
            F.col("msg_offset")
            >= F.coalesce(lookup_partition_offset(offsets), "msg_offset")
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the existing files, then from new files as they are added."""
        return self._load(spark.readStream)

    def partitions(self, spark: SparkSession) -> list[int]:
        """Return the partition IDs present in the archive."""
        return self.read(spark).agg(F.collect_set("msg_partition")).first()[0]

    def split(self, *boundaries_ms: int) -> list["ArchivedTopic"]:
        """Split into consecutive time ranges. A record on a boundary belongs to the later range."""
        starts = [self.since_ms, *boundaries_ms]
        ends = [*boundaries_ms, self.until_ms]
        return [
            ArchivedTopic(self.path, since, until) for since, until in zip(starts, ends)
        ]

    def offsets_at(self, spark: SparkSession, timestamp_ms: int) -> dict[int, int]:
        """Return each partition's earliest offset at or after a broker timestamp, if it has one."""
        later_records = self.split(timestamp_ms)[1].read(spark)
        return dict(
            later_records.groupBy("msg_partition").agg(F.min("msg_offset")).collect()
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.schema(schemas.TOPIC_RECORDS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        records = reader.parquet(self.path)
        if self.since_ms is not None:
            records = records.filter(
                F.col("broker_ts") >= F.timestamp_millis(F.lit(self.since_ms))
            )
        if self.until_ms is not None:
            records = records.filter(
                F.col("broker_ts") < F.timestamp_millis(F.lit(self.until_ms))
            )
        return records


@dataclass(frozen=True)
class FileMessageSink:
    """A sink that writes messages as text lines, with one directory per micro-batch."""

    path: str

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an idempotent writer for `value`: a retried batch overwrites its own directory."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.write.mode("overwrite").text(f"{self.path}/batch_id={batch_id}")

        return messages.select("value").writeStream.foreachBatch(write_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as (value, batch_id) rows."""
        schema = "value string, batch_id bigint"
        if not Folder(spark, self.path).subfolders():
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).text(self.path)
