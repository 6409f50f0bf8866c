"""Streaming ingestion of events into the landing zone, with or without deduplication."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.events import (
    decode_events,
    build_landing_rows,
    filter_timestamped_events,
)
from footfall.sources import schemas
from footfall.sources.files import replace_parquet
from footfall.sources.folders import Folder
from footfall.sources.topics import Topic
from footfall.streaming.schedule import StreamConfig, with_event_time


def land_continuously(
    spark: SparkSession,
    topic: Topic,
    path: str,
    schedule: StreamConfig,
    files_per_day: int = 4,
) -> StreamingQuery:
    """Append buy and view events as JSON under `event_type=<type>/p_date=<yyyyMMdd>`.

    The file sink's commit log gives readers of `path` exactly-once results across failures and
    restarts. The job keeps no state besides source offsets. Each micro-batch writes up to
    `files_per_day` files per partition directory in parallel; increase it for high-volume topics.
    """
    events = build_landing_rows(decode_events(topic.stream(spark)))
    salt = F.pmod(F.hash(*schemas.RECORD_KEY), files_per_day)
    events = events.repartition("event_type", "p_date", salt)
    writer = events.writeStream.format("json").partitionBy("event_type", "p_date")
    return schedule.start(spark, writer.option("path", path))


def read_landed_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events committed by `land_continuously`."""
    return spark.read.schema(schemas.LANDED_EVENTS_SCHEMA).json(path)


def pass_on_once(
    spark: SparkSession,
    topic: Topic,
    path: str,
    schedule: StreamConfig,
    lateness: str | None = None,
) -> StreamingQuery:
    """Deduplicate timestamped events, writing each in the micro-batch where it first appears.

    The state holds a SHA-256 digest of each event. Tasks deduplicate locally before the shuffle,
    so a producer stuck in a retry loop does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_parquet(batch_df, f"{path}/batch_id={batch_id}")

    digest = F.unhex(F.sha2(F.to_json(F.array(*schemas.EVENT_FIELDS)), 256)).alias(
        "digest"
    )
    events = filter_timestamped_events(decode_events(topic.stream(spark)))
    events = events.select(*schemas.EVENT_FIELDS, "event_ms", digest)
    events = with_event_time(
        events.mapInArrow(deduplicate_batches, events.schema), lateness
    )
    unique_events = events.dropDuplicates(["digest", "event_ts"]).select(
        *schemas.EVENT_FIELDS
    )
    return schedule.for_each_batch(unique_events, write_batch)


def read_forwarded_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated events written by `pass_on_once`."""
    paths = [path] if Folder(spark, path).exists() else []
    return (
        spark.read.schema(schemas.EVENT_PAYLOAD_SCHEMA)
        .parquet(*paths)
        .select(*schemas.EVENT_FIELDS)
    )
