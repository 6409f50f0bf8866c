"""Streaming item metrics: user-item counts and trending items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.text import slug
from footfall.operators.events import decode_events
from footfall.operators.filters import filter_not_null, filter_event_types
from footfall.operators.matrix import count_cells
from footfall.operators.ordering import top_n_per_group
from footfall.scratch import materialize
from footfall.sources.schemas import VIEW
from footfall.sources.topics import Topic
from footfall.streaming.schedule import StreamConfig, with_event_time
from footfall.streaming.tables import CounterTable, UpsertTable


def cells_table(path: str) -> CounterTable:
    """Return the output table of `track_cells`."""
    schema = "uid string, column_name string, n bigint, last_ms bigint"
    return CounterTable(path, schema, ["uid", "column_name"], maxima=["last_ms"])


def track_cells(
    spark: SparkSession, topic: Topic, path: str, schedule: StreamConfig
) -> StreamingQuery:
    """Incrementally update the count and latest event time of each user-item matrix cell.

    Each micro-batch adds its counts to the table, so the job keeps no state besides source offsets.
    """
    table = cells_table(path)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        table.add(count_cells(events, F.max("event_ms").alias("last_ms")), batch_id)

    return schedule.for_each_batch(decode_events(topic.stream(spark)), process_batch)


def trending_table(path: str) -> UpsertTable:
    """Return the output table of `track_trending_items`."""
    schema = "start_ts bigint, place int, item string, views bigint"
    return UpsertTable(path, schema, ["start_ts", "place"])


def track_trending_items(
    spark: SparkSession,
    topic: Topic,
    path: str,
    schedule: StreamConfig,
    lateness: str | None = None,
    limit: int = 5,
) -> StreamingQuery:
    """Track the most viewed items in one-hour windows that slide every 15 minutes.

    Counts only increase, so only a window's previous top items and updated items need reranking.
    """
    table = trending_table(path)
    views = filter_not_null(
        filter_event_types(decode_events(topic.stream(spark)), VIEW), "item_id"
    )
    window = F.window("event_ts", "1 hour", "15 minutes")
    counts = (
        with_event_time(views.withColumn("item", slug(F.col("item_id"))), lateness)
        .groupBy(window, "item")
        .agg(F.count("*").alias("views"))
        .select(F.unix_seconds("window.start").alias("start_ts"), "item", "views")
    )

    def update_rankings(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates, "changed-counts")
        previous_top = table.read(
            updates.sparkSession, batch_id, matching=updates.select("start_ts")
        )
        candidates = (
            updates.unionByName(previous_top.drop("place"))
            .groupBy("start_ts", "item")
            .agg(F.max("views").alias("views"))
        )
        ranked = top_n_per_group(
            candidates, ["start_ts"], [F.desc("views"), "item"], limit
        )
        table.upsert(ranked, batch_id)

    return schedule.for_each_batch(counts, update_rankings)
