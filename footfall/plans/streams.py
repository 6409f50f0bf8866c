"""Results of each streaming job after replaying the recorded tables.

Each replay runs the job several times from the same checkpoint, with a new input batch per run.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import week_start
from footfall.plans import inputs, sql
from footfall.sources.files import TSV_OPTIONS
from footfall.sources.schemas import EVENT_FIELDS, RECORD_KEY
from footfall.sources.stores import ParquetTable
from footfall.sources.tables import read_table, table_path
from footfall.sources.topics import ArchivedTopic
from footfall.streaming import conversions, hourly, items, landing, relevance, sessions
from footfall.streaming.replay import (
    StreamReplay,
    assign_deliveries_by_arrival,
    assign_deliveries_by_hash,
)

_SALES = """
    count(*) FILTER (event_type = 'buy') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'buy'), 0) AS revenue"""


def _sessionize_sql(events: str, partition_cols: str, gap_ms: int) -> str:
    return f"""(
    SELECT *, count(*) FILTER (pause_ms > {gap_ms}) OVER in_order AS span
    FROM (
        SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY {partition_cols} ORDER BY event_ms) AS pause_ms
        FROM {events} WHERE uid NOT NULL AND event_ms NOT NULL
    )
    WINDOW in_order AS (PARTITION BY {partition_cols} ORDER BY event_ms)
)"""


def _replay_topic(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], **arguments
) -> str:
    """Replay the shop topic through `job` and return the output path."""
    records_df = inputs.topic(data_dir).read(spark)
    replay = StreamReplay(records_df, assign_deliveries_by_arrival(records_df))
    input_topic = ArchivedTopic(replay.inbox)
    replay.run(
        lambda: job(spark, input_topic, replay.output, replay.schedule, **arguments)
    )
    return replay.output


def stream_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy and view events written by streaming ingestion, each record exactly once."""
    path = _replay_topic(spark, data_dir, landing.land_continuously)
    return landing.read_landed_events(spark, path).select(
        *RECORD_KEY, *EVENT_FIELDS, "p_date"
    )


STREAM_EVENT_LANDING_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT msg_partition, msg_offset, {sql.FIELDS}, event_day AS p_date FROM landed_events"""


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed events with duplicates from producer retries removed."""
    return landing.read_forwarded_events(
        spark, _replay_topic(spark, data_dir, landing.pass_on_once)
    )


STREAM_EVENT_DEDUP_SQL = (
    f"WITH {sql.TOPIC_EVENTS} SELECT DISTINCT {sql.FIELDS} FROM timed_events"
)


def stream_matrix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-item counts upserted from the event stream."""
    return items.cells_table(_replay_topic(spark, data_dir, items.track_cells)).read(
        spark
    )


STREAM_MATRIX_UPSERT_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT uid, column_name, count(*) AS n, max(event_ms) AS last_ms FROM item_events GROUP BY ALL"""


def stream_demographic_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly sales from the event stream by client gender and age band."""
    clients_table = ParquetTable(table_path(data_dir, "client_profiles"))
    path = _replay_topic(
        spark, data_dir, hourly.track_demographic_sales, clients=clients_table
    )
    return hourly.demographic_sales_table(path).read(spark)


STREAM_DEMOGRAPHIC_REVENUE_SQL = f"""
WITH {sql.TOPIC_EVENTS}, {sql.CLIENTS}
SELECT start_ts, coalesce(gender, '(unknown)') AS gender, coalesce(age_cat, '(unknown)') AS age_cat,
    count(*) AS events, {_SALES}
FROM timed_events LEFT JOIN clients USING (uid) GROUP BY ALL"""


def stream_view_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed purchase to the buyer's views of that item in the preceding hour."""
    path = _replay_topic(spark, data_dir, conversions.match_views_to_buys)
    return conversions.matches_table(path).read(spark)


STREAM_VIEW_TO_BUY_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT b.msg_partition AS buy_partition, b.msg_offset AS buy_offset,
    v.msg_partition AS view_partition, v.msg_offset AS view_offset,
    uid, item, b.event_ms - v.event_ms AS lag_ms
FROM item_events b JOIN item_events v USING (uid, item)
WHERE b.event_type = 'buy' AND v.event_type = 'view' AND lag_ms BETWEEN 0 AND 3600000"""


def stream_abandoned_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who viewed an item, then neither viewed it again nor bought it within a day.

    Includes both the reminders emitted by the stream and those still pending when the input ends.
    """
    path = _replay_topic(spark, data_dir, sessions.track_item_spells)
    emitted_df = sessions.reminders_table(path).read(spark)
    return emitted_df.unionByName(sessions.read_pending_reminders(spark, path))


STREAM_ABANDONED_VIEWS_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT uid, item, min(event_ms) AS first_ms, max(event_ms) AS last_ms, count(*) AS views
FROM {_sessionize_sql("item_events", "uid, item", 86_400_000)}
GROUP BY uid, item, span HAVING bool_and(event_type = 'view')"""


def stream_shop_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream and return views, purchases and revenue per session."""
    path = _replay_topic(spark, data_dir, sessions.track_shop_sessions)
    return sessions.sessions_table(path).read(spark)


STREAM_SHOP_SESSIONS_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT uid, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS events,
    count(*) FILTER (event_type = 'view') AS views, {_SALES}
FROM {_sessionize_sql("topic_events", "uid", 1_800_000)} GROUP BY uid, span"""


def closed_shop_sessions(
    spark: SparkSession, data_dir: str, lateness: str = "1 hour"
) -> DataFrame:
    """Replay weekly batches and return sessions with the week the watermark closed them."""
    records_df = inputs.topic(data_dir).read(spark)
    replay = StreamReplay(
        records_df, F.unix_date(week_start(F.unix_millis("broker_ts")))
    )

    def read_closed_sessions(week: int) -> DataFrame:
        closed_df = sessions.sessions_table(f"{replay.output}/{week}").read(spark)
        return closed_df.withColumn("closed_week", F.date_from_unix_date(F.lit(week)))

    weeks = []
    input_topic = ArchivedTopic(replay.inbox)
    for week in replay.deliveries():
        path = f"{replay.output}/{week}"
        query = sessions.track_shop_sessions(
            spark, input_topic, path, replay.schedule, lateness
        )
        query.awaitTermination()
        weeks.append(week)
    return reduce(DataFrame.unionByName, map(read_closed_sessions, weeks or [0]))


CLOSED_SHOP_SESSIONS_SQL = f"""
WITH {sql.TOPIC_EVENTS},
arrivals AS (SELECT *, {sql.week("broker_ms")} AS week FROM timed_events WHERE uid NOT NULL),
marks AS (
    SELECT week, max(max(event_ms)) OVER (ORDER BY week) - 3600000 AS mark
    FROM arrivals GROUP BY week
),
kept AS (
    SELECT arrivals.* FROM arrivals ASOF LEFT JOIN marks ON arrivals.week > marks.week
    WHERE coalesce(event_ms > mark, true)
),
sessions AS (
    SELECT uid, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS events,
        count(*) FILTER (event_type = 'view') AS views, {_SALES}
    FROM {_sessionize_sql("kept", "uid", 1_800_000)} GROUP BY uid, span
)
SELECT sessions.*, min(week) AS closed_week
FROM sessions JOIN marks ON mark >= end_ms + 1800000 GROUP BY ALL"""


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per one-hour window, sliding every 15 minutes."""
    path = _replay_topic(spark, data_dir, items.track_trending_items)
    return items.trending_table(path).read(spark)


STREAM_TRENDING_ITEMS_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT start_ts,
    (row_number() OVER (PARTITION BY start_ts ORDER BY count(*) DESC, item))::INT AS place,
    item, count(*) AS views
FROM (
    SELECT (floor(event_ms / 900000)::BIGINT - unnest(range(4))) * 900 AS start_ts, item
    FROM timed_events WHERE event_type = 'view' AND item NOT NULL
)
GROUP BY start_ts, item QUALIFY place <= 5"""


def approx_hourly_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct visitor and buyer counts per hour from the event stream."""
    path = _replay_topic(spark, data_dir, hourly.track_unique_visitors)
    return hourly.unique_visitors_table(path).read(spark)


def stream_segment_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment's 100 most relevant domains per day, updated as log files arrive."""
    raw_logs_df = read_table(spark, data_dir, "raw_logs")
    replay = StreamReplay(
        raw_logs_df, assign_deliveries_by_hash("uid", "ts"), "csv", **TSV_OPTIONS
    )
    segment_table = ParquetTable(table_path(data_dir, "segment_docs"))
    replay.run(
        lambda: relevance.track_daily_relevance(
            spark, replay.inbox, segment_table, replay.output, replay.schedule
        )
    )
    return relevance.ranking_table(replay.output).read(spark)


STREAM_SEGMENT_RELEVANCE_SQL = f"""
WITH {sql.LOG_VISITS}, {sql.SEGMENT_LISTINGS},
scores AS (
    SELECT {sql.day(f"floor({sql.to_finite_double('ts')})::BIGINT")} AS visit_day, domain,
        count(listed.uid) AS segment_visits,
        segment_visits ** 2 / (count(*) * sum(segment_visits) OVER (PARTITION BY visit_day)) AS rel
    FROM log_visits LEFT JOIN listed ON log_visits.uid = listed.uid
    WHERE visit_day NOT NULL GROUP BY visit_day, domain HAVING segment_visits > 0
)
SELECT visit_day,
    (row_number() OVER (PARTITION BY visit_day ORDER BY rel DESC, domain))::INT AS place,
    domain, segment_visits, rel
FROM scores QUALIFY place <= 100"""
