"""Streaming and batch plans for hourly revenue, visitors, purchases and average order value."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators import metrics
from footfall.operators.events import filter_timestamped_events
from footfall.plans import inputs, sql
from footfall.scratch import create_workspace
from footfall.sources.topics import ArchivedTopic, FileMessageSink
from footfall.streaming.hourly import (
    get_latest_metrics,
    parse_metrics,
    publish_hourly_metrics,
)
from footfall.streaming.replay import StreamReplay, assign_deliveries_with_backlog
from footfall.streaming.schedule import BATCH_INTERVAL, StreamConfig

_METRICS = """
    start_ts, start_ts + 3600 AS end_ts,
    sum(CASE WHEN event_type = 'buy' THEN price ELSE 0 END) AS revenue, count(uid) AS visitors,
    count(*) FILTER (event_type = 'buy') AS purchases, revenue / nullif(purchases, 0) AS aov"""


def _on_time_events_sql(batch_expr: str) -> str:
    """Build CTEs that drop late events, using `batch_expr` to assign records to ordered batches."""
    return f"""{sql.TOPIC_EVENTS},
in_time AS (
    SELECT * FROM (SELECT *, {batch_expr} AS batch FROM timed_events)
    QUALIFY coalesce((start_ts + 7200) * 1000 > max(event_ms) OVER (
        ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)"""


def _broker_ms() -> Column:
    return F.unix_millis("broker_ts")


def hourly_metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics and their JSON messages for the full topic, including late events."""
    hourly_df = metrics.compute_hourly_metrics(
        filter_timestamped_events(inputs.load_topic_events(spark, data_dir))
    )
    return hourly_df.withColumn("message", metrics.to_json_message(hourly_df))


def hourly_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full topic as one micro-batch and return the latest metrics for each hour."""
    sink = FileMessageSink(create_workspace(spark, "messages"))
    config = StreamConfig(create_workspace(spark, "state"), interval=None)
    publish_hourly_metrics(
        spark, inputs.topic(data_dir), sink, config
    ).awaitTermination()
    return get_latest_metrics(sink.read(spark))


HOURLY_METRICS_STREAM_SQL = f"""
WITH {sql.TOPIC_EVENTS} SELECT {_METRICS} FROM timed_events GROUP BY start_ts"""


def hourly_metrics_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's latest metrics from a replay in weekly batches that drops late events."""
    replay = StreamReplay(
        inputs.topic(data_dir).read(spark), F.unix_date(times.week_start(_broker_ms()))
    )
    source = ArchivedTopic(replay.inbox)
    sink = FileMessageSink(replay.output)
    replay.run(lambda: publish_hourly_metrics(spark, source, sink, replay.schedule))
    return get_latest_metrics(sink.read(spark))


HOURLY_METRICS_LATE_SQL = f"""
WITH {_on_time_events_sql(f"epoch({sql.week('broker_ms')})")}
SELECT {_METRICS} FROM in_time GROUP BY start_ts"""


def hourly_metrics_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build correction messages for hours whose latest streamed metrics differ from the backfill."""
    backfill_df = metrics.compute_hourly_metrics(
        filter_timestamped_events(inputs.load_topic_events(spark, data_dir))
    )
    return metrics.build_corrections(backfill_df, hourly_metrics_late(spark, data_dir))


def hourly_metrics_restart(
    spark: SparkSession, data_dir: str, stop: str = "2024-02-25 20:30"
) -> DataFrame:
    """Stream up to `stop`, restart from the checkpoint and return each run's latest metrics."""
    run_expr = F.when(_broker_ms() < times.utc_ms(stop), 1).otherwise(2)
    replay = StreamReplay(inputs.topic(data_dir).read(spark), run_expr)
    source = ArchivedTopic(replay.inbox)
    sinks = {run: FileMessageSink(f"{replay.output}/run-{run}") for run in (1, 2)}
    for run in replay.deliveries():
        publish_hourly_metrics(
            spark, source, sinks[run], replay.schedule
        ).awaitTermination()
    first_run_df, second_run_df = (
        get_latest_metrics(sink.read(spark)).select(F.lit(run).alias("run"), "*")
        for run, sink in sinks.items()
    )
    return first_run_df.unionByName(second_run_df)


HOURLY_METRICS_RESTART_SQL = f"""
WITH {_on_time_events_sql(f"1 + (broker_ms >= {sql.epoch_ms('2024-02-25 20:30:00')})::INT")}
SELECT run, {_METRICS}
FROM (SELECT *, unnest([1, 2]) AS run FROM in_time) WHERE batch <= run
GROUP BY run, start_ts HAVING max(batch) = run"""


def hourly_metrics_live_updates(
    spark: SparkSession, data_dir: str, interval: str = BATCH_INTERVAL
) -> DataFrame:
    """Replay the topic as a live stream and return every published message with its batch_id.

    The job processes the backlog first, then the last three hours in small increments.
    """
    records = inputs.topic(data_dir).read(spark)
    replay = StreamReplay(
        records,
        assign_deliveries_with_backlog(records, steps=9, step_ms=22 * times.MINUTE_MS),
    )
    sink = FileMessageSink(replay.output)
    config = replace(replay.schedule, interval=interval)
    replay.feed(
        lambda: publish_hourly_metrics(spark, ArchivedTopic(replay.inbox), sink, config)
    )
    return parse_metrics(sink.read(spark))
