"""Query plans for decoding the shop topic and landing it in daily partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.jobs.landing import summarise_partitions, land_events, merge_events
from footfall.plans import inputs, sql
from footfall.scratch import materialize, create_workspace
from footfall.sources.lake import EventLake
from footfall.sources.schemas import EVENT_FIELDS


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into its six event fields plus a parsed price, timestamp and day."""
    event_ms = F.col("event_ms")
    time_columns = {
        "event_ts": times.truncate_to_second(event_ms),
        "event_day": times.day_label(event_ms),
    }
    return (
        inputs.load_topic_events(spark, data_dir)
        .withColumns(time_columns)
        .drop("event_ms")
    )


EVENT_DECODE_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT msg_partition, msg_offset, {sql.FIELDS}, price,
    date_trunc('second', epoch_ms(event_ms)) AS event_ts, event_day
FROM topic_events"""


def event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job on the full topic and return the buy and view events it writes."""
    lake_path = create_workspace(spark, "lake")
    land_events(spark, inputs.topic(data_dir), lake_path)
    return EventLake(lake_path).read(spark).select(*EVENT_FIELDS, "date", "p_date")


EVENT_LANDING_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT {sql.FIELDS}, event_day AS date, event_day AS p_date FROM landed_events"""


def event_landing_from_offset(
    spark: SparkSession, data_dir: str, since: str = "2024-02-26"
) -> DataFrame:
    """Summarise the lake partitions after a full load and a reload from the offsets at `since`."""
    topic = inputs.topic(data_dir)
    lake_path = create_workspace(spark, "lake")
    land_events(spark, topic, lake_path)
    land_events(
        spark, topic, lake_path, start=topic.offsets_at(spark, times.utc_ms(since))
    )
    return summarise_partitions(spark, lake_path)


EVENT_LANDING_FROM_OFFSET_SQL = f"""
WITH {sql.TOPIC_EVENTS},
starts AS (
    SELECT msg_partition, min(msg_offset) AS first_offset FROM topic_events
    WHERE broker_ms >= {sql.epoch_ms("2024-02-26")} GROUP BY msg_partition
)
SELECT event_type, coalesce(event_day, 'none') AS p_date, count(*) AS events,
    count(DISTINCT uid) AS users
FROM landed_events JOIN starts USING (msg_partition) WHERE msg_offset >= first_offset
GROUP BY ALL"""


def event_landing_late_merge(
    spark: SparkSession, data_dir: str, cut: str = inputs.DEFAULT_CUT
) -> DataFrame:
    """Compare event counts per partition before and after merging the records from `cut` onward.

    The merge runs twice to show that it is idempotent.
    """
    initial_batch, late_batch = inputs.split_archived_topic(data_dir, cut)
    lake_path = create_workspace(spark, "lake")
    partition_keys = ["event_type", "p_date"]
    land_events(spark, initial_batch, lake_path)
    before_df = summarise_partitions(spark, lake_path).select(
        *partition_keys, F.col("events").alias("events_before")
    )
    before_df = materialize(before_df, "folders-before")
    merge_events(spark, late_batch, lake_path)
    merge_events(spark, late_batch, lake_path)
    joined_df = summarise_partitions(spark, lake_path).join(
        before_df, partition_keys, "left"
    )
    return joined_df.select(
        *partition_keys, F.zeroifnull("events_before").alias("events_before"), "events"
    )


EVENT_LANDING_LATE_MERGE_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT event_type, coalesce(event_day, 'none') AS p_date,
    count(*) FILTER (broker_ms < {sql.epoch_ms(inputs.DEFAULT_CUT)}) AS events_before, count(*) AS events
FROM landed_events GROUP BY ALL"""
