"""Stream-stream join of purchases to the same user's recent views of the item.

Records are buffered in Spark's state store, keyed by user, item and hour, so each micro-batch looks
up only records close in time. By default state never expires and either side may be arbitrarily
late. With a `lateness` watermark delay, records are evicted once they can no longer match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions import times
from footfall.operators.events import decode_events, filter_item_events
from footfall.operators.filters import filter_event_types
from footfall.sources.schemas import BUY, VIEW
from footfall.sources.topics import Topic
from footfall.streaming.schedule import StreamConfig, with_event_time
from footfall.streaming.tables import AppendTable

LOOKBACK_MS = times.HOUR_MS

_JOIN_KEYS = ["uid", "item", "period", "salt"]


def matches_table(path: str) -> AppendTable:
    """Return the table of view-purchase pairs written by `match_views_to_buys`."""
    schema = (
        "buy_partition int, buy_offset bigint, view_partition int, view_offset bigint, "
        "uid string, item string, lag_ms bigint"
    )
    keys = ["buy_partition", "buy_offset", "view_partition", "view_offset"]
    return AppendTable(f"{path}/matches", schema, keys)


def match_views_to_buys(
    spark: SparkSession,
    topic: Topic,
    path: str,
    schedule: StreamConfig,
    lateness: str | None = None,
    salts: int = 8,
) -> StreamingQuery:
    """Write each view-purchase pair once, in the micro-batch where its second record arrives.

    To mitigate skew, views are salted into `salts` buckets and the much smaller purchase side is
    replicated to each. `salts` must not decrease between runs that share a checkpoint.
    """
    events = filter_item_events(decode_events(topic.stream(spark)))
    views = _prepare_join_side(events, VIEW, lateness).withColumn(
        "salt", F.pmod(F.hash("view_offset"), salts)
    )
    buys = (
        _prepare_join_side(events, BUY, lateness)
        .withColumn("period", F.explode(F.array(F.col("period") - 1, "period")))
        .withColumn("salt", F.explode(F.lit(list(range(salts)))))
    )
    lag_ms = F.unix_millis("buy_ts") - F.unix_millis("view_ts")
    matches = (
        buys.join(views, _JOIN_KEYS)
        .filter(_is_within_lookback())
        .withColumn("lag_ms", lag_ms)
    )
    return schedule.for_each_batch(matches, matches_table(path).append, mode="append")


def _prepare_join_side(
    events: DataFrame, event_type: str, lateness: str | None
) -> DataFrame:
    source_cols = {
        "partition": "msg_partition",
        "offset": "msg_offset",
        "ts": "event_ts",
    }
    return with_event_time(filter_event_types(events, event_type), lateness).select(
        "uid",
        "item",
        times.period_index(F.col("event_ms"), LOOKBACK_MS).alias("period"),
        *[
            F.col(source).alias(f"{event_type}_{suffix}")
            for suffix, source in source_cols.items()
        ],
    )


def _is_within_lookback() -> Column:
    """Build the time-range join condition. It uses timestamps so Spark can derive state eviction."""
    lookback = F.expr(f"INTERVAL {LOOKBACK_MS} MILLISECONDS")
    return F.col("view_ts").between(F.col("buy_ts") - lookback, F.col("buy_ts"))
