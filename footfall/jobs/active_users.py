"""Rolling active user counts, estimated from stored daily HyperLogLog (HLL) sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.sketches import (
    build_daily_user_sketches,
    estimate_rolling_users,
)

_SKETCH_SCHEMA = "active_day date, sketch binary"


def save_daily_sketches(activity: DataFrame, path: str) -> None:
    """Append one HLL sketch per day of `activity`, which must have the columns uid and ts_ms.

    Sketches merge as a set union, so late or duplicate activity can safely be appended at any time.
    """
    build_daily_user_sketches(activity).write.mode("append").parquet(path)


def read_rolling_users(spark: SparkSession, path: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active users per day, without rescanning raw activity."""
    stored_sketches = spark.read.schema(_SKETCH_SCHEMA).parquet(path)
    daily_sketches = stored_sketches.groupBy("active_day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return estimate_rolling_users(daily_sketches)
