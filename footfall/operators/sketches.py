"""Approximate aggregations that use bounded-size sketches to avoid shuffling every value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators.filters import filter_not_null, filter_event_types
from footfall.operators.logs import to_unit_counts
from footfall.operators.relevance import with_membership
from footfall.operators.shop import shop_category
from footfall.sources.schemas import BUY

# 2^14 HyperLogLog registers: a standard error of 0.8%, in at most 16 kB. Small sets are near exact.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Counters per potential heavy hitter. Ten keeps the estimation error below 0.3 of the threshold.
_COUNTERS_PER_HEAVY_DOMAIN = 10


def user_sketch(condition: Column | None = None) -> Column:
    """Return an aggregate that builds an HLL sketch of the uids in rows matching `condition`."""
    predicate = (
        F.col("uid").isNotNull()
        if condition is None
        else F.col("uid").isNotNull() & condition
    )
    return F.hll_sketch_agg(F.when(predicate, F.xxhash64("uid")), SKETCH_BITS)


def approx_distinct_users(condition: Column | None = None) -> Column:
    """Return an aggregate that estimates the distinct uid count of rows matching `condition`."""
    return _estimate_cardinality(user_sketch(condition))


def _estimate_cardinality(sketch: Column) -> Column:
    """Return a cardinality estimate that depends only on the set of uids.

    An unmerged sketch's estimate depends on insertion order, so duplicate or reordered rows would
    change the result. A union with itself forces an estimate from the registers alone.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_domain_reach(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Compute exact visits and approximate distinct users and segment members per domain."""
    return (
        with_membership(to_unit_counts(visits), members, fold="visits")
        .groupBy("domain")
        .agg(
            F.sum("visits").alias("visits"),
            approx_distinct_users().alias("users"),
            approx_distinct_users(F.col("is_member")).alias("members"),
        )
    )


def build_daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Build one mergeable `sketch` of active uids per UTC day from rows with uid and ts_ms."""
    day = times.utc_day(F.col("ts_ms")).alias("active_day")
    return (
        filter_not_null(activity, "uid", "ts_ms")
        .groupBy(day)
        .agg(user_sketch().alias("sketch"))
    )


def estimate_rolling_users(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with a sketch, estimate active users in each rolling window ending that day."""
    age = F.col("age_days")
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))

    def estimate_window_users(days: int) -> Column:
        merged = F.hll_union_agg(F.when(age < days, F.col("sketch")))
        return _estimate_cardinality(merged).alias(f"users_{days}d")

    return (
        daily_sketches.withColumn("age_days", day_offsets)
        .groupBy(F.date_add("active_day", age).alias("active_day"))
        .agg(F.min(age).alias("age_days"), *map(estimate_window_users, window_days))
        .filter(age == 0)
        .drop("age_days")
    )


def estimate_order_value_quantiles(
    shop_visits: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Count purchases with a non-null price and estimate price percentiles per shop category."""
    probabilities = [percentile / 100 for percentile in percentiles]
    category_stats = (
        filter_not_null(filter_event_types(shop_visits, BUY), "item_price")
        .groupBy(shop_category())
        .agg(
            F.count("*").alias("purchases"),
            F.percentile_approx("item_price", probabilities, QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
    )
    percentile_cols = [
        F.col("prices")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return category_stats.select("shop_category", "purchases", *percentile_cols)


def find_heavy_hitter_domains(visits: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the domains with at least `min_share` of all visits: domain, visits, all_visits.

    Each task builds a fixed-size frequent-items sketch in one pass, and the sketches are merged.
    Counts are never underestimated, so there are no false negatives. all_visits is exact.
    """
    max_heavy_hitters = math.ceil(1 / min_share)
    top_k_args = F.lit(2 * max_heavy_hitters), F.lit(
        _COUNTERS_PER_HEAVY_DOMAIN * max_heavy_hitters
    )
    summary = filter_not_null(visits, "domain").agg(
        F.call_function("approx_top_k", F.col("domain"), *top_k_args).alias("top"),
        F.count("*").alias("all_visits"),
    )
    candidates = summary.select(F.inline("top"), "all_visits").toDF(
        "domain", "visits", "all_visits"
    )
    return candidates.filter(F.col("visits") / F.col("all_visits") >= min_share)
