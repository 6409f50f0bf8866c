"""Forecast next week's purchases per hour and shop category."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.arrays import literal_array
from footfall.operators.filters import filter_not_null, filter_event_types
from footfall.operators.shop import shop_category
from footfall.sources.schemas import BUY

WEEK_HOURS = 168
# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.85

# Purchase count at which a category's own hourly pattern gets the same weight as the shop-wide one.
_SHRINKAGE = 30

# Purchase counts are overdispersed, with a variance of about twice the mean. Their median is
# approximately this far below the mean.
_MEDIAN_OFFSET = 0.5


def count_hourly_purchases(shop_visits: DataFrame) -> DataFrame:
    """Count purchases per shop_category and hour (start_ts), omitting hours with no purchases."""
    start_ts = times.hour_start(F.col("ts_ms")).alias("start_ts")
    purchases = filter_not_null(
        filter_event_types(shop_visits, BUY), "ts_ms", "category"
    )
    return purchases.groupBy(shop_category(), start_ts).agg(
        F.count("*").alias("purchases")
    )


def forecast_week(hourly_purchases: DataFrame, cutoff_ts: int) -> DataFrame:
    """Forecast purchases per category for each of the 168 hours from the hour-aligned `cutoff_ts`.

    `expected` is the mean and can be summed across hours. It is the category's recent weekly
    volume, distributed by shop-wide weekly seasonality and adjusted for the category's own
    hour-of-day pattern. `forecast` is the median, a better point estimate for a single hour.

    Uses all history before the cutoff and none after it, with older weeks down-weighted. Volume
    for a recently launched category is extrapolated from the time it has been active.
    """
    offset = F.floor((F.col("start_ts") - cutoff_ts) / times.HOUR_SECONDS)
    weight = F.pow(WEEKLY_DECAY, F.floor((-offset - 1) / WEEK_HOURS))
    history = hourly_purchases.filter(F.col("start_ts") < cutoff_ts).withColumns(
        {"offset": offset, "purchases": F.col("purchases") * weight}
    )
    seasonality = _compute_weekly_seasonality(history)

    categories = history.groupBy("shop_category").agg(
        _history_hours().alias("hours_open"), F.sum("purchases").alias("volume")
    )
    by_hour = history.groupBy("shop_category", F.pmod("offset", 24).alias("hour")).agg(
        F.sum("purchases").alias("in_hour")
    )
    shares = F.posexplode(_to_double_array(seasonality.ravel())).alias(
        "offset", "share"
    )
    grid = (
        categories.select("*", shares)
        .withColumn("hour", F.col("offset") % 24)
        .join(by_hour, ["shop_category", "hour"], "left")
        .fillna(0, ["in_hour"])
    )

    expected_in_hour = F.col("volume") * F.get(
        _to_double_array(seasonality.sum(axis=0)), "hour"
    )
    hourly_adjustment = (F.col("in_hour") + _SHRINKAGE) / (
        expected_in_hour + _SHRINKAGE
    )
    exposure = _total_decay_weight(
        F.floor((F.col("hours_open") + F.col("offset")) / WEEK_HOURS)
    )
    effective_weeks = F.sum(F.col("share") * exposure).over(
        Window.partitionBy("shop_category")
    )
    expected = (
        F.zeroifnull(F.try_divide("volume", effective_weeks))
        * F.col("share")
        * hourly_adjustment
    )
    return grid.select(
        "shop_category",
        (F.col("offset").cast("long") * times.HOUR_SECONDS + cutoff_ts).alias(
            "start_ts"
        ),
        expected.alias("expected"),
        F.greatest(expected - _MEDIAN_OFFSET, F.lit(0.0)).alias("forecast"),
    )


def _compute_weekly_seasonality(history: DataFrame) -> np.ndarray:
    """Return shop-wide purchase shares by day and hour of the week, normalized to sum to 1.

    Each value is the product of the day and hour shares, so a one-off spike is not forecast to recur.
    """
    slots = history.groupBy(F.pmod("offset", WEEK_HOURS)).agg(
        F.sum("purchases"), _history_hours()
    )
    slots, counts = slots.collect(), np.zeros(WEEK_HOURS)
    history_hours = max((hours for *_, hours in slots), default=0)
    for slot, purchases, _ in slots:
        counts[slot] = purchases / _total_decay_weight(
            (history_hours + slot) // WEEK_HOURS
        )
    shares = counts.reshape(7, 24) / (counts.sum() or 1)
    return np.outer(shares.sum(axis=1), shares.sum(axis=0))


def _history_hours() -> Column:
    """Return the hours from the first purchase to the cutoff, rounded up to whole days."""
    return F.ceil(-F.min("offset") / 24) * 24


def _total_decay_weight(num_weeks: int | Column) -> float | Column:
    """Return the sum of the decay weights of the most recent `num_weeks` weeks."""
    return (1 - WEEKLY_DECAY**num_weeks) / (1 - WEEKLY_DECAY)


def _to_double_array(values: np.ndarray) -> Column:
    return literal_array(values.tolist(), "double")
