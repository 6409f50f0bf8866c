"""User identity analysis: uid overlap across sources and bot detection."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators.filters import filter_not_null
from footfall.operators.joins import lookup_join
from footfall.scratch import materialize

# Thresholds for non-human activity: requests per minute and active hours per day.
BURST_EVENTS = 60
ALWAYS_ACTIVE_HOURS = 18
# Activity spread evenly over this many hours is plausible for a human, even if it is an outlier.
WAKING_HOURS = 14


def count_source_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count uids per exact combination of sources, returning one flag per source and `users`."""
    source_bits = {name: 1 << position for position, name in enumerate(sources)}
    tagged_sources = [
        df.select("uid", F.lit(source_bits[name]).alias("bit"))
        for name, df in sources.items()
    ]
    overlap_counts = (
        filter_not_null(reduce(DataFrame.unionByName, tagged_sources), "uid")
        .groupBy("uid")
        .agg(F.bit_or("bit").alias("mask"))
        .groupBy("mask")
        .agg(F.count("*").alias("users"))
    )
    flags = [
        (F.col("mask").bitwiseAND(bit) != 0).alias(name)
        for name, bit in source_bits.items()
    ]
    return overlap_counts.select(*flags, "users")


def detect_automated_users(activity: DataFrame, min_signals: int = 2) -> DataFrame:
    """Classify each uid in `activity` (uid, ts_ms, domain) and include the supporting metrics.

    `signals` lists the triggered checks; a uid with at least `min_signals` gets `is_automated`:

    - volume: an unusually high event count compared with other users;
    - breadth: an unusually high distinct domain count compared with other users;
    - sleepless: activity in nearly every hour of a single day;
    - restless: across all days, activity spread over far more hours than for other users;
    - bursts: more requests in one minute than is plausible for a human.

    Volume and breadth are correlated for heavy human users, so they count as one signal. The same
    applies to sleepless and restless.
    """
    user_metrics = materialize(
        _compute_activity_metrics(filter_not_null(activity, "uid")), "user-activity"
    )
    measures = F.log1p("events"), F.log1p("domains"), F.col("spread_hours")
    quartiles = user_metrics.agg(
        *[F.percentile_approx(measure, [0.25, 0.75]) for measure in measures]
    ).first()
    is_volume_outlier, is_breadth_outlier, is_spread_outlier = map(
        _is_upper_outlier, measures, quartiles
    )
    is_always_active = F.col("peak_hours_per_day") >= ALWAYS_ACTIVE_HOURS
    has_wide_spread = is_spread_outlier & (F.col("spread_hours") > WAKING_HOURS)
    has_bursts = F.col("peak_events_per_minute") >= BURST_EVENTS

    checks = {
        "volume": is_volume_outlier,
        "breadth": is_breadth_outlier,
        "sleepless": is_always_active,
        "restless": has_wide_spread,
        "bursts": has_bursts,
    }
    signals = F.array_compact(
        F.array(*[F.when(check, name) for name, check in checks.items()])
    )
    signal_count = sum(
        check.cast("int")
        for check in (
            is_volume_outlier | is_breadth_outlier,
            is_always_active | has_wide_spread,
            has_bursts,
        )
    )
    return user_metrics.withColumns(
        {"signals": signals, "is_automated": signal_count >= min_signals}
    )


def exclude_automated_users(df: DataFrame, classified_users: DataFrame) -> DataFrame:
    """Drop rows whose uid was flagged by `detect_automated_users`."""
    return lookup_join(
        df, classified_users.filter("is_automated").select("uid"), "uid", "left_anti"
    )


def find_always_active_users(
    visits: DataFrame, factor: int = 3, min_hours: int = 20
) -> DataFrame:
    """Find uids with over `factor` times the mean visits and at least `min_hours` active hours.

    Active hours are distinct hours of the day. This simple heuristic needs only cleaned logs
    (uid, ts); `detect_automated_users` uses more signals.
    """
    hour_bit = F.pow(2, times.hour_of_day(times.epoch_ms(F.col("ts")))).cast("int")
    user_metrics = visits.groupBy("uid").agg(
        F.count("*").alias("visits"), F.bit_count(F.bit_or(hour_bit)).alias("hours")
    )
    user_metrics = materialize(user_metrics, "user-hours")
    total_visits, user_count = user_metrics.agg(F.sum("visits"), F.count("*")).first()
    is_high_volume = F.col("visits") > factor * (total_visits or 0) // max(
        user_count, 1
    )
    return user_metrics.filter(is_high_volume & (F.col("hours") >= min_hours)).select(
        "uid"
    )


def _compute_activity_metrics(activity: DataFrame) -> DataFrame:
    """Aggregate events by minute and by domain, then by day and by hour, and finally by user.

    spread_hours is the effective number of active hours: exp(entropy) of the user's hour-of-day mix.
    """
    minute_start = times.period_index(F.col("ts_ms"), times.MINUTE_MS) * times.MINUTE_MS
    minute_ms = F.col("minute_ms")
    event_count = F.col("events")
    hourly_count = F.when(F.col("hour").isNotNull(), event_count)
    entropy = F.log(F.sum(hourly_count)) - F.sum(
        hourly_count * F.log(hourly_count)
    ) / F.sum(hourly_count)
    return (
        activity.withColumn("minute_ms", minute_start)
        .groupingSets(
            [["uid", "minute_ms"], ["uid", "domain"]], "uid", "minute_ms", "domain"
        )
        .agg((F.count("*") * F.grouping("domain")).alias("events"))
        .withColumns(
            {"day": times.utc_day(minute_ms), "hour": times.hour_of_day(minute_ms)}
        )
        .withColumn("hour_bit", F.pow(2, "hour").cast("int"))
        .groupingSets([["uid", "day"], ["uid", "hour"]], "uid", "day", "hour")
        .agg(
            F.grouping("hour").alias("by_day"),
            F.sum(event_count).alias("events"),
            F.count("domain").alias("domains"),
            F.max(F.when(minute_ms.isNotNull(), event_count)).alias("peak"),
            F.bit_count(F.bit_or("hour_bit")).alias("hours"),
        )
        .groupBy("uid")
        .agg(
            F.sum(event_count * F.col("by_day")).alias("events"),
            F.sum(F.col("domains") * F.col("by_day")).alias("domains"),
            F.count("day").alias("active_days"),
            F.zeroifnull(F.max("hours")).alias("peak_hours_per_day"),
            F.zeroifnull(F.max("peak")).alias("peak_events_per_minute"),
            F.zeroifnull(F.round(F.exp(entropy), 6)).alias("spread_hours"),
        )
    )


def _is_upper_outlier(measure: Column, quartiles: list[float] | None) -> Column:
    """Test against Tukey's upper fence, flooring the IQR at 1 in case users barely differ."""
    q1, q3 = quartiles or (0.0, 0.0)
    return measure > q3 + 1.5 * max(q3 - q1, 1.0)
