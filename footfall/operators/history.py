"""Price history with validity intervals (SCD Type 2) and leakage-free point-in-time features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.text import slug
from footfall.operators.features import DAY_PARTS
from footfall.operators.filters import filter_not_null
from footfall.operators.joins import mark_hot_keys
from footfall.operators.metrics import is_buy
from footfall.scratch import materialize
from footfall.sources.schemas import RECORD_KEY, VIEW


def build_price_history(shop_visits: DataFrame) -> DataFrame:
    """Build each item's price validity periods, with view and purchase counts per period.

    The daily price is the most frequent positive price, with ties going to the lowest. valid_to is
    the first day of the next period. Events are pre-aggregated to one row per item and day.
    """
    day = times.utc_day(F.col("ts_ms")).alias("day")
    price = F.col("price")
    sum_exprs = [F.sum(name).alias(name) for name in ("views", "purchases")]
    mode_price = F.min(F.when(price > 0, F.struct(F.negative("events"), "price")))[
        "price"
    ]
    daily_prices = (
        filter_not_null(shop_visits, "item_id", "ts_ms")
        .groupBy(
            slug(F.col("item_id")).alias("item"),
            day,
            F.col("item_price").alias("price"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == VIEW).alias("views"),
            F.count_if(is_buy()).alias("purchases"),
        )
        .groupBy("item", "day")
        .agg(mode_price.alias("price"), *sum_exprs)
    )

    day_window = Window.partitionBy("item").orderBy("day")
    price_changed = ~price.eqNullSafe(F.lag(price).over(day_window))
    periods = (
        daily_prices.withColumn(
            "price", F.last(price, ignorenulls=True).over(day_window)
        )
        .withColumn("opens", F.when(price_changed, F.col("day")))
        .withColumn("valid_from", F.max("opens").over(day_window))
        .filter(price.isNotNull())
        .groupBy("item", "valid_from", "price")
        .agg(*sum_exprs)
    )
    period_window = Window.partitionBy("item").orderBy("valid_from")
    return periods.select(
        "item",
        "valid_from",
        F.lead("valid_from").over(period_window).alias("valid_to"),
        "price",
        F.lag(price).over(period_window).alias("previous_price"),
        "views",
        "purchases",
    )


def build_point_in_time_features(
    timed_item_events: DataFrame, visits: DataFrame
) -> DataFrame:
    """Enrich each event with its user's shop and web counts from strictly before the event time.

    Events and visits are unioned into one timeline per user, with an extra expiry row one week
    after each visit. Every feature then comes from running sums, which avoids a range join and
    shuffles the timeline once. Hot users are bucketed by hour to spread their rows across tasks.
    """
    event_columns = [*RECORD_KEY, "uid", "event_type", "event_ms", "item"]
    events = materialize(timed_item_events.select(*event_columns), "events")
    event_flags = {"views": ~is_buy(), "buys": is_buy()}
    item_flags = {f"item_{name}": flag for name, flag in event_flags.items()}

    visits = filter_not_null(visits, "uid", "ts_ms")
    event_time = F.col("event_ms")
    visit_and_expiry_times = F.posexplode(
        F.array("ts_ms", F.try_add("ts_ms", F.lit(times.WEEK_MS)))
    )
    visit_entries = visits.select(
        "uid", visit_and_expiry_times.alias("aged", "event_ms")
    )
    is_visit = F.col("aged") == 0
    hour = times.hour_of_day(event_time)
    user_flags = event_flags | {"web_visits": is_visit, "old_visits": ~is_visit}
    user_flags |= {
        name: is_visit & hour.between(hours[0], hours[-1])
        for name, hours in DAY_PARTS.items()
    }

    timeline = filter_not_null(
        events.unionByName(visit_entries, allowMissingColumns=True), "uid", "event_ms"
    )
    time_bucket = F.when(F.col("hot"), times.period_index(event_time, times.HOUR_MS))
    timeline = (
        mark_hot_keys(timeline, ["uid"], "hot")
        .withColumn("stretch", time_bucket)
        .drop("hot")
    )
    carryover = _compute_carryover_counts(
        filter_not_null(timeline, "stretch"), user_flags, item_flags
    )
    combined = timeline.unionByName(carryover, allowMissingColumns=True)
    combined = filter_not_null(
        _with_prior_counts(combined, ["uid"], user_flags), "item"
    )
    return filter_not_null(
        _with_prior_counts(combined, ["uid", "item"], item_flags), "event_ms"
    ).select(
        *event_columns,
        *event_flags,
        *item_flags,
        "web_visits",
        (F.col("web_visits") - F.col("old_visits")).alias("web_visits_7d"),
        *[F.try_divide(name, "web_visits").alias(name) for name in DAY_PARTS],
    )


def _compute_carryover_counts(
    timeline: DataFrame, user_flags: dict[str, Column], item_flags: dict[str, Column]
) -> DataFrame:
    """Build rows without a timestamp whose `carried` struct holds the counts of earlier buckets.

    Each time bucket (`stretch`) gets one row for its user and one for each of its items.
    """
    count_exprs = [
        F.count_if(flag).alias(name) for name, flag in (user_flags | item_flags).items()
    ]
    bucket_counts = materialize(
        timeline.groupBy("uid", "item", "stretch").agg(*count_exprs), "stretches"
    )

    def build_carryover(keys: list[str], count_columns: list[str]) -> DataFrame:
        bucket_window = Window.partitionBy(*keys).orderBy("stretch")
        prior_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
        totals = bucket_counts.groupBy(*keys, "stretch").agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
        prior_counts = F.struct(
            *[F.sum(name).over(prior_window).alias(name) for name in count_columns]
        )
        return totals.select(*keys, "stretch", prior_counts.alias("carried"))

    item_carryover = filter_not_null(
        build_carryover(["uid", "item"], list(item_flags)), "item"
    )
    return build_carryover(["uid"], list(user_flags)).unionByName(
        item_carryover, allowMissingColumns=True
    )


def _with_prior_counts(
    df: DataFrame, keys: list[str], flags: dict[str, Column]
) -> DataFrame:
    """For each of `flags`, add a running count of strictly earlier matching rows per group."""
    # The frame ends 1 ms before each timestamp, so clamp the minimum long value to avoid overflow.
    clamped_time = F.when(F.col("event_ms") == -(2**63), 1 - 2**63).otherwise(
        F.col("event_ms")
    )
    time_window = Window.partitionBy(*keys, "stretch").orderBy(
        F.asc_nulls_first("_time")
    )
    prior_window = time_window.rangeBetween(Window.unboundedPreceding, -1)

    def count_prior(name: str) -> Column:
        increment = F.coalesce(F.col("carried")[name], flags[name].cast("long"))
        return F.zeroifnull(F.sum(increment).over(prior_window))

    with_counts = df.withColumn("_time", clamped_time).withColumns(
        {name: count_prior(name) for name in flags}
    )
    return with_counts.drop("_time")
