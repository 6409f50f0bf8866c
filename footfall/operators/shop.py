"""Reports on shop visits: revenue, funnels, retention and RFM scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.text import slug
from footfall.operators.filters import filter_not_null, filter_event_types
from footfall.operators.joins import lookup_join
from footfall.operators.metrics import is_buy
from footfall.operators.ordering import compute_running_totals
from footfall.scratch import materialize
from footfall.sources.schemas import BUY, VIEW

NONE = "(none)"
GRADES = 5

# Maps each RFM score column to the buyer metric it is computed from.
_RFM_COLUMNS = {"r_score": "last_buy_ms", "f_score": "purchases", "m_score": "spent"}


def shop_category() -> Column:
    """Normalize the category to a slug, defaulting to '(none)'."""
    return F.coalesce(slug(F.col("category")), F.lit(NONE)).alias("shop_category")


def sum_revenue() -> Column:
    """Return an aggregate that sums purchase prices, or 0 if there are no purchases."""
    return F.zeroifnull(F.sum(F.when(is_buy(), F.col("item_price"))))


def get_category_buyers(shop_visits: DataFrame) -> DataFrame:
    """Return the distinct (uid, shop_category) pairs with at least one purchase."""
    purchases = filter_not_null(filter_event_types(shop_visits, BUY), "uid", "category")
    return purchases.select("uid", shop_category()).distinct()


def compute_daily_revenue(shop_visits: DataFrame) -> DataFrame:
    """Compute views, purchases, buyers, revenue and cumulative revenue per UTC day and category."""
    daily_metrics = (
        filter_not_null(filter_event_types(shop_visits, BUY, VIEW), "ts_ms")
        .groupBy(times.utc_day(F.col("ts_ms")).alias("event_day"), shop_category())
        .agg(
            F.count_if(~is_buy()).alias("views"),
            F.count_if(is_buy()).alias("purchases"),
            F.count_distinct(F.when(is_buy(), F.col("uid"))).alias("buyers"),
            sum_revenue().alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("shop_category").orderBy("event_day")
    return daily_metrics.select(
        "*",
        F.try_divide("revenue", "purchases").alias("aov"),
        F.sum("revenue").over(cumulative_window).alias("revenue_to_date"),
    )


def compute_conversion_funnel(shop_visits: DataFrame) -> DataFrame:
    """Count the users who viewed each item, then bought it, then bought it again on a later day.

    Events are aggregated to one row per user, item and day. Counting the days with a purchase at
    or after the first view gives both conversion steps without joining purchases to views.
    """
    event_time = F.col("ts_ms")
    daily_activity = (
        filter_not_null(
            filter_event_types(shop_visits, BUY, VIEW), "uid", "item_id", "ts_ms"
        )
        .groupBy(
            "uid",
            slug(F.col("item_id")).alias("item"),
            times.utc_day(event_time).alias("day"),
        )
        .agg(
            F.min(F.when(~is_buy(), event_time)).alias("first_view"),
            F.max(F.when(is_buy(), event_time)).alias("last_buy"),
        )
    )
    user_items = (
        daily_activity.withColumn(
            "first_view", F.min("first_view").over(Window.partitionBy("uid", "item"))
        )
        .groupBy("uid", "item", "first_view")
        .agg(F.count_if(F.col("last_buy") >= F.col("first_view")).alias("buying_days"))
    )
    funnel = user_items.groupBy("item").agg(
        F.count("first_view").alias("viewers"),
        F.count_if(F.col("buying_days") >= 1).alias("converted"),
        F.count_if(F.col("buying_days") >= 2).alias("returned"),
    )
    return funnel.withColumn("conversion", F.try_divide("converted", "viewers"))


def compute_cohort_retention(shop_visits: DataFrame) -> DataFrame:
    """Compute active users, buyers and retention per week for each weekly cohort of new users."""
    user_weeks = (
        filter_not_null(shop_visits, "uid", "ts_ms")
        .groupBy("uid", times.week_start(F.col("ts_ms")).alias("week"))
        .agg(F.bool_or(is_buy()).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("uid")))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    cohorts = user_weeks.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("users"), F.count_if("bought").alias("buyers")
    )
    cohort_size = F.max("users").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", F.col("users") / cohort_size)


def compute_rfm_scores(shop_visits: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 by exact quintiles.

    Ties get the same score. Quintile boundaries are computed first, so scoring only compares each
    buyer against about a dozen literals.
    """
    per_user = (
        filter_not_null(filter_event_types(shop_visits, BUY), "uid", "ts_ms")
        .groupBy("uid")
        .agg(
            F.max("ts_ms").alias("last_buy_ms"),
            F.count("*").alias("purchases"),
            sum_revenue().alias("spent"),
        )
    )
    buyers = materialize(per_user, "buyers")
    score_exprs = {name: F.lit(1) for name in _RFM_COLUMNS}
    for name, score, lower_bound in _compute_quintile_boundaries(
        buyers, buyers.count()
    ):
        score_exprs[name] = F.when(
            F.col(_RFM_COLUMNS[name]) >= lower_bound, score
        ).otherwise(score_exprs[name])
    return buyers.withColumns(score_exprs)


def _compute_quintile_boundaries(
    buyers: DataFrame, buyer_count: int
) -> list[tuple[str, int, int]]:
    """Return (score column, score, lower bound) for each observed score, in ascending order."""
    value_counts = (
        buyers.select(
            F.posexplode(F.array(*_RFM_COLUMNS.values())).alias("measure", "value")
        )
        .groupBy("measure", "value")
        .agg(F.count("*").alias("n"))
    )
    cumulative_counts = compute_running_totals(
        value_counts, ["measure", "value"], so_far=F.col("n")
    ).rows
    count_below = (
        F.col("so_far") - F.col("n") - F.col("measure").cast("long") * buyer_count
    )
    score = 1 + F.floor(F.try_divide(GRADES * count_below, F.lit(buyer_count)))
    boundaries = (
        cumulative_counts.groupBy("measure", score).agg(F.min("value")).collect()
    )
    return [
        (list(_RFM_COLUMNS)[metric_index], score, value)
        for metric_index, score, value in sorted(boundaries)
    ]


def find_mispriced_purchases(shop_visits: DataFrame, factor: int = 10) -> DataFrame:
    """Per item, count purchases mispriced by at least `factor` times and sum their revenue error.

    The reference price is the item's most frequent positive price, with ties going to the lowest.
    Zero and negative prices are always flagged; without a reference price their error is null.
    """
    price_counts = (
        filter_not_null(shop_visits, "item_id", "item_price")
        .groupBy(
            slug(F.col("item_id")).alias("item"), F.col("item_price").alias("price")
        )
        .agg(F.count("*").alias("events"), F.count_if(is_buy()).alias("buys"))
    )
    price_counts = materialize(price_counts, "prices")
    price = F.col("price")
    reference_price = F.col("usual_price")
    price_mode = F.min(F.struct(F.negative("events"), "price"))["price"].alias(
        "usual_price"
    )
    reference_prices = price_counts.filter(price > 0).groupBy("item").agg(price_mode)
    is_mispriced = (
        (price <= 0)
        | (price / factor >= reference_price)
        | (price <= reference_price / factor)
    )
    return (
        lookup_join(
            price_counts.filter(F.col("buys") > 0), reference_prices, "item", "left"
        )
        .filter(is_mispriced)
        .groupBy("item", "usual_price")
        .agg(
            F.sum("buys").alias("purchases"),
            F.sum(F.col("buys") * (price - reference_price)).alias("revenue_error"),
        )
    )


def detect_revenue_anomalies(
    shop_visits: DataFrame,
    lookback_days: int = 14,
    min_periods: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag hourly revenue anomalies against a baseline of the same hour on preceding days.

    Every day with any activity produces 24 rows, so both outages and spikes are detected. An hour
    is flagged if it is more than `z_threshold` standard deviations from the baseline mean.
    """
    event_time = F.col("ts_ms")
    day = times.period_index(event_time, times.DAY_MS).alias("day")
    revenue_by_day = (
        filter_not_null(shop_visits, "ts_ms")
        .groupBy(day, times.hour_of_day(event_time).cast("int").alias("hour"))
        .agg(sum_revenue().alias("revenue"))
        .groupBy("day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "revenue"))).alias(
                "by_hour"
            )
        )
    )
    hourly_revenue = revenue_by_day.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).withColumn("revenue", F.zeroifnull(F.try_element_at("by_hour", "hour")))

    lookback_window = (
        Window.partitionBy("hour").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    has_history = F.count("*").over(lookback_window) >= min_periods
    with_baseline = hourly_revenue.select(
        ((F.col("day") * 24 + F.col("hour")) * times.HOUR_SECONDS).alias("start_ts"),
        "revenue",
        F.when(has_history, F.avg("revenue").over(lookback_window)).alias("usual"),
        F.when(has_history, F.stddev_samp("revenue").over(lookback_window)).alias(
            "spread"
        ),
    )
    is_anomaly = F.abs(F.col("revenue") - F.col("usual")) > z_threshold * F.col(
        "spread"
    )
    return with_baseline.withColumn("unusual", F.coalesce(is_anomaly, F.lit(False)))
