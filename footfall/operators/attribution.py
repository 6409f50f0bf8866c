"""Attribute purchases to users' earlier browsing activity.

To avoid a pairwise join, purchases and visits are unioned into one timeline per user. Running
aggregates over that timeline provide the values each purchase needs.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.functions.arrays import literal_array
from footfall.operators.categories import get_primary_categories, get_site_categories
from footfall.operators.filters import filter_not_null, filter_event_types
from footfall.operators.joins import lookup_join
from footfall.operators.ordering import with_preceding_aggregates, with_previous_row
from footfall.operators.shop import NONE, get_category_buyers, shop_category
from footfall.scratch import materialize
from footfall.sources.schemas import BUY

MAX_CHAIN_CATEGORIES = 500


def attribute_last_touch(
    shop_visits: DataFrame, visits: DataFrame, lookback_ms: int = times.WEEK_MS
) -> DataFrame:
    """Return purchases and revenue per domain, crediting the buyer's last visit before each purchase.

    Purchases with no visit within `lookback_ms` are attributed to '(none)'.
    """
    purchases = filter_event_types(shop_visits, BUY).select(
        "uid", "ts_ms", "item_price", F.lit(1).alias("n")
    )
    events_by_ts = (
        filter_not_null(visits, "uid", "ts_ms", "domain")
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("uid", "ts_ms")
        .agg(
            F.min("domain").alias("domain"),
            F.count("n").alias("purchases"),
            F.zeroifnull(F.sum("item_price")).alias("revenue"),
        )
    )
    visit = F.when(F.col("domain").isNotNull(), F.struct("ts_ms", "domain"))
    timeline = with_preceding_aggregates(
        events_by_ts, ["uid"], ["ts_ms"], _hour_index(), maxima={"earlier": visit}
    )

    last_visit = F.coalesce(visit, F.col("earlier"))
    attributed_domain = F.when(
        F.col("ts_ms") - last_visit["ts_ms"] <= lookback_ms, last_visit["domain"]
    ).otherwise(NONE)
    return (
        timeline.filter(F.col("purchases") > 0)
        .groupBy(attributed_domain.alias("domain"))
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    )


def count_pre_purchase_browsing(
    shop_visits: DataFrame,
    visits: DataFrame,
    domain_cats: DataFrame,
    lookback_ms: int = times.DAY_MS,
) -> DataFrame:
    """Count purchases with a recent visit, and visit-purchase pairs, per shop and web category.

    Each visit increments a running count at its timestamp and decrements it on leaving the lookback
    window, so the count at purchase time is the number of pairs for that purchase.
    """
    touchpoints = (
        lookup_join(
            filter_not_null(visits, "uid", "ts_ms"),
            get_site_categories(domain_cats),
            "domain",
        )
        .groupBy("uid", F.col("category").alias("web_category"), "ts_ms")
        .agg(F.count("*").alias("n"))
    )
    increment = F.struct("ts_ms", F.col("n").alias("change"))
    expiry_ms = F.col("ts_ms") + lookback_ms + 1
    decrement = F.struct(expiry_ms.alias("ts_ms"), F.negative("n").alias("change"))
    deltas = materialize(touchpoints, "touches").select(
        "uid",
        "web_category",
        F.inline(F.array(increment, decrement)),
        F.lit(0).alias("purchases"),
    )

    period = times.period_index(F.col("ts_ms"), lookback_ms + 1).alias("period")
    purchases = (
        filter_not_null(
            filter_event_types(shop_visits, BUY), "uid", "ts_ms", "category"
        )
        .groupBy("uid", "ts_ms", period, shop_category())
        .agg(F.count("*").alias("purchases"))
    )
    active_categories = deltas.select("uid", period, "web_category").distinct()
    purchase_events = lookup_join(purchases, active_categories, ["uid", "period"]).drop(
        "period"
    )

    timeline = with_preceding_aggregates(
        deltas.unionByName(purchase_events, allowMissingColumns=True),
        group_by=["uid", "web_category"],
        order_by=["ts_ms", "purchases"],
        slice_by=_hour_index(),
        sums={"recent_visits": F.col("change")},
    )
    return (
        timeline.filter((F.col("purchases") > 0) & (F.col("recent_visits") > 0))
        .groupBy("shop_category", "web_category")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum(F.col("purchases") * F.col("recent_visits")).alias("pairs"),
        )
    )


def compute_category_affinity(
    shop_visits: DataFrame, visits: DataFrame, domain_cats: DataFrame
) -> DataFrame:
    """Compute the lift between browsing a web category and buying in a shop category.

    Only users with both kinds of activity are included. Each user is reduced to two small category
    sets, and users with identical sets are aggregated together.
    """
    categorized_visits = lookup_join(
        filter_not_null(visits, "uid").select("uid", "domain"),
        get_site_categories(domain_cats),
        "domain",
    )
    user_categories = (
        categorized_visits.select("uid", "category")
        .distinct()
        .unionByName(get_category_buyers(shop_visits), allowMissingColumns=True)
        .groupBy("uid")
        .agg(
            F.sort_array(F.collect_set("category")).alias("web"),
            F.sort_array(F.collect_set("shop_category")).alias("shop"),
        )
        .filter((F.size("web") > 0) & (F.size("shop") > 0))
    )
    category_set_counts = materialize(
        user_categories.groupBy("web", "shop").agg(F.count("*").alias("n")), "habits"
    )
    total_users = category_set_counts.agg(F.sum("n")).first()[0] or 0

    def count_users(output_col: str, *sources: str) -> DataFrame:
        df = category_set_counts
        for source in sources:
            df = df.withColumn(f"{source}_category", F.explode(source))
        return df.groupBy(*[f"{source}_category" for source in sources]).agg(
            F.sum("n").alias(output_col)
        )

    marginal_product = F.col("web_users").cast("double") * F.col("shop_users")
    lift = F.col("both_users").cast("double") * total_users / marginal_product
    return (
        count_users("both_users", "web", "shop")
        .join(count_users("web_users", "web"), "web_category")
        .join(count_users("shop_users", "shop"), "shop_category")
        .select(
            "web_category", "shop_category", "both_users", "web_users", "shop_users"
        )
        .withColumn("lift", lift)
    )


def compute_removal_effects(
    shop_visits: DataFrame, visits: DataFrame, domain_cats: DataFrame
) -> DataFrame:
    """Compute the share of first purchases that would be lost if each site category were removed.

    Spark aggregates the transitions in all user paths. The result scales with the number of
    category pairs rather than with traffic, and is solved as a Markov chain on the driver.
    """
    transitions = materialize(
        _count_path_transitions(shop_visits, visits, domain_cats), "steps"
    )
    categories = transitions.groupBy("category").agg(F.sum("touches").alias("touches"))
    category_names = [
        row["category"] for row in categories.take(MAX_CHAIN_CATEGORIES + 1)
    ]
    if len(category_names) > MAX_CHAIN_CATEGORIES:
        raise ValueError(
            f"Paths run through more than {MAX_CHAIN_CATEGORIES} site categories."
        )
    effects = _solve_markov_chain(category_names, transitions.collect())
    effect_by_category = F.map_from_arrays(
        literal_array(category_names, "string"), literal_array(effects, "double")
    )
    return categories.withColumn(
        "removal_effect", effect_by_category[F.col("category")]
    )


def _count_path_transitions(
    shop_visits: DataFrame, visits: DataFrame, domain_cats: DataFrame
) -> DataFrame:
    """Count transitions from `origin` (null at path start) to `category`, split by path conversion.

    Duplicate visits count toward `touches` but not `steps`, because self-transitions do not affect
    the outcome of a path.
    """
    first_purchases = (
        filter_not_null(filter_event_types(shop_visits, BUY), "uid", "ts_ms")
        .groupBy("uid")
        .agg(F.min("ts_ms").alias("bought_ms"))
    )
    touchpoints = (
        lookup_join(
            filter_not_null(visits, "uid", "ts_ms"),
            get_primary_categories(domain_cats),
            "domain",
        )
        .groupBy("uid", "ts_ms", "category")
        .agg(F.count("*").alias("n"))
    )
    has_purchase = F.col("bought_ms").isNotNull()
    path_touchpoints = lookup_join(
        touchpoints, materialize(first_purchases, "first-buys"), "uid", "left"
    ).filter(~has_purchase | (F.col("ts_ms") < F.col("bought_ms")))
    return (
        with_previous_row(
            path_touchpoints, ["uid"], ["ts_ms", "category"], slice_by=_hour_index()
        )
        .groupBy(
            F.col("previous.category").alias("origin"),
            "category",
            has_purchase.alias("buys"),
        )
        .agg(F.count("*").alias("steps"), F.sum("n").alias("touches"))
    )


def _solve_markov_chain(
    categories: list[str], transitions: list[Row]
) -> list[float | None]:
    """Return the removal effect of each category, or all None if there are no conversions.

    Removing a category loses exactly the conversions whose paths pass through it: the probability
    of ever reaching it times the probability of converting from it.
    """
    state_index = {name: position for position, name in enumerate(categories)}
    start_counts, entry_counts, conversion_counts = np.zeros((3, len(categories)))
    transition_counts = np.zeros((len(categories), len(categories)))
    for transition in transitions:
        target = state_index[transition["category"]]
        count = transition["steps"]
        entry_counts[target] += count
        conversion_counts[target] += count * transition["buys"]
        if transition["origin"] is None:
            start_counts[target] += count
        else:
            transition_counts[state_index[transition["origin"]], target] += count
            conversion_counts[state_index[transition["origin"]]] -= (
                count * transition["buys"]
            )
    if not conversion_counts.any():
        return [None] * len(categories)

    fundamental_matrix = np.linalg.inv(
        np.eye(len(categories)) - transition_counts / entry_counts[:, None]
    )
    conversion_prob = fundamental_matrix @ (conversion_counts / entry_counts)
    expected_reach = start_counts @ fundamental_matrix / np.diag(fundamental_matrix)
    return (
        expected_reach * conversion_prob / (start_counts @ conversion_prob)
    ).tolist()


def _hour_index() -> Column:
    return times.period_index(F.col("ts_ms"), times.HOUR_MS)
