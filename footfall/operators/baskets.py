"""Market basket analysis: item similarity, recommendations and frequent itemsets."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import slug
from footfall.operators.cooccurrence import compute_column_products
from footfall.operators.filters import filter_not_null, filter_event_types
from footfall.operators.joins import lookup_join, get_shuffle_partitions, skewed_join
from footfall.operators.ordering import top_n_per_group
from footfall.scratch import materialize
from footfall.sources.schemas import BUY

# Target number of recommendation score terms summed per task, which bounds task memory.
TILE_TERMS = 500_000


def get_purchased_items(events: DataFrame) -> DataFrame:
    """Return the distinct (uid, item) purchase pairs from shop visits or topic events."""
    purchases = filter_not_null(filter_event_types(events, BUY), "uid", "item_id")
    return purchases.select("uid", slug(F.col("item_id")).alias("item")).distinct()


def count_item_cooccurrences(user_items: DataFrame, min_users: int = 1) -> DataFrame:
    """Count the users shared by each item pair: item_a, item_b, shared_users."""
    products = compute_column_products(user_items, "uid", "item", min_rows=min_users)
    return products.toDF("item_a", "item_b", "shared_users")


def compute_item_cosine_similarity(item_events: DataFrame) -> DataFrame:
    """Compute the cosine similarity between the user sets of each item pair, per event type.

    User and item keys are prefixed with the event type, so one matrix product covers all types.
    """
    prefixed = item_events.select(
        *[F.concat_ws(":", "event_type", name).alias(name) for name in ("uid", "item")]
    )
    user_items = materialize(prefixed.distinct(), "user-items")
    user_counts = user_items.groupBy("item").count()
    pairs = lookup_join(
        count_item_cooccurrences(user_items),
        user_counts.toDF("item_a", "users_a"),
        "item_a",
    )
    pairs = lookup_join(pairs, user_counts.toDF("item_b", "users_b"), "item_b")
    norm = F.sqrt(F.col("users_a").cast("double") * F.col("users_b"))
    return pairs.select(
        F.substring_index("item_a", ":", 1).alias("event_type"),
        *[F.split(name, ":", 2)[1].alias(name) for name in ("item_a", "item_b")],
        "shared_users",
        (F.col("shared_users") / norm).alias("cosine"),
    )


def recommend_also_bought(
    user_items: DataFrame, limit: int = 10, tile_terms: int = TILE_TERMS
) -> DataFrame:
    """Return each user's top items that they have not yet purchased: uid, place, item, score.

    A candidate's score is the sum of its co-occurrence counts with the user's items and must be
    positive. There is one term per (buyer, item, candidate), which is too many to shuffle, so the
    work is partitioned into tiles of one user shard and one candidate group. Each task expands its
    tile into about `tile_terms` terms, sums them locally and emits only each user's top scores.
    """
    user_items = materialize(user_items, "user-items")
    cooccurrences = materialize(
        count_item_cooccurrences(user_items), "overlaps"
    ).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, candidate)",
        "shared_users AS score",
    )
    num_shards, num_groups = _compute_tile_grid(user_items, cooccurrences, tile_terms)

    shard = F.pmod(F.xxhash64("uid"), num_shards).alias("shard")
    buyers = user_items.groupBy("item", shard).agg(
        F.collect_list(F.struct("uid")).alias("buyers")
    )
    # Add each item as its own candidate with a null score to mark it as already purchased.
    self_pairs = user_items.select("item", F.col("item").alias("candidate")).distinct()
    # Candidate lists are replicated to every shard and compress much better when sorted.
    sorted_candidates = F.sort_array(F.collect_list(F.struct("candidate", "score")))
    candidates = (
        cooccurrences.unionByName(self_pairs, allowMissingColumns=True)
        .groupBy("item", _item_group(num_groups).alias("group"))
        .agg(F.map_from_entries(sorted_candidates).alias("candidates"))
    )
    scores = (
        skewed_join(buyers, materialize(candidates, "candidates"), ["item"])
        .withColumn("tile", (F.col("shard") * num_groups + F.col("group")).cast("int"))
        .repartitionById(num_shards * num_groups, "tile")
        .select("tile", "candidates", F.inline("buyers"))
        .select("tile", "uid", F.explode("candidates").alias("item", "score"))
        .groupBy("tile", "uid", "item")
        .agg(
            F.sum("score").alias("score"), F.count_if(F.isnull("score")).alias("owned")
        )
    )
    top_items = top_n_per_group(
        scores.filter("owned = 0"), ["uid"], [F.desc("score"), "item"], limit
    )
    return top_items.select("uid", "place", "item", "score")


def _compute_tile_grid(
    user_items: DataFrame, cooccurrences: DataFrame, tile_terms: int
) -> tuple[int, int]:
    """Return the number of user shards and candidate groups for about `tile_terms` terms per tile.

    A user has at most one term per row of `cooccurrences`, and a candidate at most one per purchase.
    The grid has enough groups to split the former, enough shards to split the latter, and at least
    one tile per core.
    """
    indicators = user_items.select("item", F.lit(1).alias("buyers")).unionByName(
        cooccurrences.select("item", F.lit(1).alias("partners")),
        allowMissingColumns=True,
    )
    item_counts = indicators.groupBy("item").agg(
        *[F.sum(name).alias(name) for name in ("buyers", "partners")]
    )
    totals = item_counts.selectExpr(
        "sum(buyers)", "sum(partners)", "sum(buyers * partners)"
    ).first()
    num_purchases, num_pairs, num_terms = (total or 1 for total in totals)
    num_tiles = max(
        num_terms / tile_terms,
        cooccurrences.sparkSession.sparkContext.defaultParallelism,
    )
    num_groups = math.ceil(num_pairs / tile_terms)
    return (
        math.ceil(max(num_tiles / num_groups, num_purchases / tile_terms)),
        num_groups,
    )


def _item_group(num_groups: int) -> Column:
    """Hash candidates into groups, so a large basket spans tasks but each score's terms are colocated."""
    return F.pmod(F.xxhash64("candidate"), num_groups)


def find_frequent_itemsets(
    user_items: DataFrame,
    min_support: float = 0.002,
    min_baskets: int = 2,
    max_size: int = 3,
) -> DataFrame:
    """Return the frequent itemsets of up to `max_size` items: item_set, baskets, support.

    Pair counts come from the tiled matrix product. A larger itemset is counted only if all its
    pairs are frequent. FP-growth is avoided because it cannot limit itemset size, so two large,
    similar baskets would cause a combinatorial explosion.
    """
    user_items = materialize(user_items, "user-items")
    basket_count = user_items.select("uid").distinct().count()
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))

    item_counts = user_items.groupBy("item").agg(F.count("*").alias("baskets"))
    levels = [item_counts.select(F.array("item").alias("item_set"), "baskets")]
    if max_size >= 2:
        frequent_pairs = materialize(
            count_item_cooccurrences(user_items, min_count), "frequent-pairs"
        )
        pair_itemsets = frequent_pairs.select(
            F.array("item_a", "item_b"), "shared_users"
        )
        levels += [
            pair_itemsets.toDF("item_set", "baskets"),
            *_count_larger_itemsets(user_items, frequent_pairs, max_size),
        ]
    frequent_itemsets = reduce(DataFrame.unionByName, levels).filter(
        F.col("baskets") >= min_count
    )
    return frequent_itemsets.withColumn(
        "support", F.try_divide("baskets", F.lit(basket_count))
    )


def _count_larger_itemsets(
    user_items: DataFrame, frequent_pairs: DataFrame, max_size: int
) -> list[DataFrame]:
    """Count the candidate itemsets of each size from 3 to `max_size`.

    Itemsets are extended one item at a time within each basket. `options` holds the basket items
    that form a frequent pair with every item already in the set, so its length is bounded by the
    number of frequent items.
    """
    adjacency_lists = frequent_pairs.groupBy(F.col("item_a").alias("item")).agg(
        F.collect_list("item_b").alias("partners")
    )
    paired_items = frequent_pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("item")
    ).distinct()
    prefixes = (
        lookup_join(user_items, paired_items, "item", "left_semi")
        .repartition(get_shuffle_partitions(user_items.sparkSession), "uid")
        .groupBy("uid")
        .agg(F.collect_list("item").alias("options"))
        .filter(F.size("options") >= 3)
        .select("uid", F.array().cast("array<string>").alias("item_set"), "options")
    )
    extended_itemset = F.array_append("item_set", F.col("item")).alias("item_set")
    levels = []
    for size in range(1, max_size + 1):
        candidates = prefixes.withColumn("item", F.explode("options"))
        if size == 1:
            candidates = candidates.repartition(
                get_shuffle_partitions(frequent_pairs.sparkSession), "uid", "item"
            )
        if size >= 3:
            levels.append(
                candidates.groupBy(extended_itemset).agg(F.count("*").alias("baskets"))
            )
        if size < max_size:
            extensions = F.array_intersect("options", "partners").alias("options")
            prefixes = lookup_join(candidates, adjacency_lists, "item").select(
                extended_itemset, extensions
            )
    return levels
