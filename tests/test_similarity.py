"""Test set similarity and recommendation operators against brute-force references."""

import random
from collections import Counter
from itertools import combinations
from statistics import StatisticsError, correlation

import pytest

from footfall.operators import baskets
from footfall.operators.cooccurrence import compute_column_products
from footfall.operators.lookalikes import find_similar_users
from footfall.operators.ratings import compute_film_correlations
from footfall.operators.reach import build_reach_plan
from footfall.operators.recommendations import recommend_unseen_items
from tests.helpers import VISITS_SCHEMA, assert_same_rows, counted_work, make_df

EVENTS_SCHEMA = "event_type string, uid string, item_id string"
ITEM_NAMES = [f"i{n}" for n in range(20)] + ["", "é", "Я:1"]


def generate_item_sets(seed, users=60):
    """Generate per-user item sets with skewed popularity, plus one user with every item."""
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(len(ITEM_NAMES))]
    item_sets = {
        f"u{n}": set(rng.choices(ITEM_NAMES, weights, k=rng.randint(1, 12)))
        for n in range(users)
    }
    return item_sets | {"hot": set(ITEM_NAMES)}


def make_user_items_df(spark, item_sets):
    rows = [(uid, item) for uid, items in item_sets.items() for item in items]
    return make_df(spark, rows, "uid string, item string")


def generate_ratings(spark):
    """Return a ratings DataFrame and, per film pair, the ratings from users who rated both."""
    rng = random.Random(2)
    item_sets = generate_item_sets(2)
    ratings = {
        (uid, film): rng.choice([1, 4, 4, 5])
        for uid in item_sets
        for film in sorted(item_sets[uid])
    }
    co_ratings = {
        (a, b): [
            (ratings[uid, a], ratings[uid, b])
            for uid in item_sets
            if {a, b} <= item_sets[uid]
        ]
        for a, b in combinations(sorted(ITEM_NAMES), 2)
    }
    rows = [(*key, rating) for key, rating in ratings.items()]
    return (
        make_df(spark, rows, "user_id string, film_id string, rating int"),
        co_ratings,
    )


@pytest.mark.parametrize(
    ("block_columns", "tile_rows"), [(256, 1000), (2, 1000), (5, 15)]
)
def test_column_products_are_independent_of_tile_size(spark, block_columns, tile_rows):
    ratings_df, co_ratings = generate_ratings(spark)
    actual_df = compute_column_products(
        ratings_df, "user_id", "film_id", "rating", 3, block_columns, tile_rows
    )
    expected = [
        (*films, *map(sum, zip(*[(1, a, b, a * a, b * b, a * b) for a, b in pairs])))
        for films, pairs in co_ratings.items()
        if len(pairs) >= 3
    ]
    assert_same_rows(actual_df, expected)


def test_film_correlations(spark):
    def compute_pearson(pairs):
        try:
            return correlation(*zip(*pairs))
        except StatisticsError:
            return None

    ratings_df, co_ratings = generate_ratings(spark)
    expected = [
        (*films, len(p), compute_pearson(p))
        for films, p in co_ratings.items()
        if len(p) >= 3
    ]
    assert any(row[3] is None for row in expected)
    assert_same_rows(compute_film_correlations(ratings_df, min_raters=3), expected)


@pytest.mark.parametrize(("tile_users", "tile_items"), [(1000, 1000), (7, 1)])
def test_unseen_item_recommendations_are_independent_of_tile_size(
    spark, tile_users, tile_items
):
    rng = random.Random(12)
    seen_items = generate_item_sets(12, users=20)
    user_vectors, item_vectors = (
        {
            key: {f: rng.randint(-1, 2) for f in rng.sample(range(900), 60)}
            for key in keys
        }
        for keys in (seen_items, ITEM_NAMES)
    )
    expected = []
    for uid, user_vector in user_vectors.items():
        scores = {
            item: float(
                sum(
                    value * user_vector.get(feature, 0)
                    for feature, value in item_vector.items()
                )
            )
            for item, item_vector in item_vectors.items()
            if item not in seen_items[uid]
        }
        top_items = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:5]
        expected += [
            (uid, rank, *entry) for rank, entry in enumerate(top_items, start=1)
        ]

    def make_features_df(vectors, key_col):
        rows = [
            (key, *entry) for key, vector in vectors.items() for entry in vector.items()
        ]
        return make_df(spark, rows, f"{key_col} string, feature int, value int")

    input_dfs = (
        make_features_df(user_vectors, "uid"),
        make_features_df(item_vectors, "item"),
        make_user_items_df(spark, seen_items),
    )
    assert_same_rows(
        recommend_unseen_items(*input_dfs, 5, tile_users, tile_items), expected
    )


def reference_top_four_recommendations(item_sets):
    expected = []
    for uid, user_items in item_sets.items():
        scores = Counter()
        for other_items in item_sets.values():
            scores.update(
                dict.fromkeys(other_items - user_items, len(other_items & user_items))
            )
        top_items = sorted((+scores).items(), key=lambda entry: (-entry[1], entry[0]))[
            :4
        ]
        expected += [
            (uid, rank, *entry) for rank, entry in enumerate(top_items, start=1)
        ]
    return expected


@pytest.mark.parametrize("tile_terms", [baskets.TILE_TERMS, 200])
def test_also_bought_matches_reference(spark, as_if_large, tile_terms):
    item_sets = generate_item_sets(3)
    actual_df = baskets.recommend_also_bought(
        make_user_items_df(spark, item_sets), limit=4, tile_terms=tile_terms
    )
    assert_same_rows(actual_df, reference_top_four_recommendations(item_sets))


def test_also_bought_ignores_nulls_duplicates_and_items_without_co_purchases(spark):
    pairs = [
        ("u", "A b"),
        ("u", "a-b"),
        ("u", ""),
        ("", "a_b"),
        ("", None),
        ("w", "lone"),
    ]
    rows = [("buy", *pair) for pair in [*pairs, (None, "a_b"), (None, "c")]] * 2
    user_items_df = baskets.get_purchased_items(make_df(spark, rows, EVENTS_SCHEMA))
    assert_same_rows(baskets.recommend_also_bought(user_items_df), [("", 1, "", 1)])
    assert_same_rows(baskets.recommend_also_bought(user_items_df.limit(0)), [])


def test_also_bought_avoids_shuffling_all_user_candidate_pairs(spark, as_if_large):
    item_sets = {f"u{n}": {"popular"} for n in range(1000)}
    item_sets["hot"] = {"popular", *map(str, range(200))}
    with counted_work(spark) as metrics:
        actual_df = baskets.recommend_also_bought(
            make_user_items_df(spark, item_sets), limit=4
        )
        assert_same_rows(actual_df, reference_top_four_recommendations(item_sets))
    assert 0 < metrics["rows_shuffled"] < 1000 * 200 / 4


@pytest.mark.parametrize("max_size", [1, 4])
def test_frequent_itemsets(spark, max_size):
    item_sets = generate_item_sets(4, users=99)
    support_counts = Counter(
        subset
        for items in item_sets.values()
        for size in range(1, max_size + 1)
        for subset in combinations(sorted(items), size)
    )
    actual_df = baskets.find_frequent_itemsets(
        make_user_items_df(spark, item_sets), min_support=0.07, max_size=max_size
    )
    assert_same_rows(
        actual_df,
        [(subset, n, n / 100) for subset, n in support_counts.items() if n >= 7],
    )


@pytest.mark.parametrize(("threshold", "chunk_domains"), [(0.5, 2048), (0.6, 3)])
def test_similar_users_match_exact_jaccard_similarity(spark, threshold, chunk_domains):
    domain_sets = generate_item_sets(5, users=150)
    domain_sets |= {f"copy{n}": set(ITEM_NAMES[:6]) for n in range(5)} | {
        "nearly_hot": set(ITEM_NAMES[2:])
    }
    rows = [
        (uid, 0, domain) for uid, domains in domain_sets.items() for domain in domains
    ] * 2
    rows += [(None, 0, domain) for domain in ITEM_NAMES] + [("copy0", None, None)]
    eligible_uids = sorted(uid for uid in domain_sets if len(domain_sets[uid]) >= 5)
    pairs = [
        (
            a,
            b,
            len(domain_sets[a] & domain_sets[b]),
            len(domain_sets[a] & domain_sets[b]) / len(domain_sets[a] | domain_sets[b]),
        )
        for a, b in combinations(eligible_uids, 2)
    ]
    actual_df = find_similar_users(
        make_df(spark, rows, VISITS_SCHEMA), threshold, chunk_domains=chunk_domains
    )
    assert_same_rows(actual_df, [pair for pair in pairs if pair[3] >= threshold])


def test_reach_plan_picks_greedily_and_breaks_ties_by_name(spark):
    rng = random.Random(6)
    domain_sets = {f"u{n}": set(rng.sample(ITEM_NAMES, 2)) for n in range(60)}
    segment_uids = set(list(domain_sets)[::2])
    audiences = {
        domain: {uid for uid in domain_sets if domain in domain_sets[uid]}
        for domain in sorted(ITEM_NAMES)
    }
    expected, reached_uids = [], set()
    for rank in range(1, 7):
        best_domain = max(
            audiences,
            key=lambda domain: len(audiences[domain] & segment_uids - reached_uids),
        )
        incremental_reach = len(audiences[best_domain] & segment_uids - reached_uids)
        reached_uids |= audiences[best_domain]
        segment_reach = len(reached_uids & segment_uids)
        expected.append(
            (
                rank,
                best_domain,
                incremental_reach,
                segment_reach,
                len(reached_uids),
                segment_reach / len(segment_uids),
            )
        )

    visits_df = make_user_items_df(spark, domain_sets).toDF("uid", "domain")
    segment_df = make_df(
        spark, [(uid,) for uid in [*segment_uids, "absent"]], "uid string"
    )
    assert_same_rows(
        build_reach_plan(visits_df.union(visits_df), segment_df, picks=6), expected
    )
