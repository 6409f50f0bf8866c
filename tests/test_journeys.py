import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from footfall.functions.times import DAY_MS, MINUTE_MS, WEEK_MS
from footfall.operators import attribution, graphs, journeys
from footfall.operators.sessions import sessionize_visits
from footfall.sources.schemas import DOMAIN_CATEGORIES_SCHEMA, SHOP_VISITS_SCHEMA
from tests.helpers import VISITS_SCHEMA, assert_same_rows, make_df

SESSION_GAP_MS = 30 * MINUTE_MS


def make_purchases_df(spark, *purchases):
    rows = [
        (uid, "buy", "Toys", "x", price, timestamp)
        for uid, timestamp, price in purchases
    ]
    return make_df(spark, rows, SHOP_VISITS_SCHEMA)


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    rows = [
        ("u", -1, None),
        ("u", SESSION_GAP_MS - 1, "b"),
        ("u", SESSION_GAP_MS - 1, "a"),
        ("u", SESSION_GAP_MS - 1, "a"),
        ("u", 2 * SESSION_GAP_MS, None),
        ("u", None, "c"),
        (None, 0, "c"),
    ]
    expected = [
        ("u", 1, -1, SESSION_GAP_MS - 1, 4, 2, "a"),
        ("u", 2, 2 * SESSION_GAP_MS, 2 * SESSION_GAP_MS, 1, 0, None),
    ]
    assert_same_rows(sessionize_visits(make_df(spark, rows, VISITS_SCHEMA)), expected)


def test_transitions_skip_invalid_visits_and_long_gaps(spark):
    visits = [
        (SESSION_GAP_MS, "b"),
        (SESSION_GAP_MS, "a"),
        (SESSION_GAP_MS + 1, None),
        (2 * SESSION_GAP_MS, "a"),
        (3 * SESSION_GAP_MS + 1, "c"),
    ]
    rows = [("u", *visit) for visit in visits] * 2 + [("v", 0, "a"), ("v", 1, "c")]
    expected = [("a", "b", 1, 1, 0.5), ("a", "c", 1, 1, 0.5), ("b", "a", 1, 1, 1.0)]
    assert_same_rows(
        journeys.aggregate_transitions(make_df(spark, rows, VISITS_SCHEMA)), expected
    )


def test_every_purchase_is_attributed_exactly_once(spark):
    visits = make_df(
        spark,
        [("u", 0, "b"), ("u", 0, "a"), ("u", 5, None), (None, 0, "z")],
        VISITS_SCHEMA,
    )
    attributed = [("u", 0, 1), ("u", WEEK_MS, 2), ("u", WEEK_MS, None)]
    unattributed = [
        ("u", -1, 10),
        ("u", WEEK_MS + 1, 20),
        ("u", None, 40),
        (None, 1, -80),
    ]
    actual = attribution.attribute_last_touch(
        make_purchases_df(spark, *attributed, *unattributed), visits
    )
    assert_same_rows(actual, [("a", 3, 3), ("(none)", 4, -10)])


def test_pre_purchase_lookback_window_includes_both_bounds(spark, as_if_large):
    rng = random.Random(6)

    def random_timestamp():
        return rng.randint(-4, 8) * DAY_MS // 2 + rng.choice([-1, 0, 1])

    visits = [
        (rng.choice("uuv"), random_timestamp(), rng.choice("ab")) for _ in range(40)
    ]
    purchases = [(rng.choice("uuvw"), random_timestamp(), 1) for _ in range(60)]
    lookup = [("a", "news"), ("a", "news"), ("b", "cars")]
    expected = []
    for domain, category in set(lookup):
        visits_per_purchase = [
            sum(
                v[0] == uid and v[2] == domain and 0 <= timestamp - v[1] <= DAY_MS
                for v in visits
            )
            for uid, timestamp, _ in purchases
        ]
        expected.append(
            (
                "toys",
                category,
                sum(map(bool, visits_per_purchase)),
                sum(visits_per_purchase),
            )
        )
    actual = attribution.count_pre_purchase_browsing(
        make_purchases_df(spark, *purchases),
        make_df(spark, visits, VISITS_SCHEMA),
        make_df(spark, lookup, DOMAIN_CATEGORIES_SCHEMA),
    )
    assert_same_rows(actual, expected)


def reference_conversion_probability(paths, removed_state=None):
    """Compute the conversion probability by iterating the paths' Markov chain to convergence."""
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    probabilities = Counter()
    for _ in range(1000):
        previous = probabilities
        probabilities = Counter({"Buy": 1.0})
        for (source, target), count in transition_counts.items():
            if target != removed_state:
                probabilities[source] += (
                    count / outgoing_counts[source] * previous[target]
                )
    return probabilities["Start"]


def test_removal_effects_match_reference_implementation(spark):
    rng = random.Random(7)
    visits = [
        (
            f"u{rng.randint(0, 30)}",
            rng.randint(0, 9) * SESSION_GAP_MS,
            rng.choice("aabcde"),
        )
        for _ in range(200)
    ]
    first_purchase_times = {
        f"u{n}": rng.randint(0, 10) * SESSION_GAP_MS for n in range(12)
    }
    category_by_domain = {"a": "cars", "b": "news", "c": "news", "d": "sport"}

    paths = []
    for uid in {visit[0] for visit in visits}:
        touchpoints = sorted(
            (timestamp, category_by_domain[domain])
            for user, timestamp, domain in visits
            if user == uid
            and domain in category_by_domain
            and timestamp < first_purchase_times.get(uid, float("inf"))
        )
        if touchpoints:
            final_state = "Buy" if uid in first_purchase_times else "Lost"
            paths.append(
                ["Start", *[category for _, category in touchpoints], final_state]
            )
    occurrences = Counter(state for path in paths for state in path[1:-1])
    expected = [
        (
            category,
            count,
            1
            - reference_conversion_probability(paths, category)
            / reference_conversion_probability(paths),
        )
        for category, count in occurrences.items()
    ]

    purchases = [
        (uid, timestamp + delay, 1)
        for uid, timestamp in first_purchase_times.items()
        for delay in (0, SESSION_GAP_MS)
    ]
    lookup = make_df(
        spark,
        [*category_by_domain.items(), ("a", "zoo"), ("e", None)],
        DOMAIN_CATEGORIES_SCHEMA,
    )
    visits_df = make_df(
        spark, visits + [(None, 0, "a"), ("u1", None, "a")], VISITS_SCHEMA
    )
    purchases_df = make_purchases_df(spark, *purchases, ("u20", None, 1))
    assert_same_rows(
        attribution.compute_removal_effects(purchases_df, visits_df, lookup), expected
    )


def test_removal_effects_are_null_without_purchases(spark):
    visits = make_df(spark, [("u", 0, "a")], VISITS_SCHEMA)
    lookup = make_df(spark, [("a", "x")], DOMAIN_CATEGORIES_SCHEMA)
    assert_same_rows(
        attribution.compute_removal_effects(make_purchases_df(spark), visits, lookup),
        [("x", 1, None)],
    )


def test_pagerank_matches_power_iteration(spark, as_if_large):
    edges = [(0, 1, 0.25), (0, 2, 0.75), (1, 0, 1.0), (3, 0, 1.0)]
    transition_matrix = np.zeros((5, 5))
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix[[2, 4]] = 0.2
    scores = np.full(5, 0.2)
    for _ in range(4):
        scores = 0.15 / 5 + 0.85 * scores @ transition_matrix

    nodes = spark.range(5).toDF("node")
    edge_schema = "source bigint, target bigint, share double"
    actual = graphs.pagerank(
        nodes, make_df(spark, edges, edge_schema), iterations=4, damping=0.85
    )
    assert_same_rows(actual, enumerate(scores.tolist()))


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handles_long_chains(spark, shuffled):
    chain = list(range(100, 140))
    if shuffled:
        random.Random(8).shuffle(chain)
    edges = [
        sorted(edge)
        for edge in [*pairwise(chain), (1, 2), (2, 3), (1, 3), (7, 9), (8, 9)]
    ]
    expected = [
        (node, min(component))
        for component in (chain, (1, 2, 3), (7, 8, 9))
        for node in component
    ]
    actual = graphs.connected_components(make_df(spark, edges, "low int, high int"))
    assert_same_rows(actual, expected)
