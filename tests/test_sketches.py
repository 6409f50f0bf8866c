import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest

from footfall.functions.times import DAY_MS
from footfall.jobs.active_users import read_rolling_users, save_daily_sketches
from footfall.operators import sketches
from footfall.sources.schemas import SHOP_VISITS_SCHEMA
from tests.helpers import VISITS_SCHEMA, assert_same_rows, make_df


def approx_count(true_count):
    return pytest.approx(true_count, rel=0.05)


def test_reach_estimates_are_within_tolerance_and_zero_only_without_overlap(spark):
    rows = [(f"u{n}", 0, "portal") for n in range(30_000)] + [
        ("u0", 0, "portal")
    ] * 15_000
    rows += [("u1", 0, "niche"), ("u1", 0, "niche"), ("", 0, "blank")]
    segment_df = make_df(spark, [(f"u{n}",) for n in range(0, 30_000, 3)], "uid string")
    actual_df = sketches.estimate_domain_reach(
        make_df(spark, rows, VISITS_SCHEMA), segment_df
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == {
        "portal": (45_000, approx_count(30_000), approx_count(10_000)),
        "niche": (2, 1, 0),
        "blank": (1, 1, 0),
    }


def test_estimates_are_independent_of_order_duplicates_and_partitioning(spark):
    rows = [
        (f"u{n}", 0, str(cardinality))
        for cardinality in (5, 900, 2500, 20_000)
        for n in range(cardinality)
    ]
    estimate_dfs = [
        make_df(spark, input_rows, VISITS_SCHEMA)
        .repartition(num_partitions)
        .groupBy("domain")
        .agg(sketches.approx_distinct_users())
        for input_rows, num_partitions in ((rows, 1), (rows[::-3] + rows, 1), (rows, 7))
    ]
    for estimate_df in estimate_dfs[1:]:
        assert_same_rows(estimate_df, estimate_dfs[0])


def test_rolling_user_counts_merge_overlapping_daily_sketches(spark, tmp_path):
    rng = random.Random(10)
    days = [0, 1, 6, 7, 27, 28, 90]
    rows = [
        (f"u{rng.randint(0, 9000)}", rng.choice(days) * DAY_MS, "a")
        for _ in range(20_000)
    ]
    for batch in (
        rows[:15_000],
        rows[10_000:] + [(None, 5 * DAY_MS, "a"), ("u1", None, "a")],
    ):
        save_daily_sketches(make_df(spark, batch, VISITS_SCHEMA), str(tmp_path))

    def get_expected_user_count(end_day, window_days):
        return approx_count(
            len(
                {
                    uid
                    for uid, ts, _ in rows
                    if 0 <= end_day - ts // DAY_MS < window_days
                }
            )
        )

    assert {
        row[0]: row[1:] for row in read_rolling_users(spark, str(tmp_path)).collect()
    } == {
        date(1970, 1, 1)
        + timedelta(day): tuple(
            get_expected_user_count(day, window_days) for window_days in (1, 7, 28)
        )
        for day in days
    }


def test_quantiles_are_observed_prices_within_rank_tolerance(spark):
    rng = random.Random(11)
    prices = sorted(int(rng.lognormvariate(8, 2)) - 50 for _ in range(60_000))
    rows = [(None, "buy", None, None, price, None) for price in [*prices, None]]
    rng.shuffle(rows)
    (actual_row,) = sketches.estimate_order_value_quantiles(
        make_df(spark, rows, SHOP_VISITS_SCHEMA)
    ).collect()
    assert actual_row[:2] == ("(none)", len(prices))
    for quantile, price in zip((0.5, 0.9, 0.99), actual_row[2:], strict=True):
        min_rank = bisect_left(prices, price) + 1
        max_rank = bisect_right(prices, price)
        assert min_rank <= max_rank
        assert (
            min_rank - 0.005 * len(prices)
            <= quantile * len(prices)
            <= max_rank + 0.005 * len(prices)
        )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"portal": 21_000, "at": 60, "half": 29} | {f"d{n}": 1 for n in range(38_911)}
    )
    visits_df = make_df(
        spark, [("u", 0, domain) for domain in counts.elements()], VISITS_SCHEMA
    )
    heavy_hitters = sketches.find_heavy_hitter_domains(visits_df).collect()
    assert {(row.domain, row.all_visits) for row in heavy_hitters} == {
        ("portal", 60_000),
        ("at", 60_000),
    }
    assert all(0 <= row.visits - counts[row.domain] <= 18 for row in heavy_hitters)
    assert sketches.find_heavy_hitter_domains(visits_df.limit(0)).isEmpty()
