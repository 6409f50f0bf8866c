import random

import pytest

from footfall.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from footfall.operators import identities, shop
from footfall.sources.schemas import SHOP_VISITS_SCHEMA
from tests.helpers import VISITS_SCHEMA, assert_same_rows, make_df


def shop_visits(spark, events):
    rows = [
        (uid, event_type, "c", "x", price, ts) for uid, event_type, ts, price in events
    ]
    return make_df(spark, rows, SHOP_VISITS_SCHEMA)


def test_funnel_counts_only_purchases_at_or_after_first_view(spark):
    events_by_user = {
        "bought_before": [("buy", 0), ("view", 1)],
        "same_moment": [("buy", -DAY_MS), ("view", 5), ("buy", 5), ("buy", DAY_MS - 1)],
        "returns": [("view", 0), ("buy", DAY_MS - 1), ("buy", DAY_MS)],
        "never_views": [("buy", 0), ("buy", DAY_MS)],
    }
    events = [
        (uid, *event, 1)
        for uid, user_events in events_by_user.items()
        for event in user_events
    ]
    assert_same_rows(
        shop.compute_conversion_funnel(shop_visits(spark, events)),
        [("x", 3, 2, 1, 2 / 3)],
    )


def test_tied_values_get_equal_rfm_scores(spark, as_if_large):
    rng = random.Random(9)
    events = [
        (
            f"u{rng.randint(0, 60)}",
            "buy",
            rng.randint(0, 30),
            rng.choice([None, -5, 5, 5, 70]),
        )
        for _ in range(120)
    ]
    rfm_by_user = {}
    for uid, _, ts, price in events:
        last_ts, count, total_spend = rfm_by_user.get(uid, (ts, 0, 0))
        rfm_by_user[uid] = (max(last_ts, ts), count + 1, total_spend + (price or 0))

    def compute_quintile(metric_index, value):
        return 1 + 5 * sum(
            other[metric_index] < value for other in rfm_by_user.values()
        ) // len(rfm_by_user)

    expected = [
        (uid, *rfm, *map(compute_quintile, range(3), rfm))
        for uid, rfm in rfm_by_user.items()
    ]
    assert_same_rows(shop.compute_rfm_scores(shop_visits(spark, events)), expected)


def test_hour_with_missing_revenue_is_flagged_as_anomaly(spark):
    events = [("u", "buy", day * DAY_MS + HOUR_MS, 100 + day) for day in range(7)]
    hourly_df = shop.detect_revenue_anomalies(
        shop_visits(spark, [*events, ("u", None, 7 * DAY_MS, 1)])
    )
    assert hourly_df.count() == 8 * 24
    anomalies_df = hourly_df.filter("unusual").select("start_ts", "revenue", "usual")
    assert_same_rows(anomalies_df, [((7 * DAY_MS + HOUR_MS) // 1000, 0, 103.0)])


def test_distinguishes_automated_users_from_power_users(spark):
    # Synthetic activity: fifty typical users and four outliers.
    typical_rows = [
        (f"u{n}", visit * MINUTE_MS, "a")
        for n in range(50)
        for visit in range(5 + n % 5)
    ]
    power_user_rows = [
        ("keen", n * DAY_MS + m * MINUTE_MS, f"d{m}")
        for n in range(9)
        for m in range(60)
    ]
    crawler_rows = [("crawler", n * 200, f"d{n}") for n in range(500)]
    kiosk_rows = [("kiosk", n * 3 * MINUTE_MS, "a") for n in range(500)]
    rows_with_nulls = [("untimed", None, None)] * 500 + [(None, 0, "a")]
    activity_df = make_df(
        spark,
        typical_rows + power_user_rows + crawler_rows + kiosk_rows + rows_with_nulls,
        VISITS_SCHEMA,
    )

    classified_df = identities.detect_automated_users(activity_df)
    expected = [
        ("crawler", ["volume", "breadth", "bursts"], True),
        ("kiosk", ["volume", "sleepless", "restless"], True),
        ("keen", ["volume", "breadth"], False),
        ("untimed", ["volume"], False),
    ]
    flagged_df = classified_df.filter("size(signals) > 0")
    assert_same_rows(flagged_df.select("uid", "signals", "is_automated"), expected)
    assert_same_rows(
        identities.exclude_automated_users(activity_df, classified_df),
        typical_rows + power_user_rows + rows_with_nulls,
    )
