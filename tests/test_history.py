import random

import pyarrow.parquet as pq
import pytest

from footfall import scratch
from footfall.functions.times import HOUR_MS, WEEK_MS
from footfall.operators.history import build_point_in_time_features
from footfall.operators.joins import mark_hot_keys
from tests.helpers import assert_same_rows, make_df, get_physical_plan

EVENTS_SCHEMA = (
    "msg_partition int, msg_offset bigint, uid string, event_type string, "
    "event_ms bigint, item string"
)
VISITS_SCHEMA = "uid string, ts_ms bigint"


def reference_features(event, events, visits):
    _, _, uid, _, event_ms, item = event
    prior_events = [
        (row[3], row[5]) for row in events if row[2] == uid and row[4] < event_ms
    ]
    prior_types = [event_type for event_type, _ in prior_events]
    prior_visit_ms = [
        ms for user, ms in visits if user == uid and ms is not None and ms < event_ms
    ]
    hours = [ms // HOUR_MS % 24 for ms in prior_visit_ms]
    daypart_counts = [
        sum(9 <= hour < 18 for hour in hours),
        sum(hour >= 18 for hour in hours),
    ]
    return (
        *event,
        *[prior_types.count(event_type) for event_type in ("view", "buy")],
        *[prior_events.count((event_type, item)) for event_type in ("view", "buy")],
        len(prior_visit_ms),
        sum(event_ms - ms <= WEEK_MS for ms in prior_visit_ms),
        *[
            count / len(prior_visit_ms) if prior_visit_ms else None
            for count in daypart_counts
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_point_in_time_features_match_reference_for_hot_and_cold_keys(spark):
    choice = random.Random(1).choice
    users = ["hot"] * 40 + [f"u{n}" for n in range(60)]
    boundaries = [
        week * WEEK_MS + hour * HOUR_MS for week in (-1, 0, 1) for hour in (0, 9, 18)
    ]
    timestamps = [boundary + delta for boundary in boundaries for delta in (-1, 0, 1)]
    events = [
        (
            0,
            offset,
            choice(users),
            choice(["view", "buy"]),
            choice(timestamps),
            choice("xyz"),
        )
        for offset in range(600)
    ]
    events += [*events[:30], (1, 0, "only_shops", "buy", 0, "x")]
    visits = [(choice([*users, None]), choice([*timestamps, None])) for _ in range(600)]
    visits += [(uid, ms) for uid in ("hot", "u0") for ms in (-(2**63), 2**63 - 1)]

    features_df = build_point_in_time_features(
        make_df(spark, events, EVENTS_SCHEMA), make_df(spark, visits, VISITS_SCHEMA)
    )
    assert_same_rows(
        features_df, [reference_features(event, events, visits) for event in events]
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_counts_avoid_checkpoint_and_sort_merge_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "checkpoint_root", lambda _: str(tmp_path))
    events_df = make_df(
        spark, [(0, n, f"u{n}", "view", 9, "x") for n in range(100)], EVENTS_SCHEMA
    )
    visits_df = make_df(
        spark, [(f"u{n}", ms) for n in range(100) for ms in range(5)], VISITS_SCHEMA
    )
    features_df = build_point_in_time_features(events_df, visits_df)
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 100
    )
    assert "SortMergeJoin" not in get_physical_plan(features_df)


def test_mark_hot_keys_flags_only_skewed_keys(spark):
    visits_df = make_df(
        spark, [("hot", 0)] * 50 + [(f"u{n}", 0) for n in range(100)], VISITS_SCHEMA
    )
    assert_same_rows(
        mark_hot_keys(visits_df, ["uid"], "hot").filter("hot"), [("hot", 0, True)] * 50
    )
