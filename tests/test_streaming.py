"""Test streaming jobs. Each batch is a separate run, which also exercises checkpoint recovery."""

import json

import pytest

from footfall.functions.times import DAY_MS, HOUR_MS, LIMIT_MS, MINUTE_MS, utc_ms
from footfall.jobs.matrix import FULL, save_matrix
from footfall.session import temporary_setting
from footfall.sources.schemas import CLIENTS_SCHEMA
from footfall.sources.stores import ParquetTable
from footfall.sources.topics import FileMessageSink
from footfall.streaming import conversions, hourly, items, landing, sessions
from footfall.streaming.schedule import StreamConfig
from footfall.streaming.tables import StreamTable
from tests.helpers import AppendableTopic, assert_same_rows, make_event, write_table

SESSION_GAP_MS = 30 * MINUTE_MS


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, tmp_path, output):
    """Return a function that appends payloads to a topic and runs a job until it consumes them."""
    source = AppendableTopic(tmp_path / "topic")
    stream_config = StreamConfig(str(tmp_path / "state"), interval=None, partitions=2)

    def run_batch(job, payloads, target=output, arrival="2024-03-01", **options):
        query = job(
            spark,
            source.add(*payloads, arrival=arrival),
            target,
            stream_config,
            **options,
        )
        query.awaitTermination()
        return query

    return run_batch


def count_state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def delete_last_commit(tmp_path):
    """Delete the last commit to simulate a failure after a batch's write and force a replay."""
    commits_dir = tmp_path / "state" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def test_hourly_metrics_are_republished_until_window_closes(spark, run, output):
    sink = FileMessageSink(output)
    batches = [
        [make_event("buy", -1, price=5), make_event("buy", 10 * MINUTE_MS, price=100)],
        [make_event("buy", 20 * MINUTE_MS, price=50), make_event("view", 4 * HOUR_MS)],
        [
            make_event("buy", 3 * HOUR_MS - 1, price=1),
            make_event("buy", 3 * HOUR_MS, price=2),
        ],
    ]
    for payloads in batches:
        query = run(hourly.publish_hourly_metrics, payloads, sink)

    messages = [json.loads(row["value"]) for row in sink.read(spark).collect()]
    totals = sorted((message["start_ts"], message["revenue"]) for message in messages)
    assert totals == [(-3600, 5), (0, 100), (0, 150), (10_800, 2), (14_400, 0)]
    assert [message["start_ts"] for message in messages if "aov" not in message] == [
        14_400
    ]
    assert count_state_rows(query) == 2


def test_window_closes_immediately_when_no_data_batches_are_disabled(
    spark, run, output
):
    sink = FileMessageSink(output)
    with temporary_setting(
        spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
    ):
        for event_time in (2 * HOUR_MS, 0):
            run(hourly.publish_hourly_metrics, [make_event("view", event_time)], sink)
    assert_same_rows(
        hourly.get_latest_metrics(sink.read(spark)).select("start_ts"), [(7200,)]
    )


def test_max_ahead_prevents_far_future_events_from_advancing_watermark(
    spark, run, output
):
    sink = FileMessageSink(output)
    for event_time in (LIMIT_MS, "2024-03-02"):
        run(
            hourly.publish_hourly_metrics,
            [make_event("view", event_time)],
            sink,
            max_ahead="1 day",
        )
    actual_df = hourly.get_latest_metrics(sink.read(spark)).select("start_ts")
    assert_same_rows(actual_df, [(utc_ms("2024-03-02") // 1000,)])


@pytest.mark.parametrize(
    "job",
    [
        sessions.track_shop_sessions,
        conversions.match_views_to_buys,
        landing.pass_on_once,
    ],
)
def test_late_batch_state_lookups_do_not_grow_with_history(run, monkeypatch, job):
    monkeypatch.delattr(StreamTable, "read")
    lookup_counts = []
    for users in (range(30), range(30, 300)):
        run(
            job,
            [
                make_event("view", day * DAY_MS, f"u{n}")
                for n in users
                for day in range(10)
            ],
        )
        query = run(
            job,
            [make_event("buy", day * DAY_MS + 1, f"u{users[0]}") for day in range(10)],
        )
        (state_operator,) = query.lastProgress.stateOperators
        lookup_counts.append(state_operator.customMetrics["rocksdbGetCount"])
    assert 0 < lookup_counts[1] <= 1.2 * lookup_counts[0]


def test_deduplicates_late_events_and_replayed_batches(spark, run, output, tmp_path):
    original_event = make_event("buy", 5, uid=None)
    distinct_event = make_event("buy ", 5, uid=None)
    reordered_duplicate = json.dumps(
        json.loads(original_event) | {"extra": 1}, sort_keys=True
    )
    run(
        landing.pass_on_once,
        [original_event] * 50
        + [make_event("view", 99 * DAY_MS), make_event("view", None)],
    )
    run(landing.pass_on_once, [reordered_duplicate, distinct_event])
    delete_last_commit(tmp_path)
    run(landing.pass_on_once, [original_event, distinct_event])
    actual_df = landing.read_forwarded_events(spark, output).select("event_type")
    assert_same_rows(actual_df, [("buy",), ("buy ",), ("view",)])


@pytest.mark.parametrize(
    ("job", "rows_per_event"),
    [
        (landing.pass_on_once, 1),
        (hourly.track_unique_visitors, 1),
        (items.track_trending_items, 4),
    ],
)
def test_watermark_bounds_state_size(run, job, rows_per_event):
    query = run(
        job,
        [make_event("view", day * DAY_MS) for day in range(1, 9)],
        lateness="1 hour",
    )
    assert count_state_rows(query) == rows_per_event


def test_landing_is_idempotent_on_batch_replay(spark, run, output, tmp_path):
    run(landing.land_continuously, [make_event("buy", 0), make_event("cart", 0)])
    delete_last_commit(tmp_path)
    run(landing.land_continuously, [make_event("buy", 0), make_event("view", None)])
    actual_df = landing.read_landed_events(spark, output).select(
        "msg_offset", "event_type", "p_date"
    )
    assert_same_rows(
        actual_df, [(0, "buy", "19700101"), (2, "buy", "19700101"), (3, "view", None)]
    )
    assert save_matrix(spark, FULL, output, f"{tmp_path}/matrix") == "19700101"
    assert_same_rows(spark.read.parquet(f"{tmp_path}/matrix/19700101"), [("u", 2, 1)])


def test_matrix_cell_updates_are_idempotent_on_batch_replay(
    spark, run, output, tmp_path
):
    run(items.track_cells, [make_event("view", 9), make_event("buy", None)])
    delete_last_commit(tmp_path)
    query = run(
        items.track_cells,
        [make_event("view", 3, item="X"), make_event("view", 1, uid=None)],
    )
    assert count_state_rows(query) == 0
    expected = [("u", "view_x", 2, 9), ("u", "buy_x", 1, None)]
    assert_same_rows(items.cells_table(output).read(spark), expected)


def test_late_events_merge_sessions_and_update_session_start(
    spark, run, output, tmp_path
):
    table = sessions.sessions_table(output)
    run(
        sessions.track_shop_sessions,
        [
            make_event("view", SESSION_GAP_MS),
            make_event("buy", 3 * SESSION_GAP_MS, price=2.5),
        ],
    )
    assert table.read(spark).count() == 2
    run(
        sessions.track_shop_sessions,
        [make_event("cart", 2 * SESSION_GAP_MS), make_event("view", SESSION_GAP_MS)],
    )
    delete_last_commit(tmp_path)
    run(
        sessions.track_shop_sessions,
        [make_event("view", 0), make_event("view", 4 * SESSION_GAP_MS + 1)],
    )
    expected = [
        ("u", 0, 3 * SESSION_GAP_MS, 5, 3, 1, 2.5),
        ("u", 4 * SESSION_GAP_MS + 1, 4 * SESSION_GAP_MS + 1, 1, 1, 0, 0.0),
    ]
    assert_same_rows(table.read(spark), expected)


def test_late_events_extend_existing_sessions_across_sparse_dates(spark, run, output):
    day_starts_ms = [n**3 * DAY_MS for n in range(-1, 8)]
    for offset_ms in (-SESSION_GAP_MS, 0):
        run(
            sessions.track_shop_sessions,
            [make_event("view", ts + offset_ms) for ts in day_starts_ms],
        )
    actual_df = (
        sessions.sessions_table(output)
        .read(spark)
        .select("start_ms", "end_ms", "events")
    )
    assert_same_rows(actual_df, [(ts - SESSION_GAP_MS, ts, 2) for ts in day_starts_ms])


def test_watermarked_session_is_written_only_after_it_closes(spark, run, output):
    def process_views(*offsets_ms):
        payloads = [make_event("view", DAY_MS + offset_ms) for offset_ms in offsets_ms]
        return run(sessions.track_shop_sessions, payloads, lateness="2 hours")

    table = sessions.sessions_table(output)
    process_views(0, 2 * SESSION_GAP_MS)
    assert table.read(spark).isEmpty()
    assert [
        operator.numRowsTotal
        for operator in process_views(
            SESSION_GAP_MS, DAY_MS
        ).lastProgress.stateOperators
    ] == [1, 1]
    assert_same_rows(
        table.read(spark), [("u", DAY_MS, DAY_MS + 2 * SESSION_GAP_MS, 3, 3, 0, 0.0)]
    )


def test_reminder_is_emitted_after_one_inactive_day_and_updated_by_late_events(
    spark, run, output, tmp_path
):
    def run_and_read_reminders(arrival, *payloads):
        run(
            sessions.track_item_spells,
            [make_event("buy", arrival, uid="v"), *payloads],
            arrival=arrival,
        )
        return sessions.reminders_table(output).read(spark)

    assert run_and_read_reminders(
        "1970-01-02 00:00:00.005", make_event("view", 0), make_event("view", 5)
    ).isEmpty()
    assert_same_rows(
        sessions.read_pending_reminders(spark, output), [("u", "x", 0, 5, 2)]
    )
    assert_same_rows(
        run_and_read_reminders("1970-01-02 00:00:00.006"), [("u", "x", 0, 5, 2)]
    )
    delete_last_commit(tmp_path)
    assert_same_rows(
        run_and_read_reminders("1970-01-09", make_event("view", 3)),
        [("u", "x", 0, 5, 3)],
    )
    assert run_and_read_reminders("1970-01-09", make_event("buy", DAY_MS + 5)).isEmpty()


def test_item_sessions_share_state_keys_to_reduce_python_calls(spark, run, output):
    pairs = [(f"u{n % 50}", f"i{n // 50}") for n in range(1000)]
    query = run(
        sessions.track_item_spells, [make_event("view", 0, *pair) for pair in pairs]
    )
    assert 900 < count_state_rows(query) < len(pairs)
    assert_same_rows(
        sessions.reminders_table(output).read(spark).select("uid", "item"), pairs
    )


def test_item_sessions_in_same_state_bucket_are_isolated(
    spark, run, output, monkeypatch
):
    monkeypatch.setattr(sessions, "STATE_BUCKETS", 1)
    pairs = [("u", "x"), ("u", "xy"), ("ux", "y"), ("", 'ч"')]
    end_ms = 2 * DAY_MS
    run(
        sessions.track_item_spells,
        [make_event("view", ts, *pair) for pair in pairs for ts in (0, end_ms)],
    )
    late_events = [
        make_event("view", DAY_MS, "u", "xy"),
        make_event("buy", 1, "ux", "y"),
        make_event("view", 7, "v"),
    ]
    run(sessions.track_item_spells, late_events)
    same_session_events = [
        make_event("view", ts, "u", "xy") for ts in (1, end_ms + DAY_MS)
    ]
    assert count_state_rows(run(sessions.track_item_spells, same_session_events)) == 1

    expected = [
        (*pair, ts, ts, 1) for pair in (pairs[0], pairs[3]) for ts in (0, end_ms)
    ]
    expected += [
        ("u", "xy", 0, end_ms + DAY_MS, 5),
        ("ux", "y", end_ms, end_ms, 1),
        ("v", "x", 7, 7, 1),
    ]
    assert_same_rows(sessions.reminders_table(output).read(spark), expected)


@pytest.mark.parametrize("lateness", [None, "1 day"])
def test_views_join_to_purchase_once_regardless_of_arrival_order(
    spark, run, output, tmp_path, lateness
):
    purchase_ms = 10 * DAY_MS + 5
    lags = (-1, 0, HOUR_MS, HOUR_MS + 1)
    job = conversions.match_views_to_buys
    run(job, [make_event("view", purchase_ms - 7)], lateness=lateness)
    run(job, [make_event("buy", purchase_ms)], lateness=lateness)
    delete_last_commit(tmp_path)
    late_views = [make_event("view", purchase_ms - lag) for lag in lags] + [
        make_event("view", purchase_ms, uid="v")
    ]
    future_events = [
        make_event(event_type, 20 * DAY_MS, item=event_type)
        for event_type in ("view", "buy")
    ]
    query = run(job, late_views + future_events, lateness=lateness)
    views_in_state, purchases_in_state = (1, 1) if lateness else (7, 2)

    actual_df = conversions.matches_table(output).read(spark)
    assert_same_rows(actual_df.select("lag_ms"), [(7,), (0,), (HOUR_MS,)])
    assert count_state_rows(query) == views_in_state + 16 * purchases_in_state


def test_previously_unranked_item_can_become_top_trending_item(spark, run, output):
    for item_ids in ("aaabbc", "ccc"):
        run(
            items.track_trending_items,
            [make_event("view", 0, item=item_id) for item_id in item_ids],
            limit=2,
        )
    window_starts = (-2700, -1800, -900, 0)
    expected = [
        (start_ts, *ranked_item)
        for start_ts in window_starts
        for ranked_item in ((1, "c", 4), (2, "a", 3))
    ]
    assert_same_rows(items.trending_table(output).read(spark), expected)


def test_unique_visitors_are_deduplicated_across_batches(spark, run, output):
    for users in (range(4000), range(2000, 6000)):
        payloads = [
            make_event("buy" if n % 10 == 0 else "view", 0, uid=f"u{n}") for n in users
        ]
        run(
            hourly.track_unique_visitors,
            [*payloads, make_event("buy", HOUR_MS, uid=None)],
        )
    assert sorted(hourly.unique_visitors_table(output).read(spark).collect()) == [
        (0, 8000, pytest.approx(6000, rel=0.05), pytest.approx(600, rel=0.05)),
        (3600, 0, 0, 0),
    ]


def test_new_client_profiles_apply_from_next_batch(spark, run, output, tmp_path):
    for profiles in ([], [("u", "F", None)]):
        clients = ParquetTable(
            write_table(tmp_path / "clients", profiles, CLIENTS_SCHEMA)
        )
        payloads = [make_event("buy", 0, price=3), make_event("buy", 0, uid=None)]
        run(hourly.track_demographic_sales, payloads, clients=clients)
    expected = [
        (0, "(unknown)", "(unknown)", 3, 3, 3.0),
        (0, "F", "(unknown)", 1, 1, 3.0),
    ]
    assert_same_rows(hourly.demographic_sales_table(output).read(spark), expected)
