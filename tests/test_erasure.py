from itertools import count

import pytest

from footfall.jobs import erasure
from footfall.jobs.erasure import UserStores, erase_users
from footfall.jobs.ingest import ingest, read_ledger
from footfall.session import temporary_setting
from footfall.sources.lake import EventLake
from tests.helpers import (
    AppendableTopic,
    assert_same_rows,
    counted_work,
    make_event,
    make_df,
)

MART_SCHEMA = "uid string, `web_a.b` long"


@pytest.fixture
def stores(spark, tmp_path):
    paths = UserStores(
        *(str(tmp_path / name) for name in ("events", "matrix", "features", "mart"))
    )
    source = AppendableTopic(tmp_path / "topic")
    source.add(
        *(
            make_event("view", "2024-03-01", uid)
            for uid in ("gone", "gone", "Gone", None, None)
        )
    )
    ingest(spark, source.topic, paths.events, paths.matrix)
    source.add(
        make_event("view", "2024-03-02"),
        make_event("view", None, "gone"),
        make_event("buy", 0, "gone"),
    )
    ingest(spark, source.topic, paths.events, paths.matrix, mode="full")
    make_df(spark, [("gone", 1), ("u", None)], MART_SCHEMA).write.parquet(paths.mart)
    return paths


@pytest.fixture
def users(spark):
    return make_df(spark, [("gone",), ("gone",), ("unknown",), (None,)], "uid string")


def assert_only_target_user_erased(spark, stores, tmp_path):
    events_df = EventLake(stores.events).read(spark).select("uid")
    assert_same_rows(events_df, [("Gone",), (None,), (None,), ("u",)])
    assert_same_rows(spark.read.parquet(f"{stores.matrix}/20240301"), [("Gone", 1)])
    assert_same_rows(
        spark.read.parquet(f"{stores.matrix}/20240302"), [("Gone", 0, 1), ("u", 0, 1)]
    )
    assert_same_rows(spark.read.parquet(stores.mart), [("u", None)])
    assert read_ledger(spark, stores.matrix).count() == 1
    assert not list(tmp_path.glob("**/*.erasing"))


def test_reports_row_counts_and_skips_unaffected_partitions(
    spark, stores, users, tmp_path
):
    unaffected_files = set(tmp_path.glob("events/view/p_date=20240302/*"))
    expected = [
        ("buy", "19700101", 1, 0, 1),
        ("view", "20240301", 5, 3, 1),
        ("view", "20240302", 1, 1, 0),
        ("view", "none", 1, 0, 1),
        ("matrix", "20240301", 2, 1, 1),
        ("matrix", "20240302", 3, 2, 1),
        ("mart", "all", 2, 1, 1),
    ]
    assert_same_rows(erase_users(spark, users, stores), expected)
    assert_only_target_user_erased(spark, stores, tmp_path)
    files = set(tmp_path.rglob("*"))
    assert (
        erase_users(spark, users, stores).filter("rows_before > rows_after").isEmpty()
    )
    assert unaffected_files < files == set(tmp_path.rglob("*"))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edge_case_rows_with_and_without_broadcast(
    spark, users, tmp_path, broadcast_limit
):
    # Synthetic lines, some intentionally malformed.
    retained_lines = [
        '{"uid": "u"}',
        '{"uid": "u"}',
        '{"uid": null}',
        '{"uid": ""}',
        "not JSON",
        "",
    ]
    partition_dir = tmp_path / "events/view/p_date=20240301"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0").write_text(
        "\n".join([*retained_lines, '{"uid": "gone"}', '{"uid": "gone"}'])
    )
    rows = [("gone", 1), ("gone", 1), (None, 2), ("", None)]
    make_df(spark, rows, MART_SCHEMA).write.parquet(f"{tmp_path}/mart")
    make_df(spark, [], MART_SCHEMA).write.parquet(f"{tmp_path}/features")
    paths = UserStores(
        *(str(tmp_path / name) for name in ("events", "matrix", "features", "mart"))
    )

    with temporary_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
    ):
        report_df = erase_users(spark, users, paths)
        assert erase_users(spark, users, UserStores()).isEmpty()
    assert_same_rows(
        report_df, [("view", "20240301", 8, 6, 1), ("mart", "all", 4, 2, 1)]
    )
    assert_same_rows(
        spark.read.text(str(partition_dir)), [(line,) for line in retained_lines]
    )
    assert_same_rows(spark.read.parquet(paths.mart), rows[2:])


def test_stage_count_does_not_grow_with_snapshot_count(spark, users, tmp_path):
    stage_counts = []
    for dates in (["20240301"], ["20240302", "20240303"]):
        for date in dates:
            make_df(spark, [("u", 1)], "uid string, view_x long").write.parquet(
                f"{tmp_path}/{date}"
            )
        with counted_work(spark) as job_metrics:
            erase_users(spark, users, UserStores(matrix=str(tmp_path)))
        stage_counts.append(job_metrics["stages"])
    assert 0 < stage_counts[0] == stage_counts[1]


def test_small_user_list_avoids_shuffling_events_or_unmatched_uids(
    spark, users, tmp_path
):
    partition_dir = tmp_path / "view/p_date=20240301"
    partition_dir.mkdir(parents=True)
    uids = ["gone", *map(str, range(1000))]
    (partition_dir / "part-0").write_text(
        "\n".join(make_event("view", "2024-03-01", uid) for uid in uids)
    )
    with counted_work(spark) as job_metrics:
        report_df = erase_users(spark, users, UserStores(events=str(tmp_path)))
    assert_same_rows(report_df, [("view", "20240301", 1001, 1000, 1)])
    assert 0 < job_metrics["rows_shuffled"] < 100


def test_recovers_from_write_failures_without_data_loss(
    spark, stores, users, tmp_path, monkeypatch
):
    def fail_once(writer_name, failing_call):
        original_write = getattr(erasure, writer_name)
        call_counter = count()

        def write_or_fail(df, *args):
            should_fail = next(call_counter) == failing_call
            failing_df = df.filter("assert_true(hash(uid) = 0, 'node lost') IS NULL")
            original_write(failing_df if should_fail else df, *args)

        monkeypatch.setattr(erasure, writer_name, write_or_fail)

    fail_once("_write_lines", 3)
    fail_once("replace_parquet", 1)
    for _ in range(2):
        with pytest.raises(Exception, match="node lost"):
            erase_users(spark, users, stores)
    erase_users(spark, users, stores)
    assert_only_target_user_erased(spark, stores, tmp_path)
