from itertools import count

import pytest

from footfall.jobs.landing import land_events
from footfall.jobs.matrix import FULL, UPDATE, save_matrix
from footfall.sources import snapshots
from footfall.sources.snapshots import SnapshotStore
from tests.helpers import AppendableTopic, assert_same_rows, make_event


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that lands a batch of payloads in a new directory and returns its path."""
    batch_ids = count()

    def land_batch(*payloads):
        batch_dir = tmp_path / f"delivery-{next(batch_ids)}"
        land_events(
            spark,
            AppendableTopic(batch_dir / "topic").add(*payloads),
            str(batch_dir / "lake"),
        )
        return str(batch_dir / "lake")

    return land_batch


@pytest.fixture
def root(tmp_path):
    return tmp_path / "matrix"


@pytest.fixture
def store(spark, deliver, root):
    """Return a store whose only snapshot, 20240301, has one view of item x by user u."""
    save_matrix(spark, FULL, deliver(make_event("view", "2024-03-01")), str(root))
    return SnapshotStore(str(root))


def test_full_build_uses_latest_view_date_including_uncounted_views(
    spark, deliver, root
):
    lake = deliver(
        make_event("view", None, item="TV 4.5"),
        make_event("view", "2024-03-01", item="tv-4.5"),
        make_event("view", "2024-03-02", uid=None),
        make_event("view", "2024-03-01", item=None),
        make_event("buy", "2024-03-09", uid="v"),
    )
    assert save_matrix(spark, FULL, lake, str(root)) == "20240302"
    matrix = spark.read.parquet(str(root / "20240302"))
    assert matrix.columns == ["uid", "buy_x", "view_tv_4.5"]
    assert_same_rows(matrix, [("u", 0, 2), ("v", 1, 0)])


def test_update_appends_columns_and_keeps_previous_snapshot(spark, deliver, store):
    lake = deliver(make_event("buy", "2024-03-05", uid="v"), make_event("view", None))
    assert save_matrix(spark, UPDATE, lake, store.path) == "20240305"
    latest = store.latest(spark).rows
    assert latest.columns == ["uid", "view_x", "buy_x"]
    assert_same_rows(latest, [("u", 2, 0), ("v", 0, 1)])
    assert_same_rows(store.read(spark, "20240301").rows, [("u", 1)])


def test_batch_without_dates_writes_no_snapshot(spark, deliver, root):
    assert (
        save_matrix(spark, UPDATE, deliver(make_event("view", None)), str(root)) is None
    )
    assert not root.exists()


def test_resumed_update_ignores_incomplete_snapshots_and_is_idempotent(
    spark, deliver, store, root
):
    # Simulate leftover output: two incomplete snapshots and a complete non-snapshot directory.
    for dir_name, file_name in (
        ("20240302", "part-0"),
        ("20991231", "part-0"),
        ("backup", "_SUCCESS"),
    ):
        (root / dir_name).mkdir()
        (root / dir_name / file_name).write_text("cut off")
    for _ in range(2):
        lake = deliver(make_event("view", "2024-03-02"))
        assert save_matrix(spark, UPDATE, lake, store.path) == "20240302"
    assert store.dates(spark) == ["20240301", "20240302"]
    assert_same_rows(store.latest(spark).rows, [("u", 2)])


def test_same_day_update_leaves_single_snapshot_directory(spark, deliver, store, root):
    save_matrix(
        spark, UPDATE, deliver(make_event("view", "2024-03-01 18:00")), store.path
    )
    assert [path.name for path in root.iterdir()] == ["20240301"]
    assert_same_rows(store.latest(spark).rows, [("u", 2)])


@pytest.mark.parametrize(("failing_write", "readable"), [(0, 1), (1, 2)])
def test_same_day_update_recovers_from_failure_in_either_write(
    spark, deliver, store, root, monkeypatch, failing_write, readable
):
    lake = deliver(make_event("view", "2024-03-01 18:00"))
    write_counter = count()
    replace_parquet = snapshots.replace_parquet

    def write_or_fail(df, path):
        if next(write_counter) == failing_write:
            df = df.filter("assert_true(uid IS NULL, 'disk lost') IS NULL")
        replace_parquet(df, path)

    monkeypatch.setattr(snapshots, "replace_parquet", write_or_fail)
    with pytest.raises(Exception, match="disk lost"):
        save_matrix(spark, UPDATE, lake, store.path)
    assert_same_rows(store.latest(spark).rows, [("u", readable)])

    save_matrix(spark, UPDATE, lake, store.path)
    assert_same_rows(spark.read.parquet(str(root / "20240301")), [("u", 2)])
    assert [path.name for path in root.iterdir()] == ["20240301"]


@pytest.mark.parametrize(
    ("keep_latest", "date", "latest"), [(False, "20240201", 1), (True, "20240301", 2)]
)
def test_late_batch_updates_latest_snapshot_only_with_keep_latest(
    spark, deliver, store, keep_latest, date, latest
):
    lake = deliver(make_event("view", "2024-02-01"))
    assert save_matrix(spark, UPDATE, lake, store.path, keep_latest) == date
    assert_same_rows(store.latest(spark).rows, [("u", latest)])


def test_unknown_mode_raises(spark):
    with pytest.raises(ValueError, match="mode"):
        save_matrix(spark, "rebuild", "in", "out")
