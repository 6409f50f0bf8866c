from contextlib import ExitStack
from unittest.mock import Mock

import pytest

from footfall.jobs import scheduled
from footfall.jobs.ingest import ingest, read_ledger
from footfall.jobs.matrix import FULL
from footfall.operators import pivots
from footfall.operators.matrix import unpivot_matrix
from footfall.session import temporary_setting
from footfall.sources.snapshots import SnapshotStore
from tests.helpers import AppendableTopic, assert_same_rows, counted_work, make_event


@pytest.fixture
def source(tmp_path):
    return AppendableTopic(tmp_path / "topic")


def read_latest_cells(spark, path):
    return unpivot_matrix(SnapshotStore(str(path)).latest(spark).rows)


def test_incremental_ingest_counts_each_record_exactly_once(
    spark, source, tmp_path, monkeypatch
):
    def run(matrix_dir="matrix", **options):
        return ingest(
            spark,
            source.topic,
            f"{tmp_path}/events",
            f"{tmp_path}/{matrix_dir}",
            **options,
        )

    def raise_disk_error(*_):
        raise OSError("disk lost")

    source.add(make_event("view", "2024-03-02"), "not an event")
    assert run() == "20240302"
    source.add(make_event("buy", "2024-03-01"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotStore, "save", raise_disk_error)
        run()
    source.add(make_event("view", "2024-02-01"), partition=3)
    assert run() == "20240302"
    source.add(make_event("view", None))
    run()
    files_before = set(tmp_path.rglob("*"))
    assert run() == "20240302" and set(tmp_path.rglob("*")) == files_before

    run("rebuilt", mode=FULL)
    for matrix_dir in ("matrix", "rebuilt"):
        expected_cells = [("u", "view_x", 3), ("u", "buy_x", 1)]
        assert_same_rows(
            read_latest_cells(spark, tmp_path / matrix_dir), expected_cells
        )
    expected_ledger = [
        (1, 0, 0, 1, 2, 1, 1),
        (2, 0, 2, 2, 1, 1, 3),
        (2, 3, 3, 3, 1, 1, 3),
    ]
    expected_ledger += [(3, 0, 4, 4, 1, 1, 4)]
    assert_same_rows(read_ledger(spark, f"{tmp_path}/matrix"), expected_ledger)


def test_update_unpivots_wide_snapshot_once(spark, source, tmp_path, monkeypatch):
    monkeypatch.setattr(pivots, "to_cells", Mock(wraps=pivots.to_cells))
    for day in ("2024-03-01", "2024-03-02"):
        ingest(
            spark,
            source.add(make_event("view", day)),
            f"{tmp_path}/events",
            f"{tmp_path}/matrix",
        )
    assert pivots.to_cells.call_count == 1
    assert_same_rows(
        read_ledger(spark, f"{tmp_path}/matrix").select("matrix_total"), [(1,), (2,)]
    )


def test_ledger_total_requires_no_extra_batch_scan(spark, source, tmp_path):
    views = [make_event("view", 0, uid=str(n)) for n in range(1000)]
    edge_cases = [
        make_event("buy", 0, uid=None),
        make_event("buy", 0, item=None),
        make_event("buy", None, "", ""),
        None,
    ]
    with counted_work(spark) as metrics:
        ingest(
            spark,
            source.add(*views, *edge_cases, *edge_cases),
            f"{tmp_path}/events",
            f"{tmp_path}/matrix",
        )
    assert_same_rows(
        read_ledger(spark, f"{tmp_path}/matrix"), [(1, 0, 0, 1007, 1008, 1006, 1002)]
    )
    # Three scans of the topic, one of the data lake and four of the ingested batch.
    assert 0 < metrics["rows_read"] <= 8 * 1008


def test_offset_setting_applies_only_until_offsets_are_committed(
    spark, source, tmp_path
):
    settings = {
        scheduled.TOPIC_KEY: source.topic.path,
        scheduled.OFFSET_KEY: "1",
        scheduled.LANDING_OUTPUT_KEY: f"{tmp_path}/events",
        scheduled.MATRIX_INPUT_KEY: f"file://{tmp_path}/events/",
        scheduled.MATRIX_OUTPUT_KEY: f"{tmp_path}/matrix",
    }
    with ExitStack() as stack:
        for setting in settings.items():
            stack.enter_context(temporary_setting(spark, *setting))
        for _ in range(2):
            source.add(make_event("view", 0), make_event("view", 0))
            scheduled.run_ingest(spark)
        assert_same_rows(
            read_latest_cells(spark, tmp_path / "matrix"), [("u", "view_x", 3)]
        )

        stack.enter_context(temporary_setting(spark, scheduled.OFFSET_KEY, "3"))
        stack.enter_context(temporary_setting(spark, scheduled.MATRIX_UPDATE_KEY, "0"))
        scheduled.run_landing(spark)
        scheduled.run_matrix(spark)
        assert_same_rows(
            read_latest_cells(spark, tmp_path / "matrix"), [("u", "view_x", 1)]
        )
