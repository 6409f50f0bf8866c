import pytest

from footfall.streaming.tables import CounterTable, UpsertTable
from tests.helpers import assert_same_rows, make_df

SCHEMA = "key string, n bigint"


def test_upsert_keeps_latest_row_and_can_reinsert_deleted_keys(spark, tmp_path):
    table = UpsertTable(str(tmp_path), SCHEMA, ["key"])
    assert table.read(spark).isEmpty()
    initial_df = make_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA)
    table.upsert(initial_df, 0)
    table.upsert(
        make_df(spark, [("a", None), ("b", 7)], SCHEMA),
        1,
        deleted=initial_df.filter("n > 1"),
    )

    assert_same_rows(table.read(spark), [("a", None), ("b", 7)])
    assert_same_rows(table.read(spark, before=1), initial_df)
    lookup_keys_df = make_df(spark, [("b",), ("b",)], "key string")
    assert_same_rows(table.read(spark, matching=lookup_keys_df), [("b", 7)])


def test_batch_replay_is_idempotent_across_compactions(spark, tmp_path):
    table = CounterTable(str(tmp_path), SCHEMA, ["key"], merge_width=2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 4, 5):
        table.add(make_df(spark, [("a", 10**batch_id)], SCHEMA), batch_id)

    assert_same_rows(table.read(spark), [("a", 111_111)])
    assert_same_rows(table.read(spark, before=5), [("a", 11_111)])
    retained_ranges = sorted(
        path.name.removeprefix("batches-") for path in tmp_path.iterdir()
    )
    assert retained_ranges == ["0-3", "4-4", "4-5", "5-5"]


def test_tombstone_survives_compaction_that_excludes_original_row(spark, tmp_path):
    table = UpsertTable(str(tmp_path), SCHEMA, ["key"], merge_width=2)
    deleted_df = make_df(spark, [("a", 1)], SCHEMA)
    retained_df = make_df(spark, [("b", 2)], SCHEMA)
    table.upsert(deleted_df, 0)
    table.upsert(retained_df, 2, deleted=deleted_df)
    table.upsert(retained_df, 3)
    assert_same_rows(table.read(spark), retained_df)


def test_compaction_preserves_directories_from_previous_run(spark, tmp_path):
    batch_df = make_df(spark, [("a", 1)], SCHEMA)
    CounterTable(str(tmp_path), SCHEMA, ["key"]).add(batch_df, 0)
    restarted_table = CounterTable(str(tmp_path), SCHEMA, ["key"], merge_width=2)
    for batch_id in range(4):
        restarted_table.add(batch_df, batch_id)
    assert (tmp_path / "batches-0-0").exists() and not (
        tmp_path / "batches-1-1"
    ).exists()
    assert_same_rows(restarted_table.read(spark), [("a", 4)])
    assert restarted_table.superseded(spark) == [str(tmp_path / "batches-0-0")]


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "batches-0-0").mkdir()
    (tmp_path / "batches-0-0" / "part-0").write_text("cut off")
    assert UpsertTable(str(tmp_path), SCHEMA, ["key"]).read(spark).isEmpty()


def test_existing_table_rejects_writes_from_new_checkpoint(spark, tmp_path):
    table = CounterTable(str(tmp_path), SCHEMA, ["key"])
    batch_df = make_df(spark, [("a", 1)], SCHEMA)
    table.add(batch_df, 5)
    with pytest.raises(ValueError, match="another state folder"):
        table.add(batch_df, 0)
