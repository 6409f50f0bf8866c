import pytest

from footfall.operators import pivots
from footfall.session import temporary_setting
from tests.helpers import assert_same_rows, make_df

CELLS_SCHEMA = "uid string, column_name string, n bigint"

# Synthetic column names that would break or alter a query if interpolated into SQL.
EDGE_CASE_COLUMN_NAMES = [
    "a.b",
    "a`b",
    "a'b",
    "${java.version}",
    "чай (2+1), 50%",
    "_c0",
    "Jobs",
    "jobs",
]


def test_pivot_round_trip_preserves_special_column_names(spark):
    cells = [("u", name, n) for n, name in enumerate(EDGE_CASE_COLUMN_NAMES, start=1)]
    wide_df = pivots.to_wide(
        make_df(spark, cells, CELLS_SCHEMA), EDGE_CASE_COLUMN_NAMES
    )
    assert wide_df.columns == ["uid", *EDGE_CASE_COLUMN_NAMES]
    assert_same_rows(pivots.to_cells(wide_df, EDGE_CASE_COLUMN_NAMES), cells)


def test_pivot_sums_cells_and_fills_missing_with_zero(spark):
    cells = make_df(spark, [("u", "a", 1), ("u", "a", 2), ("v", "b", 5)], CELLS_SCHEMA)
    assert_same_rows(
        pivots.to_wide(cells, ["b", "a", "c"]), [("u", 0, 3, 0), ("v", 5, 0, 0)]
    )


def test_pack_columns_treats_missing_column_as_zero(spark):
    wide_df = make_df(spark, [("u", 1, 2)], "uid string, a bigint, b bigint")
    assert_same_rows(
        pivots.pack_columns(wide_df, ["b", "gone"], "counts"), [("u", 1, [2, 0])]
    )


def test_exceeding_pivot_column_limit_raises_instead_of_truncating(spark):
    cells = make_df(spark, [("u", name, 1) for name in "abc"], CELLS_SCHEMA)
    with temporary_setting(spark, "spark.sql.pivotMaxValues", "2"):
        with pytest.raises(ValueError, match="over 2 count columns"):
            pivots.collect_pivot_columns(cells)


def test_pivot_partition_count_scales_with_rows_times_columns(spark):
    users = spark.range(100_000).toDF("uid")
    cores = spark.sparkContext.defaultParallelism
    assert (
        pivots.estimate_pivot_partitions(5000, users.limit(0))
        == pivots.estimate_pivot_partitions(5000, users.limit(9))
        == 1
    )
    assert pivots.estimate_pivot_partitions(1600 * cores, users, users) == 3 * cores
