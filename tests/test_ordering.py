import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from footfall.operators import ordering
from footfall.session import temporary_setting
from tests.helpers import assert_same_rows, make_df, get_physical_plan

_RANDOM = random.Random(1)
ROWS = [
    (
        _RANDOM.choice(["hot"] * 5 + list("abcdefghij")),
        time,
        _RANDOM.choice([None, -4, 1, 9, 30]),
    )
    for time in sorted(_RANDOM.sample(range(-2000, 2000), 400))
]


@pytest.fixture
def rows(spark, as_if_large):
    return make_df(spark, ROWS, "key string, time bigint, amount bigint")


def get_preceding_rows(row):
    return [other for other in ROWS if other[0] == row[0] and other[1] < row[1]]


def test_running_totals_continue_across_partitions(rows):
    actual, totals = ordering.compute_running_totals(
        rows, [F.desc("time")], place=F.lit(1), so_far=F.zeroifnull("amount")
    )
    running_sums = list(accumulate(row[2] or 0 for row in reversed(ROWS)))
    assert_same_rows(
        actual, [(*row, n + 1, running_sums[n]) for n, row in enumerate(reversed(ROWS))]
    )
    assert totals == {"place": len(ROWS), "so_far": running_sums[-1]}
    assert "SinglePartition" not in get_physical_plan(actual)


def test_row_number_handles_empty_input(rows):
    assert ordering.with_row_number(rows.limit(0), ["time"], "place").isEmpty()


@pytest.mark.parametrize("slice_length", [1, 150, 10_000])
def test_preceding_aggregates_are_independent_of_bucket_size(rows, slice_length):
    actual = ordering.with_preceding_aggregates(
        rows,
        ["key"],
        ["time"],
        F.floor(F.col("time") / slice_length),
        sums={"total": F.col("amount")},
        maxima={"peak": F.col("amount")},
    )
    preceding_amounts = {
        row: [other[2] for other in get_preceding_rows(row) if other[2] is not None]
        for row in ROWS
    }
    expected = [
        (*row, sum(amounts), max(amounts, default=None))
        for row, amounts in preceding_amounts.items()
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("slice_length", [1, 150, 10_000])
def test_previous_row_is_independent_of_bucket_size(rows, slice_length):
    actual = ordering.with_previous_row(
        rows, ["key"], ["time"], F.floor(F.col("time") / slice_length)
    )
    expected = [
        (*row, (get_preceding_rows(row)[-1][1],) if get_preceding_rows(row) else None)
        for row in ROWS
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(
    spark, rows, threshold
):
    with temporary_setting(
        spark, "spark.sql.optimizer.windowGroupLimitThreshold", threshold
    ):
        actual = ordering.top_n_per_group(rows, ["key"], ["time"], 3)
        expected = [
            (*row, len(get_preceding_rows(row)) + 1)
            for row in ROWS
            if len(get_preceding_rows(row)) < 3
        ]
        assert_same_rows(actual, expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(ordering.top_n_per_group(rows, ["key"], ["time"], 3))
    assert "row_number(), 3, Partial" in plan
