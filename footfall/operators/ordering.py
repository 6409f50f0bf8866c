"""Ranking, running aggregates and lag, without sorting a whole table or group in one task.

A standard window sends each group to a single task. These operators split the sort order into
slices, apply the window within each slice, then propagate one summary per slice to later slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.arrays import literal_array
from footfall.operators.joins import shuffle_join, get_shuffle_partitions
from footfall.scratch import materialize

_SLICE = "_slice"


class RunningTotals(NamedTuple):
    """Rows with their running totals, and the grand total of each measure."""

    rows: DataFrame
    grand_totals: dict[str, int]


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `place`.

    Each task emits only its local top rows per group. Spark does this automatically for limits up
    to `windowGroupLimitThreshold`; above that, a salted first pass has the same effect.
    """

    def take_top_n(candidates: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )

    spark = rows.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*rows.columns), get_shuffle_partitions(spark))
        rows = take_top_n(rows, [*group_by, salt])
    return take_top_n(rows, group_by)


def compute_running_totals(
    rows: DataFrame, order_by: Sequence[Column | str], **measures: Column
) -> RunningTotals:
    """Compute a table-wide cumulative sum of each integer measure, including the current row.

    `order_by` must have no ties. Only one row of sums per partition is collected to the driver.
    """
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        _SLICE, F.spark_partition_id()
    )
    sliced = materialize(partitioned, "ranges")
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    slice_sums = {
        row[_SLICE]: row for row in sliced.groupBy(_SLICE).agg(*sums).collect()
    }
    slice_ids = range(max(slice_sums, default=0) + 1)

    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, grand_totals = {}, {}
    for name, measure in measures.items():
        subtotals = [
            (slice_sums[index][name] or 0) if index in slice_sums else 0
            for index in slice_ids
        ]
        *offsets, grand_totals[name] = accumulate(subtotals, initial=0)
        offset = F.get(literal_array(offsets, "bigint"), F.col(_SLICE))
        columns[name] = offset + F.sum(measure).over(running_window)
    return RunningTotals(sliced.withColumns(columns).drop(_SLICE), grand_totals)


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, as `output_col`."""
    return compute_running_totals(rows, order_by, **{output_col: F.lit(1)}).rows


def with_preceding_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add sums and maxima over the preceding rows in each group, excluding the current row.

    `slice_by` must be non-decreasing in `order_by` order; a timestamp truncated to the hour works
    well. The first row of each group gets 0 for sums and null for maxima.
    """
    measures = [
        (name, F.sum(value), _null_safe_add) for name, value in (sums or {}).items()
    ]
    measures += [
        (name, F.max(value), F.greatest) for name, value in (maxima or {}).items()
    ]
    slice_keys = [*group_by, _SLICE]
    sliced = materialize(rows, "slices").withColumn(_SLICE, slice_by)

    group_window = _preceding_rows_window(group_by, [_SLICE])
    summaries = sliced.groupBy(*slice_keys).agg(
        *[agg.alias(name) for name, agg, _ in measures]
    )
    preceding_aggs = summaries.select(
        *slice_keys,
        F.struct(
            *[F.sum(name).over(group_window).alias(name) for name in sums or ()],
            *[F.max(name).over(group_window).alias(name) for name in maxima or ()],
        ).alias("_carried"),
    )

    slice_window = _preceding_rows_window(slice_keys, order_by)
    results = {
        name: combine(F.col("_carried")[name], agg.over(slice_window))
        for name, agg, combine in measures
    }
    joined = shuffle_join(sliced, preceding_aggs, slice_keys, "left")
    return joined.withColumns(results).drop(_SLICE, "_carried")


def with_previous_row(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add `previous`, a struct of the `order_by` values from the previous row in the group.

    `order_by` must have no ties, and `slice_by` must be non-decreasing in that order. Only the
    first and last rows of each slice go through the group-wide window.
    """
    sort_key = F.struct(*order_by)
    slice_window = Window.partitionBy(*group_by, _SLICE).orderBy(*order_by)
    lagged = rows.withColumn(_SLICE, slice_by).select(
        *rows.columns,
        F.lag(sort_key).over(slice_window).alias("previous"),
        F.lead(F.lit(True)).over(slice_window).isNull().alias("_closes"),
    )
    is_slice_start = F.col("previous").isNull()

    group_window = Window.partitionBy(*group_by).orderBy(*order_by)
    boundaries = lagged.filter(is_slice_start | F.col("_closes"))
    boundaries = boundaries.withColumn("_across", F.lag(sort_key).over(group_window))
    slice_starts = boundaries.filter(is_slice_start).select(
        *rows.columns, F.col("_across").alias("previous")
    )
    return lagged.filter(~is_slice_start).drop("_closes").unionByName(slice_starts)


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
