"""Pivot and unpivot between long-format cells (uid, column_name, n) and wide count tables.

Aggregations and shuffles run on sparse cells, which omit zeros. Each user's cells are pivoted once,
within their partition. Column names come from the data, so they are assigned by position and never
interpolated into SQL.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrays import literal_array

_WIDTH_SETTING = "spark.sql.pivotMaxValues"

# Partition sizing: minimum and maximum values per task, and the minimum assumed row width.
_MIN_TASK_VALUES = 2_000_000
_MAX_TASK_VALUES = 64_000_000
_MIN_ROW_VALUES = 1000


def collect_pivot_columns(cells: DataFrame) -> list[str]:
    """Return the sorted distinct column names. Raise ValueError if they exceed the pivot limit."""
    limit = int(cells.sparkSession.conf.get(_WIDTH_SETTING))
    names = [row[0] for row in cells.select("column_name").distinct().take(limit + 1)]
    if len(names) > limit:
        raise ValueError(
            f"A wide table would have over {limit} count columns. "
            f"Work with the cells instead, or raise {_WIDTH_SETTING}."
        )
    return sorted(names)


def estimate_pivot_partitions(num_columns: int, *dfs: DataFrame) -> int:
    """Estimate the partition count for a table with `num_columns` values per uid in `dfs`.

    Spark sizes tasks by shuffle bytes, a poor estimate for a mostly zero table whose cost is rows
    times columns. Using a multiple of the core count avoids idle cores in the last wave of tasks.
    """
    uids = reduce(DataFrame.unionByName, [df.select("uid") for df in dfs])
    num_values = uids.agg(F.approx_count_distinct("uid")).first()[0] * max(
        num_columns, _MIN_ROW_VALUES
    )
    num_cores = uids.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(num_values / (num_cores * _MAX_TASK_VALUES))
    return max(1, min(num_cores * num_waves, num_values // _MIN_TASK_VALUES))


def to_wide(
    cells: DataFrame, names: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Pivot cells to one row per uid with columns in `names` order, filling missing cells with 0.

    Use `estimate_pivot_partitions` to get `num_partitions`, or omit it to let Spark choose.
    """
    if not names:
        return cells.select("uid").distinct()
    # Repartition first, or Spark would shuffle a full-width partial aggregate row for each cell.
    partitioned = (
        cells.repartition(num_partitions, "uid")
        if num_partitions
        else cells.repartition("uid")
    )
    pivoted = partitioned.groupBy("uid").pivot("column_name", list(names)).sum("n")
    aliases = _slots(len(names))
    filled = pivoted.toDF("uid", *aliases).selectExpr(
        "uid", *[f"coalesce({c}, 0L)" for c in aliases]
    )
    return filled.toDF("uid", *names)


def pack_columns(wide: DataFrame, names: Sequence[str], output_col: str) -> DataFrame:
    """Replace the count columns `names` with one array in that order, using 0 for missing columns."""
    alias_by_name = dict(zip(wide.columns, _slots(len(wide.columns))))
    elements = ", ".join(alias_by_name.pop(name, "0") for name in names)
    renamed = wide.toDF(*_slots(len(wide.columns)))
    packed = renamed.selectExpr(
        *alias_by_name.values(), f"cast(array({elements}) AS array<bigint>)"
    )
    return packed.toDF(*alias_by_name, output_col)


def unpivot_array(rows: DataFrame, names: Sequence[str], array_col: str) -> DataFrame:
    """Explode `array_col` into one row (column_name, n) for each of `names`."""
    id_cols = [name for name in rows.columns if name != array_col]
    cells = rows.select(*id_cols, F.posexplode(array_col).alias("_position", "n"))
    name = F.get(literal_array(names, "string"), F.col("_position"))
    return cells.select(*id_cols, name.alias("column_name"), "n")


def to_cells(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the count columns `names` to long format, including zero and null cells."""
    return unpivot_array(pack_columns(wide, names, "_counts"), names, "_counts")


def _slots(count: int) -> list[str]:
    return [f"_c{position}" for position in range(count)]
