"""Build and update the user-item matrix of buy and view counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrays import literal_array
from footfall.operators import pivots
from footfall.operators.events import filter_item_events
from footfall.sources.schemas import LANDED_EVENT_TYPES

_PREFIXES = tuple(f"{event_type}_" for event_type in LANDED_EVENT_TYPES)


def cell_column_name() -> Column:
    """Return the matrix column name for an item event, such as 'buy_tablets_2'."""
    return F.concat_ws("_", "event_type", "item").alias("column_name")


def count_cells(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count buys and views per identified user and item as (uid, column_name, n)."""
    return (
        filter_item_events(events)
        .groupBy("uid", cell_column_name())
        .agg(F.count("*").alias("n"), *extra_aggs)
    )


def get_count_columns(df: DataFrame) -> list[str]:
    """Return the names of the buy_ and view_ columns in schema order."""
    return [name for name in df.columns if name.startswith(_PREFIXES)]


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot the matrix into its non-zero cells. This is the inverse of `build_matrix`."""
    return pivots.to_cells(matrix, get_count_columns(matrix)).filter(F.col("n") != 0)


def build_matrix(cells: DataFrame) -> DataFrame:
    """Pivot materialized cells into uid, the sorted buy_ columns and the sorted view_ columns."""
    names = pivots.collect_pivot_columns(cells)
    return pivots.to_wide(
        cells, names, pivots.estimate_pivot_partitions(len(names), cells)
    )


def add_cells(
    matrix: DataFrame, cells: DataFrame, existing_cells: DataFrame | None = None
) -> DataFrame:
    """Add materialized cell counts to a matrix, appending any new columns in sorted order.

    Only the matrix's non-zero cells are shuffled, typically a few percent. If they are already
    materialized, pass them as `existing_cells` to avoid rescanning the wide table.
    """
    names = list(
        dict.fromkeys(
            [*get_count_columns(matrix), *pivots.collect_pivot_columns(cells)]
        )
    )
    existing_cells = (
        unpivot_matrix(matrix) if existing_cells is None else existing_cells
    )
    num_partitions = pivots.estimate_pivot_partitions(len(names), matrix, cells)
    return pivots.to_wide(existing_cells.unionByName(cells), names, num_partitions)


def with_item_counts(df: DataFrame) -> DataFrame:
    """Replace the matrix columns with `item_counts`, the non-zero (name, n) pairs sorted by name."""
    names = sorted(get_count_columns(df))
    counts = F.col("item_counts")
    labels = literal_array(names, "string")
    nonzero_indices = F.filter(
        literal_array(range(len(names)), "int"), lambda i: counts[i] != 0
    )
    cells = F.transform(
        nonzero_indices,
        lambda i: F.struct(labels[i].alias("name"), counts[i].alias("n")),
    )
    return pivots.pack_columns(df, names, "item_counts").withColumn(
        "item_counts", cells
    )
