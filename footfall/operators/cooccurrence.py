"""Item and film co-occurrence counts, computed as a tiled matrix product.

With users as rows and items as columns of a matrix M, the counts are the entries of M^T M. A
self-join would produce one row per item pair per user. Instead, the columns are split into blocks,
Spark groups the users of each block pair into tiles of bounded size, and each tile is computed as
one dense multiplication. The result is exact, and a user with every item takes no more space in
a tile than any other user.

Tiles are only efficient when dense, so they cover a fixed number of the most frequent columns. This
bounds both the tiles and the replication of each entry. Entries in the sparse tail are paired with
the same user's other entries by a skew-aware join, which spreads heavy users across tasks.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import (
    lookup_join,
    shuffle_join,
    get_shuffle_partitions,
    skewed_join,
)
from footfall.operators.ordering import with_row_number
from footfall.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_COLUMNS = 256
TILE_ROWS = 4096
DENSE_BLOCKS = 4

# Maps each aggregate to the exponents (p, q) in sum(a^p * b^q) over the rows two columns share.
_POWERS = {
    "rows": (0, 0),
    "sum_a": (1, 0),
    "sum_b": (0, 1),
    "sum_aa": (2, 0),
    "sum_bb": (0, 2),
    "sum_ab": (1, 1),
}


def compute_column_products(
    entries: DataFrame,
    row_key: str,
    column_key: str,
    value: str | None = None,
    min_rows: int = 1,
    block_columns: int = BLOCK_COLUMNS,
    tile_rows: int = TILE_ROWS,
    dense_blocks: int = DENSE_BLOCKS,
) -> DataFrame:
    """Return (column_a, column_b, rows) for each column pair sharing at least `min_rows` rows.

    `entries` must be unique on `row_key` and `column_key`, both non-null strings; column_a is the
    name that sorts first. If `value` names a column of small integers, the result also includes
    sum_a, sum_b, sum_aa, sum_bb and sum_ab over the shared rows.
    """
    powers = _POWERS if value else {"rows": _POWERS["rows"]}
    cells = entries.select(
        F.col(row_key).alias("row"),
        F.col(column_key).alias("column"),
        (F.col(value) if value else F.lit(1)).alias("value"),
    )
    row_blocks = _build_row_blocks(
        materialize(cells, "entries"), min_rows, block_columns
    )
    tiles = _assign_tiles(row_blocks.filter(F.col("block") < dense_blocks), tile_rows)
    sparse_tail = row_blocks.filter(F.col("block") >= dense_blocks)

    def multiply(tile: pa.Table) -> pa.Table:
        return _multiply_tile(tile, powers, min_rows)

    tile_key = ["block_a", "block_b", "shard"]
    schema = "column_a string, column_b string, " + ", ".join(
        f"{name} bigint" for name in powers
    )
    partial_sums = (
        tiles.repartition(get_shuffle_partitions(entries.sparkSession), *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(multiply, schema)
    )
    if not sparse_tail.isEmpty():
        partial_sums = partial_sums.unionByName(
            _compute_sparse_products(sparse_tail, row_blocks, powers)
        )
    totals = partial_sums.groupBy("column_a", "column_b").agg(
        *[F.sum(name).alias(name) for name in powers]
    )
    return totals.filter(F.col("rows") >= min_rows)


def _build_row_blocks(cells: DataFrame, min_rows: int, block_columns: int) -> DataFrame:
    """Group each row's entries by column block, returning (row, block, entries).

    Columns with fewer than `min_rows` rows are dropped. The rest are assigned to blocks by
    frequency, so most entries fall into the first few blocks and each row spans few blocks.
    """
    column_counts = (
        cells.groupBy("column")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_rows)
    )
    column_blocks = with_row_number(
        column_counts, [F.desc("n"), "column"], "place"
    ).select("column", F.floor((F.col("place") - 1) / block_columns).alias("block"))
    row_blocks = (
        lookup_join(cells, column_blocks, "column")
        .groupBy("row", "block")
        .agg(F.collect_list(F.struct("column", "value")).alias("entries"))
    )
    return materialize(row_blocks, "strips")


def _compute_sparse_products(
    sparse_tail: DataFrame, row_blocks: DataFrame, powers: dict[str, tuple[int, int]]
) -> DataFrame:
    """Multiply each tail entry by its row's other entries in the same or an earlier block."""
    tail_entries = sparse_tail.select(
        "row", F.col("block").alias("own_block"), F.explode("entries").alias("own")
    )
    tail_entries = tail_entries.repartition(
        get_shuffle_partitions(sparse_tail.sparkSession), "own.column"
    )
    pairs = (
        skewed_join(tail_entries, row_blocks, ["row"])
        .filter("block <= own_block")
        .withColumn("other", F.explode("entries"))
        .filter("block < own_block OR other.column < own.column")
    )
    entry_a = F.least("own", "other")
    entry_b = F.greatest("own", "other")
    terms = [
        (F.pow(entry_a["value"], p) * F.pow(entry_b["value"], q))
        .cast("long")
        .alias(name)
        for name, (p, q) in powers.items()
    ]
    return pairs.select(
        entry_a["column"].alias("column_a"), entry_b["column"].alias("column_b"), *terms
    )


def _assign_tiles(row_blocks: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each row block to one tile per block in which its row has entries.

    Two blocks share at most as many rows as the smaller one contains, so the smaller block
    determines the number of shards for the pair.
    """
    shard_counts = row_blocks.groupBy("block").agg(
        F.ceil(F.count("*") / tile_rows).alias("shards")
    )
    row_blocks = lookup_join(row_blocks, shard_counts, "block")
    blocks_by_row = row_blocks.groupBy("row").agg(
        F.collect_list(F.struct("block", "shards")).alias("all")
    )
    block_pairs = (
        shuffle_join(row_blocks, blocks_by_row, "row")
        .repartition(get_shuffle_partitions(row_blocks.sparkSession), "row", "block")
        .select("row", "block", "shards", "entries", F.explode("all").alias("partner"))
    )
    num_shards = F.least("shards", "partner.shards")
    return block_pairs.select(
        F.least("block", "partner.block").alias("block_a"),
        F.greatest("block", "partner.block").alias("block_b"),
        F.pmod(F.xxhash64("row"), num_shards).alias("shard"),
        (num_shards == 1).alias("is_whole"),
        "row",
        "block",
        "entries",
    )


def _multiply_tile(
    tile: pa.Table, powers: dict[str, tuple[int, int]], min_rows: int
) -> pa.Table:
    """Compute partial sums for all column pairs of two blocks, over one shard of rows.

    If the tile contains all rows of both blocks, columns and pairs below `min_rows` are pruned.
    """
    min_count = min_rows if tile["is_whole"][0].as_py() else 1
    rows = tile["row"].combine_chunks().dictionary_encode()

    def build_dense_matrices(block: pa.Scalar) -> tuple[pa.Array, list[np.ndarray]]:
        """Return the block's column names and element-wise matrix powers; missing cells stay 0."""
        block_mask = pc.equal(tile["block"], block).combine_chunks()
        entry_lists = tile["entries"].combine_chunks().filter(block_mask)
        columns = entry_lists.flatten().field("column").dictionary_encode()
        is_frequent = np.bincount(columns.indices) >= min_count
        entry_mask = is_frequent[columns.indices]
        row_indices = np.repeat(
            rows.indices.filter(block_mask), entry_lists.value_lengths()
        )[entry_mask]
        column_indices = (np.cumsum(is_frequent) - 1)[columns.indices][entry_mask]
        values = (
            entry_lists.flatten()
            .field("value")
            .to_numpy()
            .astype(np.float64)[entry_mask]
        )

        # float32 is twice as fast, and exact as long as no sum exceeds 2^24.
        fits_float32 = len(rows.dictionary) * np.max(values**2, initial=1) < 2**24
        shape = (
            max(map(max, powers.values())) + 1,
            len(rows.dictionary),
            is_frequent.sum(),
        )
        matrices = np.zeros(shape, np.float32 if fits_float32 else np.float64)
        for power, matrix in enumerate(matrices):
            matrix[row_indices, column_indices] = values**power
        return columns.dictionary.filter(is_frequent), list(matrices)

    block_a = tile["block_a"][0]
    block_b = tile["block_b"][0]
    names_a, left = build_dense_matrices(block_a)
    names_b, right = (
        (names_a, left) if block_a == block_b else build_dense_matrices(block_b)
    )
    sums = {(p, q): left[p].T @ right[q] for p, q in powers.values()}

    pair_mask = sums[0, 0] >= min_count
    idx_a, idx_b = np.nonzero(
        np.triu(pair_mask, 1) if block_a == block_b else pair_mask
    )
    left_names = names_a.take(idx_a)
    right_names = names_b.take(idx_b)
    is_ordered = pc.less(left_names, right_names)
    result = {
        "column_a": pc.if_else(is_ordered, left_names, right_names),
        "column_b": pc.if_else(is_ordered, right_names, left_names),
    }
    for name, (p, q) in powers.items():
        result[name] = np.where(
            is_ordered, sums[p, q][idx_a, idx_b], sums[q, p][idx_a, idx_b]
        ).astype(np.int64)
    return pa.table(result)
