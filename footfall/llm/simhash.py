"""SimHash near-duplicate detection using a table of Hamming distances to pivot fingerprints.

By the triangle inequality, two fingerprints within r bits differ by at most r in their distance to
every pivot. Pairs that exceed this bound are pruned, and the remaining candidates are verified.

The table also provides the blocking keys for candidate generation. Pivots form r + 2 groups, and
the pivots in a group differ only in the bits assigned to it. Flipping any other bit shifts all of
the group's distances equally, so a near-duplicate pair has the same relative distances in at least
two groups. Each pair of groups therefore defines buckets (cells), and every near-duplicate pair
shares a cell. An oversized cell is split again using pivots that vary in its remaining bits, which
keeps cells small even on skewed data without missing any pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.text import quote_name
from footfall.llm.batches import apply_text_kernel, rebatch_by_key
from footfall.llm.columns import document_key, unique_column_name
from footfall.llm.components import LINKS, component_roots, spanning_edges
from footfall.llm.words import HASH_MULTIPLIER
from footfall.operators.joins import lookup_join, shuffle_join
from footfall.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_SIZE = 256

_HASH_SEED = 42
_PIVOTS_PER_FAMILY = 16
_SHINGLES_PER_CHUNK = 1 << 15
_ALL_BITS = -1
_CELL_SCHEMA = "cell long, open_bits long, fingerprint long"


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash of a whole text as a long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than
    `shingle_words` words is a single shingle. Null and blank texts have a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [
            _simhash(data, shingle_words)
            for data in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(hashes, pa.int64())

    return apply_text_kernel(compute_fingerprints, "long", text)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each input row.

    component_id is the smallest doc_id in the connected component, where edges link fingerprints
    within `max_distance` bits. Texts without words are matched like any other. component_id is null
    only if every doc_id in the component is null.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(_with_roots(fingerprints, max_distance), "rooted")
    component_ids = materialize(
        fingerprints.groupBy("root").agg(F.min("doc_id").alias("component_id")), "names"
    )
    labelled = lookup_join(fingerprints, component_ids, "root", stored=True)
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest doc_id in each component, preserving all columns.

    Null ids sort last, and a content hash breaks ties between rows with the same id.
    """
    fingerprints = documents.select(
        "doc_id", document_key(), fingerprint("text", shingle_words)
    )
    fingerprints = _with_roots(
        fingerprints.toDF("doc_id", "key", "fingerprint"), max_distance
    )
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "place")
    first_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"]
    canonical_keys = (
        fingerprints.groupBy("root").agg(first_key.alias(key_col)).select(key_col)
    )

    canonical = shuffle_join(
        documents.withColumn(key_col, document_key()),
        canonical_keys,
        key_col,
        "left_semi",
    )
    tiebreaker = F.struct(*map(quote_name, documents.drop("text").columns))
    window = Window.partitionBy(key_col).orderBy(tiebreaker.cast("string"))
    return (
        canonical.withColumn(rank_col, F.row_number().over(window))
        .filter(f"{rank_col} = 1")
        .drop(key_col, rank_col)
    )


def find_fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (low, high) connecting all fingerprints within `max_distance` bits of each other."""
    to_split = fingerprints.select(
        F.lit(0).cast("long").alias("cell"),
        F.lit(_ALL_BITS).cast("long").alias("open_bits"),
        "fingerprint",
    ).distinct()
    small_cells = []
    while True:
        cells = materialize(
            to_split.mapInArrow(partial(_split_cells, max_distance), _CELL_SCHEMA),
            "cells",
        )
        splittable = cells.filter(F.bit_count("open_bits") >= max_distance + 2)
        oversized = (
            splittable.groupBy("cell").count().filter(F.col("count") > cell_size)
        )
        oversized = materialize(oversized.select("cell"), "crowded-cells")
        if oversized.isEmpty():
            small_cells.append(cells)
            break
        small_cells.append(
            lookup_join(cells, oversized, "cell", "left_anti", stored=True)
        )
        to_split = lookup_join(cells, oversized, "cell", "left_semi", stored=True)

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return spanning_edges(_find_close_pairs(max_distance, batches))

    members = reduce(DataFrame.unionByName, small_cells).select("cell", "fingerprint")
    return (
        members.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, LINKS)
    )


def _with_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a root column with the smallest fingerprint in each row's connected component."""
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = component_roots(find_fingerprint_links(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    joined = lookup_join(fingerprints, roots, "fingerprint", "left", stored=True)
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    windows = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    shingles = map(b" ".join, windows)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


class _Pivots:
    """Pivot groups that partition `open_bits`, seeded so every task generates the same pivots."""

    def __init__(self, open_bits: int, max_distance: int):
        num_groups = max_distance + 2
        bits = [1 << position for position in range(64) if open_bits >> position & 1]
        self.masks = np.array(
            [sum(bits[group::num_groups]) for group in range(num_groups)], np.uint64
        )
        random_bits = partial(
            np.random.default_rng(sum(bits)).integers, 1 << 64, dtype=np.uint64
        )
        shape = (num_groups, _PIVOTS_PER_FAMILY)
        self._pivots = random_bits(size=(num_groups, 1)) ^ (
            random_bits(size=shape) & self.masks[:, None]
        )
        self._weights = random_bits(size=shape)

    def distances(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return Hamming distances, indexed by fingerprint, group and pivot."""
        differing_bits = fingerprints.view(np.uint64)[:, None, None] ^ self._pivots
        return np.bitwise_count(differing_bits).view(np.int8)

    def profiles(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a hash of each group's relative distances, indexed by fingerprint and group."""
        distances = self.distances(fingerprints)
        relative = (distances - distances[:, :, :1] + 64).astype(np.uint64)
        return (relative * self._weights).sum(axis=2)


def _split_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each fingerprint to one child cell per pair of pivot groups."""
    for batch in batches:
        open_bits = batch["open_bits"].to_numpy()
        for bits in np.unique(open_bits):
            members = batch.filter(open_bits == bits)
            fingerprints = members["fingerprint"].to_numpy()
            parent_hashes = members["cell"].to_numpy().view(np.uint64) * HASH_MULTIPLIER
            pivots = _Pivots(int(bits), max_distance)
            profiles = pivots.profiles(fingerprints)
            for first, second in combinations(range(len(pivots.masks)), 2):
                cells = (parent_hashes + profiles[:, first] + profiles[:, second]).view(
                    np.int64
                )
                fixed_bits = (pivots.masks[first] | pivots.masks[second]).view(np.int64)
                columns = [cells, np.full(len(cells), bits & ~fixed_bits), fingerprints]
                yield pa.record_batch(columns, names=batch.schema.names)


def _find_close_pairs(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan each cell by distance to the first pivot, prune with the others and verify the pairs."""
    pivots = _Pivots(_ALL_BITS, max_distance)
    for batch in rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        distances = pivots.distances(fingerprints).reshape(len(batch), -1)
        order = np.lexsort((distances[:, 0], cells))
        fingerprints = fingerprints[order]
        distances = distances[order]
        rows = np.arange(len(batch))
        for step in count(1):
            rows = rows[rows + step < len(batch)]
            in_range = distances[rows + step, 0] - distances[rows, 0] <= max_distance
            rows = rows[in_range & (cells[rows] == cells[rows + step])]
            if not len(rows):
                break
            candidates = rows[
                np.abs(distances[rows] - distances[rows + step]).max(axis=1)
                <= max_distance
            ]
            left = fingerprints[candidates]
            right = fingerprints[candidates + step]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield left[is_match], right[is_match]
