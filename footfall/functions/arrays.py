"""Array helpers."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def to_dense_counts(entries: Column, length: int) -> Column:
    """Convert sparse (position, n) entries, sorted by position, to a dense array of `length` ints.

    Zero-filling the gaps is O(length), whereas a map lookup per position would be
    O(length * number of entries).
    """

    def zeros_between(prev_entry: Column, position: Column) -> Column:
        return F.array_repeat(
            F.lit(0), position - F.coalesce(prev_entry["position"], F.lit(-1)) - 1
        )

    def pad_entry(entry: Column, index: Column) -> Column:
        zeros = zeros_between(F.get(entries, index - 1), entry["position"])
        return F.concat(zeros, F.array(entry["n"].cast("int")))

    trailing_zeros = zeros_between(F.get(entries, F.size(entries) - 1), F.lit(length))
    return F.concat(F.flatten(F.transform(entries, pad_entry)), trailing_zeros)
