"""Join helpers that check table size before broadcasting and salt hot keys to handle skew.

A lookup within the session's broadcast threshold is broadcast, which avoids shuffling the large
side. Otherwise both sides are shuffled: each hot key is salted across as many tasks as it needs,
and only the lookup rows for those keys are replicated.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from footfall.functions.text import quote_name
from footfall.scratch import materialize

_SALT = "_salt"
_OTHER_SALT = "_other_salt"
_SPLITS = "_splits"
_KEY_HASH = "_key_hash"

# A key is hot when its rows alone exceed this fraction of an average shuffle partition.
_HOT_SHARE = 0.25
_BYTES_PER_FIELD = 16
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan `rows` to check whether its uncompressed size is within the broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        threshold > 0
        and (rows.agg(F.sum(_row_bytes(rows))).first()[0] or 0) <= threshold
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    fold: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join `facts` with `lookup`; `how` is inner, left, left_semi or left_anti.

    `lookup` is read twice, for the size check and the join, so materialize it first if expensive.
    If a shuffle is needed, `facts` is materialized once so that duplicate rows get different salts.
    Two options skip that write and read `facts` twice instead: `fold` names a count column to sum
    over otherwise identical rows, and `stored` marks `facts` as a scan of mostly distinct rows.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)
    if fold is not None:
        facts = facts.groupBy(*facts.drop(fold).columns).agg(F.sum(fold).alias(fold))
    salt_by = facts.drop(fold).columns if fold else facts.columns if stored else None
    salted_facts, hot_keys = _salt_hot_keys(facts, join_keys, salt_by)
    return _salted_join(salted_facts, hot_keys, lookup, join_keys, how)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data, on a key with few rows per value.

    Without the hint, Spark may broadcast a side based on its compressed file size. For a table of
    mostly zeros, that can be a hundredth of its in-memory size.
    """
    return left.join(right.hint("merge"), on, how)


def skewed_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join two tables, either of which may have hot keys.

    Unless `right` can be broadcast, each side's hot keys are salted, and the matching rows on the
    other side are replicated for every salt value.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), on)
    left, left_hot_keys = _salt_hot_keys(left, on)
    right, right_hot_keys = _salt_hot_keys(right, on)
    left = _replicate_per_salt(left, right_hot_keys, on, _OTHER_SALT)
    right = _replicate_per_salt(
        right.withColumnRenamed(_SALT, _OTHER_SALT), left_hot_keys, on, _SALT
    )
    return shuffle_join(left, right, [*on, _SALT, _OTHER_SALT]).drop(_SALT, _OTHER_SALT)


@contextmanager
def repeated_lookup_join(
    facts: DataFrame, largest_lookup: DataFrame, on: str, how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare `facts` once for an iterative job, and yield a function that joins it to a lookup.

    No lookup may be larger than `largest_lookup`. If a shuffle is needed, `facts` is partitioned,
    sorted and cached across iterations; lost partitions are recomputed from the materialized copy.
    """
    if fits_broadcast(largest_lookup):
        yield lambda lookup: facts.join(F.broadcast(lookup), on, how)
        return
    salted_facts, hot_keys = _salt_hot_keys(facts, [on])
    partitioned_facts = salted_facts.repartition(
        get_shuffle_partitions(facts.sparkSession), on, _SALT
    )
    partitioned_facts = partitioned_facts.sortWithinPartitions(on, _SALT).persist()
    try:
        yield lambda lookup: _salted_join(
            partitioned_facts, hot_keys, lookup, [on], how
        )
    finally:
        partitioned_facts.unpersist()


def mark_hot_keys(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add a boolean column `name` that flags hot keys. Requires an extra scan of `rows`."""
    _, hot_keys = _salt_hot_keys(rows, keys, salt_by=keys)
    return (
        _with_salt_counts(rows, hot_keys, keys)
        .withColumn(name, F.col(_SPLITS) > 1)
        .drop(_SPLITS)
    )


def _row_bytes(rows: DataFrame) -> Column:
    byte_lengths = [
        F.coalesce(
            F.octet_length(F.col(quote_name(field.name)).cast("string")), F.lit(0)
        )
        for field in rows.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    return sum(byte_lengths, F.lit(_BYTES_PER_FIELD * len(rows.columns)).cast("long"))


def _salt_hot_keys(
    facts: DataFrame, keys: list[str], salt_by: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return `facts` with a salt column, and the salt count for each hot key.

    Salts must be deterministic across task retries, so each is either a hash of the `salt_by`
    columns or a pseudorandom number materialized with the row. There are at most 1 / _HOT_SHARE hot
    keys per shuffle partition, regardless of the data.
    """
    spark = facts.sparkSession
    if salt_by is None:
        with_random_salt = facts.withColumn(
            _SALT, F.pmod(F.hash(F.monotonically_increasing_id()), 1 << 20)
        )
        facts = materialize(with_random_salt, "join-facts")
    else:
        salt_input = F.struct(*map(quote_name, salt_by))
        # Spark cannot hash map or variant types.
        is_hashable = not any(
            "map<" in dtype or "variant" in dtype for _, dtype in facts.dtypes
        )
        facts = facts.withColumn(
            _SALT, F.hash(salt_input if is_hashable else salt_input.cast("string"))
        )

    # The rollup reports the total under a null hash, giving per-key and total counts in one pass.
    max_hot_keys = math.ceil(get_shuffle_partitions(spark) / _HOT_SHARE)
    key_counts = (
        facts.select(_key_hash(keys).alias(_KEY_HASH)).rollup(_KEY_HASH).count()
    )
    top_counts = dict(key_counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
    rows_per_salt = max(1, top_counts.pop(None, 0) / max_hot_keys)
    salt_counts = {
        key: math.ceil(n / rows_per_salt)
        for key, n in top_counts.items()
        if n > rows_per_salt
    }
    columns = {
        _KEY_HASH: pa.array(salt_counts, pa.int64()),
        _SPLITS: pa.array(salt_counts.values(), pa.int32()),
    }
    hot_keys = spark.createDataFrame(pa.table(columns))
    salted_facts = _with_salt_counts(facts, hot_keys, keys).withColumn(
        _SALT, F.pmod(_SALT, _SPLITS)
    )
    return salted_facts.drop(_SPLITS), hot_keys


def _salted_join(
    salted_facts: DataFrame,
    hot_keys: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
) -> DataFrame:
    replicated_lookup = _replicate_per_salt(lookup, hot_keys, keys, _SALT)
    return shuffle_join(salted_facts, replicated_lookup, [*keys, _SALT], how).drop(
        _SALT
    )


def _replicate_per_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], name: str
) -> DataFrame:
    salt_values = F.explode(F.sequence(F.lit(0), F.col(_SPLITS) - 1))
    return (
        _with_salt_counts(rows, hot_keys, keys)
        .withColumn(name, salt_values)
        .drop(_SPLITS)
    )


def _with_salt_counts(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    hashed = rows.withColumn(_KEY_HASH, _key_hash(keys))
    joined = hashed.join(F.broadcast(hot_keys), _KEY_HASH, "left").drop(_KEY_HASH)
    return joined.withColumn(_SPLITS, F.coalesce(_SPLITS, F.lit(1)))


def _key_hash(keys: list[str]) -> Column:
    """Hash the join keys as strings, so that equal int and bigint values get the same hash."""
    return F.xxhash64(*[F.col(key).cast("string") for key in keys])
