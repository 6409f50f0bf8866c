"""Recommend each user's top unseen items by tiled multiplication of user and item profiles.

A join would produce a row for every user, feature and candidate. Instead, users are split into
shards and items into blocks. Each (shard, block) tile is scored as one matrix product and emits
only its top items per user. Nothing is broadcast, so both sides can be arbitrarily large.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.operators.joins import get_shuffle_partitions
from footfall.operators.ordering import top_n_per_group

# Pickle this module by value so executors can score tiles without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_USERS = 8192
TILE_ITEMS = 512

_TILE_ENTRIES = 1_000_000
_FEATURES_PER_STEP = 512


def recommend_unseen_items(
    users: DataFrame,
    items: DataFrame,
    seen: DataFrame,
    limit: int,
    users_per_tile: int = TILE_USERS,
    items_per_tile: int = TILE_ITEMS,
) -> DataFrame:
    """Return the `limit` highest-scoring items per user as (uid, place, item, score).

    `users` (uid, feature, value) and `items` (item, feature, value) are materialized sparse
    vectors, and the score is their dot product. Pairs in `seen` (uid, item) are excluded. Ties are
    broken by ascending item name.
    """
    num_cores = users.sparkSession.sparkContext.defaultParallelism
    num_shards = max(_estimate_shard_count(users, "uid", users_per_tile), num_cores)
    num_blocks = _estimate_shard_count(items, "item", items_per_tile)
    user_side = (
        users.withColumn("block", _explode_shards(num_blocks))
        .unionByName(
            seen.withColumn("block", _hash_shard("item", num_blocks)),
            allowMissingColumns=True,
        )
        .withColumn("shard", _hash_shard("uid", num_shards))
    )
    item_side = items.withColumns(
        {"block": _hash_shard("item", num_blocks), "shard": _explode_shards(num_shards)}
    )

    def score_tile(user_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        return _top_items_in_tile(user_rows, item_rows, limit)

    tiles = _group_by_tile(user_side).cogroup(_group_by_tile(item_side))
    candidates = tiles.applyInArrow(score_tile, "uid string, item string, score double")
    top_items = top_n_per_group(candidates, ["uid"], [F.desc("score"), "item"], limit)
    return top_items.select("uid", "place", "item", "score")


def _estimate_shard_count(vectors: DataFrame, key: str, keys_per_shard: int) -> int:
    num_keys, num_entries = vectors.agg(
        F.approx_count_distinct(key), F.count("*")
    ).first()
    return math.ceil(max(1, num_keys / keys_per_shard, num_entries / _TILE_ENTRIES))


def _hash_shard(key: str, num_shards: int) -> Column:
    return F.pmod(F.xxhash64(key), num_shards).cast("int")


def _explode_shards(num_shards: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))


def _group_by_tile(df: DataFrame) -> GroupedData:
    tile_keys = ["shard", "block"]
    return df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys).groupBy(
        *tile_keys
    )


def _top_items_in_tile(
    user_rows: pa.Table, item_rows: pa.Table, limit: int
) -> pa.Table:
    uids = pc.unique(user_rows["uid"])
    items = pc.unique(item_rows["item"]).sort()

    def to_dense(
        rows: pa.Table, key: str, ids: pa.Array, features: pa.Array
    ) -> np.ndarray:
        rows = rows.filter(pc.is_in(rows["feature"], features))
        matrix = np.zeros((len(ids), len(features)))
        indices = pc.index_in(rows[key], ids), pc.index_in(rows["feature"], features)
        matrix[indices] = rows["value"]
        return matrix

    scores = np.zeros((len(uids), len(items)))
    all_features = pc.unique(item_rows["feature"]).sort()
    for start in range(0, len(all_features), _FEATURES_PER_STEP):
        feature_batch = all_features[start : start + _FEATURES_PER_STEP]
        scores += (
            to_dense(user_rows, "uid", uids, feature_batch)
            @ to_dense(item_rows, "item", items, feature_batch).T
        )
    seen = user_rows.filter(pc.is_in(user_rows["item"], items))
    scores[pc.index_in(seen["uid"], uids), pc.index_in(seen["item"], items)] = -np.inf

    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :limit]
    user_idx, rank_idx = np.nonzero(
        np.isfinite(np.take_along_axis(scores, top_indices, axis=1))
    )
    item_idx = top_indices[user_idx, rank_idx]
    return pa.table(
        {
            "uid": uids.take(user_idx),
            "item": items.take(item_idx),
            "score": scores[user_idx, item_idx],
        }
    )
