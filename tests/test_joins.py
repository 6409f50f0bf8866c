import pytest
from pyspark.sql import functions as F

from footfall.operators import joins
from footfall.operators.joins import (
    fits_broadcast,
    lookup_join,
    repeated_lookup_join,
    skewed_join,
)
from footfall.session import temporary_setting
from tests.helpers import assert_same_rows, make_df, get_physical_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: one third duplicates of a single row, one third null keys."""
    rows = (
        [("hot", 1)] * 1000 + [(None, 2)] * 1000 + [(f"k{n}", n) for n in range(1000)]
    )
    return make_df(spark, rows, "key string, amount int")


@pytest.fixture
def lookup(spark):
    rows = [("hot", "a"), ("k1", "b"), ("k1", "c"), (None, "d"), ("unused", "e")]
    return make_df(spark, rows, "key string, label string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(as_if_large, facts, lookup, how):
    assert_same_rows(
        lookup_join(facts, lookup, "key", how), facts.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(as_if_large, facts, lookup):
    joined = lookup_join(facts, lookup, "key", "left").withColumn(
        "task", F.spark_partition_id()
    )
    max_group_size = (
        joined.groupBy("task", "key").count().agg(F.max("count")).first()[0]
    )
    assert max_group_size <= 500


def test_stored_and_preaggregated_facts_are_salted_without_materializing(
    spark, as_if_large, lookup, monkeypatch
):
    monkeypatch.delattr(joins, "materialize")
    facts = spark.range(2000).selectExpr(
        "'hot' AS key", "map(id, 0) AS detail", "1 AS n"
    )
    joined = lookup_join(facts, lookup, "key", stored=True)
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000
    assert_same_rows(
        lookup_join(facts.drop("detail"), lookup, "key", fold="n"), [("hot", 2000, "a")]
    )


def test_skewed_join_distributes_hot_keys_on_both_sides_without_losing_rows(
    spark, as_if_large, facts
):
    rows = (
        [("hot", n) for n in range(30)] + [("k7", n) for n in range(300)] + [(None, 0)]
    )
    right_df = make_df(spark, rows, "key string, number int")
    joined = skewed_join(facts, right_df, ["key"])
    assert_same_rows(joined, facts.join(right_df, "key"))
    partitions_per_key = (
        joined.select("key", F.spark_partition_id()).distinct().groupBy("key").count()
    )
    assert min(count for _, count in partitions_per_key.collect()) >= 4


def test_int_and_bigint_join_keys_match(spark, as_if_large):
    int_keys_df = make_df(spark, [(7,)] * 100, "key int")
    assert (
        lookup_join(int_keys_df, make_df(spark, [(7,)], "key bigint"), "key").count()
        == 100
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, lookup):
    plan = get_physical_plan(lookup_join(facts, lookup, "key", "left"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_broadcast_size_is_measured_in_bytes_not_rows(spark):
    large_row_df = spark.range(1).select(
        F.array_repeat(F.lit("x" * 100), 100).alias("texts")
    )
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "5k"):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(large_row_df)


def test_prepared_facts_are_reusable_across_lookups(as_if_large, facts, lookup):
    with repeated_lookup_join(facts, lookup, "key") as join_facts:
        for lookup_subset in (lookup, lookup.filter("label <> 'a'")):
            assert_same_rows(
                join_facts(lookup_subset), facts.join(lookup_subset, "key")
            )
