"""Find pairs of users who visit similar sets of domains.

This is a set similarity join with a k-wise prefix filter (Wang et al., 2016). Two sets can only be
similar if they share three of their rarest domains. Unrelated users rarely do, so the number of
candidates scales with the output. The filter has no false negatives, and the result is exact.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.filters import filter_not_null
from footfall.operators.joins import lookup_join, get_shuffle_partitions, skewed_join
from footfall.operators.ordering import with_preceding_aggregates
from footfall.scratch import materialize

CHUNK_DOMAINS = 2048

_SIGNATURE_DOMAINS = 3


def find_similar_users(
    visits: DataFrame,
    min_jaccard: float = 0.5,
    min_domains: int = 5,
    chunk_domains: int = CHUNK_DOMAINS,
) -> DataFrame:
    """Return user pairs (uid_a, uid_b, shared_domains, jaccard) that meet `min_jaccard`.

    Identical domain sets are deduplicated before the search. Sets larger than `chunk_domains` are
    sorted and compared in chunks, so no single task holds a crawler's entire set.
    """
    threshold = Fraction(str(min_jaccard))
    user_domains = materialize(
        filter_not_null(visits, "uid", "domain").select("uid", "domain").distinct(),
        "links",
    )
    user_sets = materialize(
        _group_identical_sets(user_domains, min_domains), "set-owners"
    )
    distinct_sets = user_sets.filter(F.col("uid") == F.col("set_id"))
    elements = materialize(
        lookup_join(user_domains, distinct_sets, "uid").select(
            "set_id", "size", "domain"
        ),
        "elements",
    )

    signature_size = min(
        _SIGNATURE_DOMAINS, math.ceil(min_domains * 2 * threshold / (1 + threshold))
    )
    candidates = _generate_candidate_pairs(
        _rank_by_rarity(elements, chunk_domains), threshold, max(signature_size, 1)
    )
    cross_pairs = _with_shared_domains(candidates, elements, chunk_domains)
    self_pairs = distinct_sets.filter(F.col("owners") > 1).select(
        *["set_id"] * 2, *["size"] * 3
    )
    intersection_size = F.col("shared_domains")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    pairs = cross_pairs.union(self_pairs).filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )

    # A set shared by many users fans out, so repartition by user_a between joins to avoid skew.
    users = user_sets.select("set_id", "uid")
    pairs = lookup_join(pairs, users.toDF("set_a", "user_a"), "set_a")
    pairs = pairs.repartition(get_shuffle_partitions(visits.sparkSession), "user_a")
    pairs = lookup_join(pairs, users.toDF("set_b", "user_b"), "set_b")
    is_canonical_pair = (F.col("set_a") != F.col("set_b")) | (
        F.col("user_a") < F.col("user_b")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("user_a", "user_b").alias("uid_a"),
        F.greatest("user_a", "user_b").alias("uid_b"),
        intersection_size,
        (intersection_size / union_size).alias("jaccard"),
    )


def _group_identical_sets(user_domains: DataFrame, min_domains: int) -> DataFrame:
    """Map each uid to its set's `size`, user count (`owners`) and smallest uid (`set_id`).

    Identical sets are detected by their size and a 128-bit checksum.
    """
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(seed), "domain")).alias(f"checksum_{seed}")
        for seed in (1, 2)
    ]
    users = user_domains.groupBy("uid").agg(F.count("*").alias("size"), *checksums)
    users = materialize(users.filter(F.col("size") >= min_domains), "set-checksums")
    set_keys = [name for name in users.columns if name != "uid"]
    sets = users.groupBy(*set_keys).agg(
        F.min("uid").alias("set_id"), F.count("*").alias("owners")
    )
    return lookup_join(users, sets, set_keys).select("uid", "set_id", "size", "owners")


def _rank_by_rarity(elements: DataFrame, chunk_domains: int) -> DataFrame:
    """Rank each set's domains rarest first (`rarer`, from 0), then keep those in multiple sets."""
    domain_counts = elements.groupBy("domain").agg(F.count("*").alias("sets"))
    ranked = with_preceding_aggregates(
        lookup_join(elements, domain_counts, "domain", stored=True).withColumn(
            "band", F.col("sets") * 1024 + F.pmod(F.xxhash64("domain"), 1024)
        ),
        group_by=["set_id"],
        order_by=["band", "domain"],
        slice_by=F.when(F.col("size") > chunk_domains, F.col("band")).otherwise(0),
        sums={"rarer": F.lit(1)},
    )
    shared = ranked.filter(F.col("sets") > 1).withColumn("domain", F.xxhash64("domain"))
    return materialize(
        shared.select("set_id", "size", "domain", "rarer"), "ranked-domains"
    )


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: Fraction, signature_size: int
) -> DataFrame:
    """Return pairs (set_a, set_b, size_a, size_b) that share a signature, smaller set first.

    Domains are hashed into buckets. The bucket count is a power of two that grows with the size of
    the smaller set. Among the first (signature_size - 1) * num_buckets + 1 domains that two sets
    share, some bucket must contain `signature_size`, and those form a signature. Each bucket holds
    only a few domains, so the number of signatures is linear in the set size.
    """

    def ceil_fraction(size: Column, fraction: Fraction) -> Column:
        return F.ceil(size * fraction.numerator / fraction.denominator)

    def get_bucket_bits(smaller_size: Column) -> Column:
        overlap = ceil_fraction(smaller_size, 2 * threshold / (1 + threshold))
        return F.floor(
            F.log2(F.greatest((overlap - 1) / _SIGNATURE_DOMAINS, F.lit(1.0)))
        )

    def build_signatures(bits: Column, min_overlap: Column, side: str) -> DataFrame:
        num_buckets = F.pow(2, "bits").cast("long")
        signatures = (
            ranked.withColumn("bits", bits)
            .filter(
                F.col("rarer")
                <= size - min_overlap + (signature_size - 1) * num_buckets
            )
            .groupBy("set_id", "size", "bits", F.pmod("domain", num_buckets))
            .agg(F.collect_list("domain").alias("rest"))
            .withColumnRenamed("bits", "signature")
        )
        for _ in range(signature_size):
            remaining = F.filter("rest", lambda domain: domain > F.col("next"))
            signatures = signatures.withColumn("next", F.explode("rest")).withColumns(
                {"signature": F.xxhash64("signature", "next"), "rest": remaining}
            )
        names = f"set_{side}", f"size_{side}"
        return signatures.select("signature", "set_id", "size").toDF(
            "signature", *names
        )

    size = F.col("size")
    min_match_size = ceil_fraction(size, threshold)
    probe_bits = F.explode(
        F.sequence(get_bucket_bits(min_match_size), get_bucket_bits(size))
    )
    smaller = build_signatures(
        get_bucket_bits(size), ceil_fraction(size, 2 * threshold / (1 + threshold)), "a"
    )
    larger = build_signatures(probe_bits, min_match_size, "b")
    matches = skewed_join(
        larger, materialize(smaller, "signatures"), ["signature"]
    ).filter(
        (F.struct("size_a", "set_a") < F.struct("size_b", "set_b"))
        & (F.col("size_a") >= ceil_fraction(F.col("size_b"), threshold))
    )
    return matches.select("set_a", "set_b", "size_a", "size_b").distinct()


def _with_shared_domains(
    pairs: DataFrame, elements: DataFrame, chunk_domains: int
) -> DataFrame:
    """Add `shared_domains`, the exact size of each pair's intersection.

    Each set is hashed into a power-of-two number of chunks, usually one, so each chunk of the
    larger set can overlap with only one chunk of the smaller set.
    """

    def get_chunk_count(size_col: str) -> Column:
        return F.pow(2, F.ceil(F.log2(F.ceil(F.col(size_col) / chunk_domains)))).cast(
            "long"
        )

    chunks = elements.groupBy(
        "set_id", F.pmod(F.xxhash64("domain"), get_chunk_count("size")).alias("chunk")
    ).agg(F.collect_list("domain").alias("domains"))
    chunks = materialize(chunks, "chunks")

    chunk_pairs = pairs.withColumn(
        "chunk_b", F.explode(F.sequence(F.lit(0), get_chunk_count("size_b") - 1))
    )
    chunk_pairs = chunk_pairs.withColumn(
        "chunk_a", F.col("chunk_b") % get_chunk_count("size_a")
    )
    for side in "ab":
        join_keys = [f"set_{side}", f"chunk_{side}"]
        chunk_pairs = lookup_join(
            chunk_pairs, chunks.toDF(*join_keys, f"domains_{side}"), join_keys
        )
    intersection_size = F.size(F.array_intersect("domains_a", "domains_b"))
    return chunk_pairs.groupBy(*pairs.columns).agg(
        F.sum(intersection_size).alias("shared_domains")
    )
