"""Predict the category of each visited domain from its name and its visitors.

Implements naive Bayes with DataFrames. Every user has a weight, so the model grows with the data
and is kept distributed and applied through joins instead of being collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join, shuffle_join, get_shuffle_partitions
from footfall.scratch import materialize

_NGRAM_LENGTH = 4

# Total pseudo-count added to each feature's category counts, distributed by the class priors.
_SMOOTHING = 50


def predict_categories(visits: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `predicted` for each domain in `visits`, trained on `labels` (one category per domain).

    A domain's own label is excluded from its feature counts (leave-one-out), so a prediction that
    differs from the lookup flags a row for review. Domains without evidence get the majority class.
    """
    domain_users = materialize(visits.select("domain", "uid").distinct(), "links")
    visited_domains = domain_users.select("domain").distinct()
    domains = shuffle_join(
        visited_domains, labels.toDF("domain", "own"), "domain", "left"
    )
    domains = materialize(domains, "domains")
    is_labeled = F.col("own").isNotNull()
    labeled_domains = domains.filter(is_labeled)
    prior = (F.count("*") / max(labeled_domains.count(), 1)).alias("prior")
    priors = labeled_domains.groupBy(F.col("own").alias("category")).agg(prior)
    majority_class = priors.orderBy(F.desc("prior"), "category").first()

    features = materialize(_build_domain_features(domain_users, domains), "clues")
    feature_counts = (
        features.filter(is_labeled)
        .groupBy("clue", F.col("own").alias("category"))
        .count()
    )
    feature_counts = materialize(
        lookup_join(feature_counts, priors, "category"), "clue-counts"
    )

    leave_one_out_count = F.col("count") - F.col("category").eqNullSafe(
        F.col("own")
    ).cast("int")
    repartitioned = features.repartition(
        get_shuffle_partitions(visits.sparkSession), "domain", "clue"
    )
    predictions = (
        lookup_join(repartitioned, feature_counts, "clue")
        .filter(leave_one_out_count > 0)
        .groupBy("domain", "category")
        .agg(
            F.sum(-F.log1p(leave_one_out_count / (_SMOOTHING * F.col("prior"))))
            .cast("float")
            .alias("doubt")
        )
        .groupBy("domain")
        .agg(F.min(F.struct("doubt", "category"))["category"].alias("predicted"))
    )
    fallback = F.lit(majority_class["category"] if majority_class else None)
    return shuffle_join(domains, predictions, "domain", "left").select(
        "domain", F.coalesce("predicted", fallback).alias("predicted")
    )


def _build_domain_features(domain_users: DataFrame, domains: DataFrame) -> DataFrame:
    """Return one row per domain and hashed feature: a visitor or a character n-gram of its name."""
    last_start = F.greatest(F.length("domain") - _NGRAM_LENGTH + 1, F.lit(1))
    ngram_hashes = F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: F.xxhash64(
            F.lit("name"), F.substr("domain", start, F.lit(_NGRAM_LENGTH))
        ),
    )
    name_features = domains.withColumn(
        "clue", F.explode(F.array_distinct(ngram_hashes))
    )
    visitor_features = domain_users.select(
        "domain", F.xxhash64(F.lit("visitor"), "uid").alias("clue")
    )
    return name_features.unionByName(lookup_join(visitor_features, domains, "domain"))
