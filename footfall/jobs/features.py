"""Jobs that build the per-user feature table and domain vectors from a saved vocabulary."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import features
from footfall.operators.logs import extract_feature_visits
from footfall.scratch import materialize, scratch_scope
from footfall.sources.files import read_web_logs, replace_parquet
from footfall.sources.folders import Folder
from footfall.sources.snapshots import read_snapshot


class WebFeatures(NamedTuple):
    """Intermediate feature DataFrames that depend only on the web logs."""

    counts: DataFrame
    vocabulary: DataFrame
    users: DataFrame


def build_web_features(
    spark: SparkSession,
    web_logs_path: str,
    vocabulary_size: int = features.VOCABULARY_SIZE,
) -> WebFeatures:
    """Build features from the current web logs, parsing once and materialising only aggregates."""
    visits = extract_feature_visits(read_web_logs(spark, web_logs_path))
    counts = materialize(features.feature_counts(visits), "visit-counts")
    vocabulary = materialize(
        features.build_vocabulary(counts, vocabulary_size, "n"), "vocabulary"
    )
    return WebFeatures(
        counts, vocabulary, features.browsing_features(counts, vocabulary)
    )


@scratch_scope()
def save_features(
    spark: SparkSession,
    web_logs_path: str,
    snapshot_path: str | None,
    output_path: str,
    vocabulary_size: int = features.VOCABULARY_SIZE,
    vocabulary_path: str | None = None,
    web: WebFeatures | None = None,
) -> None:
    """Join a matrix snapshot with the web log features and overwrite the feature table.

    If computing the table fails, the previous version is left intact. If `vocabulary_path` is set,
    the mapping from vector index to domain is saved too. A `snapshot_path` of None means there is no
    shop activity yet, so the table is empty. To avoid reparsing the logs, pass the result of
    `build_web_features` for the same logs and vocabulary size as `web`.
    """
    counts, vocabulary, user_features = web or build_web_features(
        spark, web_logs_path, vocabulary_size
    )
    if snapshot_path is None:
        matrix = counts.select("uid").limit(0)
    else:
        matrix = read_snapshot(spark, snapshot_path).rows
    table = features.feature_table(matrix, counts, vocabulary, user_features)
    if Folder(spark, output_path).is_complete():
        table = materialize(table, "features")
    replace_parquet(table, output_path)
    if vocabulary_path is not None:
        replace_parquet(vocabulary, vocabulary_path)


def save_vocabulary(
    visits: DataFrame, vocabulary_path: str, size: int = features.VOCABULARY_SIZE
) -> None:
    """Save a vocabulary for later runs. Models depend on its indices, so the path must not exist."""
    features.build_vocabulary(visits, size).write.parquet(vocabulary_path)


def vectorise_with_saved_vocabulary(
    visits: DataFrame, vocabulary_path: str
) -> DataFrame:
    """Build domain vectors for new visits using the vocabulary written by `save_vocabulary`."""
    return features.domain_vectors(
        visits, visits.sparkSession.read.parquet(vocabulary_path)
    )
