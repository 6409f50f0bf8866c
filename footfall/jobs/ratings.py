"""Compute a rating histogram from tab-separated files."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.ratings import compute_histogram
from footfall.sources.files import read_ratings


def count_ratings(
    spark: SparkSession, ratings_path: str, film_id: str | None = None
) -> DataFrame:
    """Count ratings by score for one film, or for all films if `film_id` is None."""
    return compute_histogram(read_ratings(spark, ratings_path), film_id)
