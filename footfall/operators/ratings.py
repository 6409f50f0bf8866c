"""Film rating histograms, rankings and pairwise correlations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrays import literal_array
from footfall.functions.text import is_non_empty, number
from footfall.operators.cooccurrence import compute_column_products
from footfall.operators.filters import filter_not_null
from footfall.operators.ordering import with_row_number
from footfall.scratch import materialize

# Valid scores. Ratings are compared as strings, so values such as '4.5' or '10' do not match.
SCORES = ("1", "2", "3", "4", "5")


def compute_histogram(ratings: DataFrame, film_id: str | None = None) -> DataFrame:
    """Count each rating value for one film or all films, returning (rating, position, n).

    The five valid scores always appear, and any other value gets its own bucket. `position`
    numbers the buckets from 1 in lexicographic order.
    """
    if film_id is not None:
        ratings = ratings.filter(F.col("film_id") == film_id)
    observed = ratings.filter(is_non_empty(F.col("rating"))).select(
        "rating", F.lit(1).alias("n")
    )
    all_scores = ratings.sparkSession.range(1, numPartitions=1).select(
        F.explode(literal_array(SCORES, "string")).alias("rating"), F.lit(0).alias("n")
    )
    buckets = (
        observed.unionByName(all_scores).groupBy("rating").agg(F.sum("n").alias("n"))
    )
    return with_row_number(buckets, ["rating"], "position").select(
        "rating", F.col("position").cast("int"), "n"
    )


def compute_histogram_by_film(ratings: DataFrame) -> DataFrame:
    """Return one row per rated film with score counts n1 to n5, and n_other for other values."""
    rating = F.col("rating")
    counts = [F.count_if(rating == score).alias(f"n{score}") for score in SCORES]
    return (
        filter_not_null(ratings, "film_id")
        .filter(is_non_empty(rating))
        .groupBy("film_id")
        .agg(*counts, F.count_if(~rating.isin(*SCORES)).alias("n_other"))
    )


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and film as (user_id, film_id, rated_at, rating).

    A rating without a valid timestamp is treated as the oldest, and ties go to the higher score.
    """
    valid = filter_not_null(ratings, "user_id", "film_id").filter(
        F.col("rating").isin(*SCORES)
    )
    sort_key = F.struct(
        number(F.col("ts")).alias("rated_at"),
        F.col("rating").cast("int").alias("rating"),
    )
    latest = valid.groupBy("user_id", "film_id").agg(F.max(sort_key).alias("latest"))
    return latest.select("user_id", "film_id", "latest.*")


def get_latest_rating_per_user(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Return the latest rating for each user with at least `min_ratings` ratings.

    Expects the output of `deduplicate_ratings`. Ties go to the smaller film_id.
    """
    age = F.coalesce(-F.col("rated_at"), F.lit(float("inf"))).alias("age")
    users = ratings.groupBy("user_id").agg(
        F.count("*").alias("ratings"),
        F.min(F.struct(age, "film_id", "rating")).alias("latest"),
    )
    active_users = users.filter(F.col("ratings") >= min_ratings)
    return active_users.select("user_id", "latest.film_id", "latest.rating")


def rank_by_bayesian_average(ratings: DataFrame, prior_weight: int = 10) -> DataFrame:
    """Rank films by mean rating, smoothed with `prior_weight` pseudo-ratings at the global mean."""
    per_film = ratings.groupBy("film_id").agg(
        F.count("*").alias("ratings"), F.sum("rating").alias("points")
    )
    films = materialize(per_film, "films")
    global_mean = films.agg(F.try_divide(F.sum("points"), F.sum("ratings"))).first()[0]
    prior_sum = prior_weight * (global_mean or 0.0)
    scored = films.select(
        "film_id",
        "ratings",
        (F.col("points") / F.col("ratings")).alias("mean_rating"),
        ((F.col("points") + prior_sum) / (F.col("ratings") + prior_weight)).alias(
            "score"
        ),
    )
    return with_row_number(scored, [F.desc("score"), "film_id"], "place")


def compute_film_correlations(ratings: DataFrame, min_raters: int = 5) -> DataFrame:
    """Compute each film pair's Pearson correlation over its common raters (at least `min_raters`).

    The integer sums are combined as decimals to avoid rounding errors, so zero variance always
    gives null and zero covariance gives exactly 0.
    """
    products = compute_column_products(
        ratings, "user_id", "film_id", value="rating", min_rows=min_raters
    )
    n, sum_a, sum_b, sum_aa, sum_bb, sum_ab = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("rows", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
    )
    numerator = (n * sum_ab - sum_a * sum_b).cast("double")
    denominator = F.sqrt(
        (n * sum_aa - sum_a * sum_a).cast("double")
        * (n * sum_bb - sum_b * sum_b).cast("double")
    )
    return products.select(
        F.col("column_a").alias("film_a"),
        F.col("column_b").alias("film_b"),
        F.col("rows").alias("raters"),
        F.try_divide(numerator, denominator).alias("correlation"),
    )
