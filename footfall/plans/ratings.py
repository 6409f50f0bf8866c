"""Reports on film ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.ratings import count_ratings
from footfall.operators import ratings
from footfall.plans import inputs, sql
from footfall.sources.tables import read_table


def _histogram_sql(condition: str) -> str:
    return f"""
SELECT rating, (row_number() OVER (ORDER BY rating))::INT AS position, sum(n)::BIGINT AS n
FROM (
    SELECT rating, 1 AS n FROM film_ratings WHERE rating <> '' AND {condition}
    UNION ALL SELECT unnest(['1', '2', '3', '4', '5']), 0
)
GROUP BY rating"""


_SCORES = f"""
scores AS (
    SELECT user_id, film_id, rating::INT AS points FROM film_ratings
    WHERE user_id NOT NULL AND film_id NOT NULL AND rating IN ('1', '2', '3', '4', '5')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, film_id ORDER BY {sql.to_finite_double("ts")} DESC NULLS LAST, rating DESC
    )
)"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating histogram across all films."""
    return count_ratings(spark, inputs.export_as_tsv(spark, data_dir, "film_ratings"))


RATING_HISTOGRAM_SQL = _histogram_sql("true")


def rating_histogram_film(
    spark: SparkSession, data_dir: str, film_id: str = "1"
) -> DataFrame:
    """Compute the rating histogram for a single film."""
    counts = count_ratings(
        spark, inputs.export_as_tsv(spark, data_dir, "film_ratings"), film_id
    )
    return counts.select(F.lit(film_id).alias("film_id"), "*")


RATING_HISTOGRAM_FILM_SQL = (
    f"""SELECT '1' AS film_id, * FROM ({_histogram_sql("film_id = '1'")})"""
)


def rating_histogram_by_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating histograms with one row per film."""
    return ratings.compute_histogram_by_film(
        read_table(spark, data_dir, "film_ratings")
    )


RATING_HISTOGRAM_BY_FILM_SQL = """
SELECT film_id,
    count(*) FILTER (rating = '1') AS n1, count(*) FILTER (rating = '2') AS n2,
    count(*) FILTER (rating = '3') AS n3, count(*) FILTER (rating = '4') AS n4,
    count(*) FILTER (rating = '5') AS n5, count(*) - n1 - n2 - n3 - n4 - n5 AS n_other
FROM film_ratings WHERE film_id NOT NULL AND rating <> '' GROUP BY film_id"""


def film_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank films by Bayesian average so that films with only a few high ratings don't dominate."""
    latest_ratings = ratings.deduplicate_ratings(
        read_table(spark, data_dir, "film_ratings")
    )
    return ratings.rank_by_bayesian_average(latest_ratings)


FILM_RANKING_SQL = f"""
WITH {_SCORES}
SELECT *, row_number() OVER (ORDER BY score DESC, film_id) AS place
FROM (
    SELECT film_id, count(*) AS ratings, avg(points) AS mean_rating,
        (sum(points) + 10 * (SELECT avg(points) FROM scores)) / (count(*) + 10) AS score
    FROM scores GROUP BY film_id
)"""


def film_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of ratings for film pairs with at least five shared raters."""
    latest_ratings = ratings.deduplicate_ratings(
        read_table(spark, data_dir, "film_ratings")
    )
    return ratings.compute_film_correlations(latest_ratings)


FILM_SIMILARITY_SQL = f"""
WITH {_SCORES}
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS raters,
    CASE WHEN min(a.points) < max(a.points) AND min(b.points) < max(b.points)
         THEN corr(a.points, b.points) END AS correlation
FROM scores a JOIN scores b ON a.user_id = b.user_id AND a.film_id < b.film_id
GROUP BY ALL HAVING raters >= 5"""
