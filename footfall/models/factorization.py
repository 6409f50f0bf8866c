"""Matrix factorization for film rating prediction and item recommendations."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.models import SEED
from footfall.operators.joins import lookup_join, shuffle_join
from footfall.operators.metrics import is_buy
from footfall.operators.ordering import with_row_number
from footfall.operators.recommendations import recommend_unseen_items
from footfall.scratch import enable_checkpoints, materialize

LOWEST_SCORE, HIGHEST_SCORE = 1.0, 5.0
BUY_WEIGHT = 3

# Shrink each film or user bias as if it had this many extra ratings with zero residual.
_BIAS_DAMPING = 3
_RATINGS_PER_BLOCK = 5_000_000


def predict_ratings(training_data: DataFrame, target_pairs: DataFrame) -> DataFrame:
    """Fit on `training_data` and add `predicted` to the (user_id, film_id) rows of `target_pairs`.

    A prediction is the global mean plus the film and user biases plus the dot product of their
    latent factors. Terms that cannot be estimated default to 0, so cold-start films are also scored.
    """
    residuals = materialize(training_data, "ratings")
    global_mean = (
        residuals.agg(F.avg("rating")).first()[0] or (LOWEST_SCORE + HIGHEST_SCORE) / 2
    )
    residuals = residuals.select(
        "user_id", "film_id", (F.col("rating") - global_mean).alias("rating")
    )
    scored = target_pairs.withColumn("predicted", F.lit(global_mean))
    for key in ("film_id", "user_id"):
        bias = (F.sum("rating") / (F.count("*") + _BIAS_DAMPING)).alias("bias")
        biases = materialize(residuals.groupBy(key).agg(bias), "biases")
        residuals = _apply_bias(
            lookup_join(residuals, biases, key), "rating", -F.col("bias")
        )
        scored = _apply_bias(
            lookup_join(scored, biases, key, "left"), "predicted", F.col("bias")
        )

    factor_tables = _factorize(residuals, "user_id", "film_id", rank=6, regParam=0.12)
    for key, factor_table in zip(("user_id", "film_id"), factor_tables):
        factors = factor_table.select(key, F.col("features").alias(f"{key}_factors"))
        scored = lookup_join(scored, factors, key, "left")
    products = F.zip_with(
        "user_id_factors", "film_id_factors", lambda left, right: left * right
    )
    dot_product = F.zeroifnull(
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    )
    lower_bounded = F.greatest(F.lit(LOWEST_SCORE), F.col("predicted") + dot_product)
    predicted = F.least(F.lit(HIGHEST_SCORE), lower_bounded)
    return scored.select(*target_pairs.columns, predicted.alias("predicted"))


def _apply_bias(df: DataFrame, column: str, delta: Column) -> DataFrame:
    return df.withColumn(column, F.col(column) + F.zeroifnull(delta)).drop("bias")


def recommend_new_items(item_events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each user's top items with no prior interaction: uid, place, item, score.

    Events are treated as implicit feedback, with confidence logarithmic in the weighted event count.
    """
    implicit_rating = F.log1p(F.sum(F.when(is_buy(), BUY_WEIGHT).otherwise(1))).alias(
        "rating"
    )
    feedback = materialize(
        item_events.groupBy("uid", "item").agg(implicit_rating), "feedback"
    )
    user_factors, item_factors = _factorize(
        feedback, "uid", "item", rank=16, regParam=0.5, implicitPrefs=True, alpha=4.0
    )
    entries = F.posexplode("features").alias("feature", "value")
    return recommend_unseen_items(
        user_factors.select("uid", entries),
        item_factors.select("item", entries),
        feedback.drop("rating"),
        limit,
    )


def _factorize(
    ratings: DataFrame, user_col: str, item_col: str, **als_params
) -> list[DataFrame]:
    """Fit ALS on `rating` with string keys and return user and item factors as (key, features)."""
    spark = ratings.sparkSession
    keys = (user_col, item_col)
    if ratings.isEmpty():
        null_features = F.lit(None).cast("array<float>").alias("features")
        return [ratings.select(key, null_features) for key in keys]

    user_ids, item_ids = (
        materialize(with_row_number(ratings.select(key).distinct(), [key], "id"), "ids")
        for key in keys
    )
    indexed = lookup_join(ratings, user_ids.toDF(user_col, "row"), user_col)
    indexed = lookup_join(indexed, item_ids.toDF(item_col, "column"), item_col)
    enable_checkpoints(spark)
    estimator = ALS(userCol="row", itemCol="column", seed=SEED, **als_params)
    indexed = materialize(indexed.select("row", "column", "rating"), "indexed-ratings")
    num_blocks = max(
        spark.sparkContext.defaultParallelism, indexed.count() // _RATINGS_PER_BLOCK
    )
    model = estimator.setNumBlocks(num_blocks).fit(indexed)
    return [
        materialize(shuffle_join(ids, factors, "id").drop("id"), "factors")
        for ids, factors in (
            (user_ids, model.userFactors),
            (item_ids, model.itemFactors),
        )
    ]
