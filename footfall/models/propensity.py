"""Predict the probability that a shop user makes a purchase in the next week."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.models.linear import fit_logistic, positive_chance
from footfall.operators.filters import filter_not_null, filter_event_types
from footfall.operators.joins import shuffle_join
from footfall.operators.metrics import is_buy
from footfall.scratch import materialize
from footfall.sources.schemas import BUY

HORIZON_DAYS = 7

_COUNTS = ("shop_events", "purchases", "web_visits")
_HALF_LIVES_DAYS = (3, 14)


def predict_purchase_propensity(
    shop_visits: DataFrame, visits: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Score each uid with shop activity before `cutoff_ms`, using only data before the cutoff.

    The model is trained on features as of one week earlier, labeled with the last week's purchases,
    then applied to features as of the cutoff. Decayed counts keep the two snapshots comparable.
    """
    daily_activity = materialize(
        _aggregate_daily_activity(shop_visits, visits, cutoff_ms), "daily-activity"
    )
    in_label_window = F.col("days_ago") < HORIZON_DAYS
    purchase_days = daily_activity.filter(in_label_window & (F.col("purchases") > 0))
    buyers = purchase_days.select("uid", F.lit(1).alias("label")).distinct()
    history = daily_activity.filter(~in_label_window).withColumn(
        "days_ago", F.col("days_ago") - HORIZON_DAYS
    )
    training_data = shuffle_join(
        _aggregate_user_features(history), buyers, "uid", "left"
    )
    model = fit_logistic(
        training_data.fillna({"label": 0}), len(_feature_columns()), standardize=True
    )
    return model.transform(_aggregate_user_features(daily_activity)).select(
        "uid", positive_chance().alias("score")
    )


def get_buyers_after_cutoff(shop_visits: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return the distinct uids with a purchase in the week from `cutoff_ms`, for model evaluation."""
    in_horizon = F.col("ts_ms").between(
        cutoff_ms, cutoff_ms + HORIZON_DAYS * times.DAY_MS - 1
    )
    return (
        filter_event_types(shop_visits, BUY).filter(in_horizon).select("uid").distinct()
    )


def _aggregate_daily_activity(
    shop_visits: DataFrame, visits: DataFrame, cutoff_ms: int
) -> DataFrame:
    shop_events = shop_visits.select(
        "uid", "ts_ms", "event_type", F.lit(True).alias("in_shop")
    )
    web_events = visits.select("uid", "ts_ms", F.lit(False).alias("in_shop"))
    days_ago = times.period_index(cutoff_ms - 1 - F.col("ts_ms"), times.DAY_MS).alias(
        "days_ago"
    )
    return (
        filter_not_null(
            shop_events.unionByName(web_events, allowMissingColumns=True), "uid"
        )
        .filter(F.col("ts_ms") < cutoff_ms)
        .groupBy("uid", days_ago)
        .agg(F.count_if("in_shop"), F.count_if(is_buy()), F.count_if(~F.col("in_shop")))
        .toDF("uid", "days_ago", *_COUNTS)
    )


def _aggregate_user_features(daily_activity: DataFrame) -> DataFrame:
    features = array_to_vector(F.array(*map(F.log1p, _feature_columns()))).alias(
        "features"
    )
    users = daily_activity.groupBy("uid").agg(
        features, F.sum("shop_events").alias("shop_events")
    )
    return users.filter(F.col("shop_events") > 0)


def _feature_columns() -> list[Column]:
    """Return days since the last shop visit, plus decayed counts and active days per half-life."""
    features = [
        F.zeroifnull(F.min(F.when(F.col("shop_events") > 0, F.col("days_ago"))))
    ]
    for half_life in _HALF_LIVES_DAYS:
        weight = F.pow(0.5, F.col("days_ago") / half_life)
        for name in _COUNTS:
            features += [F.sum(weight * F.col(name)), F.sum(weight * F.signum(name))]
    return features
