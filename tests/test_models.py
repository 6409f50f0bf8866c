"""Model tests on small synthetic datasets with a known signal and on insufficient training data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.functions.times import DAY_MS, HOUR_MS
from footfall.models import audiences, factorization, forecast, propensity
from footfall.models.site_categories import predict_categories
from footfall.sources.schemas import (
    CLIENTS_SCHEMA,
    DOMAIN_CATEGORIES_SCHEMA,
    SHOP_VISITS_SCHEMA,
)
from footfall.streaming.schedule import StreamConfig
from footfall.streaming.scoring import read_scores, score_document_stream
from tests.helpers import VISITS_SCHEMA, assert_same_rows, make_df, write_web_logs


@pytest.fixture
def two_camps(spark):
    """Return visits for two cohorts: even users on "a" sites at 08:00, odd on "b" sites at 20:00."""
    rows = [
        (
            f"u{n}",
            (8 + 12 * (n % 2)) * HOUR_MS,
            f"{'ab'[n % 2]}{(n // 2 + step) % 6}.test",
        )
        for n in range(60)
        for step in range(4)
    ]
    return make_df(
        spark, [*rows, ("blank", None, None), (None, 0, "a0.test")], VISITS_SCHEMA
    )


def test_documents_are_scored_once_and_consistently_across_batches(
    spark, two_camps, tmp_path
):
    training_df = audiences.build_domain_features(two_camps).withColumn(
        "label", F.col("uid").rlike("[02468]$")
    )
    input_path, model_path, output_path, checkpoint_path = (
        str(tmp_path / name) for name in ("in", "model", "out", "state")
    )
    audiences.fit_audience_model(training_df).save(model_path)

    (tmp_path / "in").mkdir()
    documents = [
        (cohort, [(0, f"http://www.{cohort}1.test"), (None, None)]) for cohort in "ab"
    ]
    for batch in range(2):
        write_web_logs(
            f"{input_path}/{batch}.json",
            [*documents, ("empty", []), (None, [(0, "x")])],
        )
        query = score_document_stream(
            spark,
            input_path,
            model_path,
            output_path,
            StreamConfig(checkpoint_path, None),
        )
        query.awaitTermination()
    a_first, a_second, b_first, b_second = sorted(
        read_scores(spark, output_path).collect()
    )
    assert (a_first, b_first) == (a_second, b_second)
    assert a_first["visits"] == 2 and a_first["score"] > 0.6 and b_first["score"] < 0.4


def test_empty_training_set_gives_neutral_scores(two_camps):
    features = audiences.build_domain_features(two_camps)
    model = audiences.fit_audience_model(
        features.limit(0).withColumn("label", F.lit(True))
    )
    assert_same_rows(
        audiences.with_score(model, features).select("score"), [(0.5,)] * 61
    )


def test_audience_model_learns_from_rarest_domains_in_large_vocabulary(spark):
    crawler_visits = [
        (f"crawler{n}", 0, f"d{domain}") for n in range(7) for domain in range(21_000)
    ]
    signal_visits = [
        (f"{cohort}{n}", 0, cohort) for cohort in ("fan", "foe") for n in range(6)
    ]
    features = audiences.build_domain_features(
        make_df(spark, crawler_visits + signal_visits, VISITS_SCHEMA)
    )
    training_df = features.filter("uid NOT LIKE '%0'").withColumn(
        "label", F.col("uid").startswith("fan")
    )
    scores = dict(
        audiences.with_score(
            audiences.fit_audience_model(training_df), features
        ).collect()
    )
    assert scores["fan0"] > 0.5 > 2 * scores["foe0"]


def test_propensity_ignores_events_at_or_after_cutoff(spark):
    cutoff = 21 * DAY_MS
    history = [
        (f"{event_type}{n}", event_type, "c", "x", 1, day * DAY_MS)
        for event_type in ("buy", "view")
        for n in range(15)
        for day in range(n % 3, 21, 3)
    ]
    future = [
        (uid, "buy", "c", "x", 1, timestamp)
        for uid in ("view0", "new")
        for timestamp in (cutoff, None)
    ]
    visits = make_df(
        spark, [("view1", 0, None), ("only_browses", 0, None)], VISITS_SCHEMA
    )
    scores, scores_with_future = (
        dict(
            propensity.predict_purchase_propensity(
                make_df(spark, rows, SHOP_VISITS_SCHEMA), visits, cutoff
            ).collect()
        )
        for rows in (history, history + future)
    )
    assert scores_with_future == pytest.approx(scores, rel=1e-9)
    assert len(scores) == 30
    assert all((score > 0.5) == uid.startswith("buy") for uid, score in scores.items())


def test_predicted_ratings_match_preferences_and_handle_cold_start(spark):
    schema = "user_id string, film_id string, rating int"
    ratings = [
        (f"u{u}", f"f{f}", 5 if u % 2 == f % 2 else 1)
        for u in range(20)
        for f in range(13)
    ]
    held_out = ratings[::12]
    training_df = make_df(
        spark, [row for row in ratings if row not in held_out], schema
    )
    test_df = make_df(spark, [*held_out, ("u1", "new", 3), ("new", "new", 3)], schema)
    predictions = factorization.predict_ratings(training_df, test_df).collect()
    assert len(predictions) == len(held_out) + 2
    assert all(1 <= row["predicted"] <= 5 for row in predictions)
    assert max(abs(row["predicted"] - row["rating"]) for row in predictions) < 1


def test_top_recommendation_is_unseen_item_from_preferred_group(spark):
    item_groups = [[f"{prefix}{n}" for n in range(6)] for prefix in "ab"]
    held_out = {f"u{n}": item_groups[n % 2][n // 2 % 6] for n in range(48)}
    seen = {
        uid: set(item_groups[int(uid[1:]) % 2]) - {item}
        for uid, item in held_out.items()
    }
    seen |= {
        "has_all": {*item_groups[0], *item_groups[1]},
        "has_most": {*item_groups[0], *item_groups[1][1:]},
    }
    rows = [(uid, item, "view") for uid, items in seen.items() for item in items]
    events = make_df(spark, rows, "uid string, item string, event_type string")

    recommendations = factorization.recommend_new_items(events, limit=3).collect()
    top_item_by_user = {
        row["uid"]: row["item"] for row in recommendations if row["place"] == 1
    }
    assert top_item_by_user == held_out | {"has_most": "b0"}
    assert len(recommendations) == 48 * 3 + 1
    assert not any(row["item"] in seen[row["uid"]] for row in recommendations)


def test_categories_are_predicted_from_domain_names_and_shared_visitors(spark):
    labelled_domains = [(f"{n}motor", "cars") for n in range(3)] + [
        (f"{n}daily", "news") for n in range(4)
    ]
    labelled_domains += [("9motor", "news"), ("unvisited", "sport")]
    visits = [
        (f"u{domain}", 0, domain)
        for domain in [*dict(labelled_domains[:-1]), "motorist", "?", ""]
    ]
    visits += [("fan", 0, domain) for domain in ("0motor", "1motor", "xyz")]
    visits_df = make_df(spark, visits, VISITS_SCHEMA)
    lookup = make_df(spark, labelled_domains, DOMAIN_CATEGORIES_SCHEMA)
    actual = dict(predict_categories(visits_df, lookup).collect())
    expected = {
        "motorist": "cars",
        "xyz": "cars",
        "9motor": "cars",
        "?": "news",
        "": "news",
    }
    assert {domain: actual[domain] for domain in expected} == expected
    assert set(
        dict(predict_categories(visits_df, lookup.limit(0)).collect()).values()
    ) == {None}


def test_forecast_repeats_stable_seasonality_and_scales_up_new_category(spark):
    cutoff = 42 * 86_400
    noon_timestamps = [day * 86_400 + 43_200 for day in range(42)]
    history = [("steady", noon, 10) for noon in noon_timestamps]
    history += [("closed", noon, 9) for noon in noon_timestamps[:7]]
    history += [("new", noon, 4) for noon in noon_timestamps[-7:]]
    future = [("steady", cutoff, 999), ("unborn", cutoff, 1)]
    hourly_df = make_df(
        spark, history + future, "shop_category string, start_ts long, purchases long"
    )
    forecast_df = forecast.forecast_week(hourly_df, cutoff)
    assert forecast_df.count() == 3 * 168
    assert forecast_df.filter("forecast <> greatest(expected - 0.5, 0)").isEmpty()
    nonzero_estimates = {
        row[:2]: row["expected"] for row in forecast_df.filter("expected > 0").collect()
    }
    assert all(
        0.5 < nonzero_estimates.pop(("closed", cutoff + noon)) < 9 / 6
        for noon in noon_timestamps[:7]
    )
    assert nonzero_estimates == {
        (category, cutoff + noon): level
        for category, level in (
            ("steady", pytest.approx(10)),
            ("new", pytest.approx(4, rel=0.1)),
        )
        for noon in noon_timestamps[:7]
    }


def test_forecast_beats_mean_baseline_on_high_volume_synthetic_data(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(9 * 168)
    seasonality = (1.1 + np.sin(hours / 24 * 2 * np.pi)) * np.where(
        hours // 24 % 7 > 4, 1.3, 1.0
    )
    sales = [
        rng.poisson(level * seasonality * rng.gamma(6, 1 / 6, len(hours)))
        for level in range(1, 13)
    ]
    rows = [
        (str(category), hour * 3600, n)
        for category, counts in enumerate(sales)
        for hour, n in enumerate(counts.tolist())
        if n
    ]
    hourly_df = make_df(
        spark, rows, "shop_category string, start_ts long, purchases long"
    )
    errors = []
    for row in forecast.forecast_week(hourly_df, 8 * 168 * 3600).collect():
        counts = sales[int(row.shop_category)]
        baseline = counts[4 * 168 : 8 * 168].mean()
        errors.append(
            np.abs(counts[row.start_ts // 3600] - np.array([row.forecast, baseline, 0]))
        )
    forecast_error, baseline_error, total_purchases = np.sum(errors, axis=0)
    assert total_purchases > 10_000 and forecast_error <= 0.8 * baseline_error
