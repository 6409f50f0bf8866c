"""Clean raw page requests and flatten nested web logs into individual visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import urls
from footfall.functions.arrays import literal_array
from footfall.functions.text import is_non_empty
from footfall.operators.filters import filter_not_null, with_column_no_pushdown

KEPT = "kept"
OUTCOMES = ("no_uid", "no_url", "bad_escape", "not_http", "bad_port", KEPT)


def clean_logs(raw_logs: DataFrame) -> DataFrame:
    """Parse log lines into (uid, ts, domain), dropping invalid web requests."""
    requests = raw_logs.filter(is_non_empty(F.col("uid")) & is_non_empty(F.col("url")))
    parsed = with_column_no_pushdown(requests, "domain", urls.log_domain(F.col("url")))
    return filter_not_null(parsed, "domain").select("uid", "ts", "domain")


def with_cleaning_outcome(raw_logs: DataFrame) -> DataFrame:
    """Add `outcome`: the first reason `clean_logs` would drop the line, or 'kept'."""
    url = F.col("url")
    outcome = (
        F.when(~is_non_empty(F.col("uid")), "no_uid")
        .when(~is_non_empty(url), "no_url")
        .when(urls.log_domain(url).isNotNull(), KEPT)
        .when(urls.has_bad_escape(url), "bad_escape")
        .when(~urls.is_http_url(urls.percent_decode(url)), "not_http")
        .otherwise("bad_port")
    )
    return with_column_no_pushdown(raw_logs, "outcome", outcome)


def summarize_outcomes(labeled_logs: DataFrame) -> DataFrame:
    """Count lines and distinct users per outcome, with zeros for outcomes that never occur."""
    user_counts = labeled_logs.groupBy("outcome", "uid").agg(F.count("*").alias("n"))
    all_outcomes = labeled_logs.sparkSession.range(1, numPartitions=1).select(
        F.explode(literal_array(OUTCOMES, "string")).alias("outcome"),
        F.lit(0).alias("n"),
    )
    return (
        user_counts.unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            F.sum("n").alias("n"), F.count_if(is_non_empty(F.col("uid"))).alias("users")
        )
    )


def flatten_visits(web_logs: DataFrame) -> DataFrame:
    """Explode `visits` into one row (uid, ts_ms, url) per element, including null elements."""
    visits = web_logs.select("uid", F.explode("visits").alias("visit"))
    return visits.select("uid", F.col("visit.timestamp").alias("ts_ms"), "visit.url")


def extract_mart_visits(web_logs: DataFrame) -> DataFrame:
    """Return visits (uid, ts_ms, domain), where domain is the category lookup's join key."""
    domain = urls.mart_domain(F.col("url"))
    return with_column_no_pushdown(flatten_visits(web_logs), "domain", domain).drop(
        "url"
    )


def extract_feature_visits(
    web_logs: DataFrame, leading_www_only: bool = False
) -> DataFrame:
    """Return visits (uid, ts_ms, domain), with the domain normalized for feature building."""
    domain = urls.feature_domain(F.col("url"), leading_www_only)
    return with_column_no_pushdown(flatten_visits(web_logs), "domain", domain).drop(
        "url"
    )


def to_unit_counts(visits: DataFrame, *extra_cols: str) -> DataFrame:
    """Select uid, domain and `extra_cols`, with a `visits` count of 1 for later aggregation."""
    return visits.select("uid", "domain", *extra_cols, F.lit(1).alias("visits"))


def count_visits(visits: DataFrame) -> DataFrame:
    """Count visits per uid and domain into the `visits` column."""
    return visits.groupBy("uid", "domain").agg(F.count("*").alias("visits"))
