"""Approximate reports that avoid exact aggregation and all-pairs comparison."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.active_users import read_rolling_users, save_daily_sketches
from footfall.operators import sketches
from footfall.operators.lookalikes import find_similar_users
from footfall.plans import inputs, sql
from footfall.scratch import create_workspace
from footfall.sources.tables import read_table


def approx_domain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and segment members per domain."""
    visits = inputs.load_log_visits(spark, data_dir)
    return sketches.estimate_domain_reach(
        visits, inputs.load_segment_members(spark, data_dir)
    )


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active users from stored daily sketches."""
    shop_activity = read_table(spark, data_dir, "shop_visits").select("uid", "ts_ms")
    web_activity = inputs.load_web_visits(spark, data_dir).select("uid", "ts_ms")
    path = create_workspace(spark, "daily-users")
    save_daily_sketches(shop_activity.unionByName(web_activity), path)
    return read_rolling_users(spark, path)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per category."""
    return sketches.estimate_order_value_quantiles(
        read_table(spark, data_dir, "shop_visits")
    )


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the domains with at least 0.1% of all traffic without counting the long tail."""
    return sketches.find_heavy_hitter_domains(inputs.load_log_visits(spark, data_dir))


APPROX_HEAVY_DOMAINS_SQL = f"""
WITH {sql.LOG_VISITS}
SELECT domain, count(*) AS visits, (sum(visits) OVER ())::BIGINT AS all_visits
FROM log_visits GROUP BY domain QUALIFY 1000 * visits >= all_visits"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose visited domains have a Jaccard similarity of at least 0.5."""
    return find_similar_users(inputs.load_feature_visits(spark, data_dir))


APPROX_SIMILAR_USERS_SQL = f"""
WITH {sql.WEB_VISITS},
links AS (
    SELECT uid, feature_domain AS domain, count(*) OVER (PARTITION BY uid) AS size FROM web_visits
    WHERE uid NOT NULL AND domain NOT NULL GROUP BY uid, domain QUALIFY size >= 5
)
SELECT a.uid AS uid_a, b.uid AS uid_b, count(*) AS shared_domains,
    shared_domains / (any_value(a.size + b.size) - shared_domains) AS jaccard
FROM links a JOIN links b ON a.domain = b.domain AND a.uid < b.uid
GROUP BY uid_a, uid_b HAVING jaccard >= 0.5"""
