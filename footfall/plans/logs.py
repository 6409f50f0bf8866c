"""Query plans for extracting individual visits from raw logs and web logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import urls
from footfall.operators.logs import flatten_visits
from footfall.plans import inputs, sql
from footfall.sources.tables import read_table


def log_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user, timestamp and domain of each valid web request in the raw logs."""
    return inputs.load_log_visits(spark, data_dir)


LOG_CLEANING_SQL = f"WITH {sql.LOG_VISITS} SELECT * FROM log_visits"


def web_visit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten web logs into visits and extract domains using both the mart and feature rules."""
    url = F.col("url")
    return flatten_visits(read_table(spark, data_dir, "web_logs")).withColumns(
        {
            "mart_domain": urls.mart_domain(url),
            "feature_domain": urls.feature_domain(url),
        }
    )


WEB_VISIT_DOMAINS_SQL = f"""
WITH {sql.WEB_VISITS}
SELECT uid, ts_ms, url, mart_domain, feature_domain FROM web_visits"""
