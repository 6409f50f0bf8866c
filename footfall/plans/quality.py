"""Data quality reports on rejected, unmatched, late and missing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.quarantine import quarantine_events, quarantine_logs
from footfall.operators import features
from footfall.operators.categories import find_lookup_issues, find_uncategorized_domains
from footfall.operators.events import find_offset_gaps
from footfall.operators.identities import count_source_overlap
from footfall.operators.metrics import compute_lateness_profile
from footfall.operators.shop import find_mispriced_purchases
from footfall.plans import inputs, sql
from footfall.scratch import create_scratch_path
from footfall.sources.tables import read_table


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected raw log lines and count lines and users by cleaning outcome."""
    raw_logs = read_table(spark, data_dir, "raw_logs")
    return quarantine_logs(raw_logs, create_scratch_path(spark, "quarantine"))


LOG_REJECTS_SQL = f"""
WITH {sql.LOG_VISITS}
SELECT outcome, count(log_lines.outcome) AS n, count(DISTINCT nullif(uid, '')) AS users
FROM (SELECT unnest(['no_uid', 'no_url', 'bad_escape', 'not_http', 'bad_port', 'kept']) AS outcome)
LEFT JOIN log_lines USING (outcome) GROUP BY ALL"""


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid topic records and return the first failed check for each."""
    invalid_df = quarantine_events(
        spark, inputs.topic(data_dir), create_scratch_path(spark, "quarantine")
    )
    return invalid_df.select("msg_partition", "msg_offset", "reason")


EVENT_QUARANTINE_SQL = f"""
WITH {sql.TOPIC_EVENTS}
SELECT msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
         WHEN payload IS NULL THEN 'not_an_object'
         WHEN coalesce(event_type, '') NOT IN ('buy', 'view') THEN 'other_type'
         WHEN event_ms IS NULL THEN 'no_time'
         WHEN item_id IS NULL THEN 'no_item'
         WHEN event_type = 'buy' AND price IS NULL THEN 'no_price' END AS reason
FROM topic_events WHERE reason NOT NULL"""


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the events and revenue the hourly metrics would drop at five watermark delays."""
    return compute_lateness_profile(inputs.load_topic_events(spark, data_dir))


EVENT_LATENESS_PROFILE_SQL = f"""
WITH {sql.TOPIC_EVENTS},
arrivals AS (
    SELECT *, max(event_ms) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - (start_ts + 3600) * 1000 AS behind_ms
    FROM timed_events
)
SELECT msg_partition, allowance_minutes, count(*) AS events,
    count(*) FILTER (behind_ms >= allowance_minutes * 60000) AS late_events,
    coalesce(sum(price) FILTER (behind_ms >= allowance_minutes * 60000 AND event_type = 'buy'), 0)
        AS late_revenue
FROM (SELECT *, unnest([0, 10, 60, 360, 1440]) AS allowance_minutes FROM arrivals) GROUP BY ALL"""


def uid_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by the combination of sources they appear in, to show gaps in join coverage."""
    return count_source_overlap(
        {
            "in_profiles": read_table(spark, data_dir, "client_profiles"),
            "in_segment": inputs.load_segment_members(spark, data_dir),
            "in_raw_logs": read_table(spark, data_dir, "raw_logs"),
            "in_web_logs": read_table(spark, data_dir, "web_logs").filter(
                F.size("visits.timestamp") > 0
            ),
            "in_shop_visits": read_table(spark, data_dir, "shop_visits"),
            "in_topic": inputs.load_topic_events(spark, data_dir),
        }
    )


UID_SOURCE_OVERLAP_SQL = f"""
WITH {sql.SEGMENT_LISTINGS}, {sql.TOPIC_EVENTS},
known AS (
    SELECT uid, list(DISTINCT source) AS sources FROM (
        SELECT uid, 1 AS source FROM client_profiles
        UNION ALL SELECT uid, 2 FROM listed
        UNION ALL SELECT uid, 3 FROM raw_logs
        UNION ALL SELECT uid, 4 FROM web_logs WHERE len(visits) > 0
        UNION ALL SELECT uid, 5 FROM shop_visits
        UNION ALL SELECT uid, 6 FROM topic_events
    ) WHERE uid NOT NULL GROUP BY uid
)
SELECT 1 IN sources AS in_profiles, 2 IN sources AS in_segment, 3 IN sources AS in_raw_logs,
    4 IN sources AS in_web_logs, 5 IN sources AS in_shop_visits, 6 IN sources AS in_topic,
    count(*) AS users
FROM known GROUP BY ALL"""


def uncategorized_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank uncategorized domains by the number of visits excluded from the mart."""
    domain_cats = read_table(spark, data_dir, "domain_cats")
    return find_uncategorized_domains(
        inputs.load_mart_visits(spark, data_dir), domain_cats
    )


UNCATEGORIZED_DOMAINS_SQL = f"""
WITH {sql.WEB_VISITS}, {sql.SITE_CATEGORIES},
missing AS (
    SELECT mart_domain AS domain, count(*) AS visits, count(DISTINCT uid) AS users
    FROM web_visits ANTI JOIN site_categories ON mart_domain = site_categories.domain
    WHERE url NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER busiest AS place,
    sum(visits) OVER busiest / sum(visits) OVER () AS running_share
FROM missing WINDOW busiest AS (ORDER BY visits DESC, domain)"""


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the 1000 most visited domains."""
    return features.vocabulary_drift(inputs.load_feature_visits(spark, data_dir))


VOCABULARY_DRIFT_SQL = f"""
WITH {sql.WEB_VISITS},
counts AS (
    SELECT {sql.week("ts_ms")} AS week_start, feature_domain AS domain, count(*) AS n,
        row_number() OVER (PARTITION BY week_start ORDER BY n DESC, domain) <= 1000 AS is_in
    FROM web_visits WHERE ts_ms NOT NULL AND domain NOT NULL GROUP BY week_start, domain
),
previous AS (SELECT week_start + 7 AS week_start, domain, true AS was_in FROM counts WHERE is_in)
SELECT week_start, count(*) FILTER (is_in) AS domains,
    count(*) FILTER (is_in AND was_in IS NULL) AS entered,
    count(*) FILTER (was_in AND is_in IS NOT true) AS dropped,
    coalesce(sum(n) FILTER (was_in), 0) / sum(n) AS old_coverage
FROM counts FULL JOIN previous USING (week_start, domain) GROUP BY ALL HAVING count(n) > 0"""


def category_lookup_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category lookup entries that cause the mart to double-count or miss visits."""
    domain_cats = read_table(spark, data_dir, "domain_cats")
    return find_lookup_issues(domain_cats, inputs.load_mart_visits(spark, data_dir))


CATEGORY_LOOKUP_FAULTS_SQL = f"""
WITH {sql.WEB_VISITS},
faults AS (
    SELECT domain, 'repeated' AS fault, domain AS affected FROM domain_cats
    GROUP BY domain, category HAVING count(category) > 1
    UNION SELECT domain, 'conflicting', domain FROM domain_cats
    GROUP BY domain HAVING min(category) < max(category)
    UNION SELECT domain, 'no_category', domain FROM domain_cats
    GROUP BY domain HAVING count(category) = 0
    UNION SELECT domain, 'misspelled', regexp_replace(lower(trim(domain)), '^www[.]', '') AS plain
    FROM domain_cats WHERE plain <> domain
        AND plain NOT IN (SELECT domain FROM domain_cats WHERE domain || category NOT NULL)
)
SELECT domain, fault, count(mart_domain) AS visits
FROM faults LEFT JOIN web_visits ON affected = mart_domain WHERE domain NOT NULL GROUP BY ALL"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the archived topic to distinguish data loss from low traffic."""
    return find_offset_gaps(read_table(spark, data_dir, "shop_topic"))


TOPIC_OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
    msg_offset - first_missing AS missing,
    make_timestamp(epoch_us(lag(broker_ts) OVER in_order)) AS broker_ts_before,
    make_timestamp(epoch_us(broker_ts)) AS broker_ts_after
FROM shop_topic WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0"""


def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items bought at <= 0.1x or >= 10x their most common price, with the revenue impact."""
    return find_mispriced_purchases(read_table(spark, data_dir, "shop_visits"))


ITEM_PRICE_OUTLIERS_SQL = f"""
WITH events AS (SELECT *, {sql.slug("item_id")} AS item FROM shop_visits),
usual AS (
    SELECT item, item_price AS usual_price FROM events WHERE item_price > 0
    GROUP BY item, item_price
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, item_price) = 1
)
SELECT item, usual_price, count(*) AS purchases,
    sum(item_price - usual_price)::BIGINT AS revenue_error
FROM events LEFT JOIN usual USING (item)
WHERE event_type = 'buy' AND item NOT NULL
    AND (item_price <= 0 OR item_price >= 10 * usual_price OR 10 * item_price <= usual_price)
GROUP BY ALL"""
