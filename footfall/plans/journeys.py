"""User journey reports: sessions, domain transitions and purchase attribution."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import attribution, journeys
from footfall.operators.sessions import sessionize_visits
from footfall.plans import inputs, sql
from footfall.sources.tables import read_table

_MOVES = f"""{sql.WEB_VISITS},
steps AS (
    SELECT uid, lag(feature_domain) OVER path AS from_domain, feature_domain AS to_domain,
        ts_ms - lag(ts_ms) OVER path AS pause_ms
    FROM web_visits WHERE uid NOT NULL AND ts_ms NOT NULL AND feature_domain NOT NULL
    WINDOW path AS (PARTITION BY uid ORDER BY ts_ms, feature_domain)
),
nodes AS (SELECT DISTINCT to_domain AS domain FROM steps),
transitions AS (
    SELECT from_domain, to_domain, count(*) AS moves, count(DISTINCT uid) AS users,
        moves / sum(moves) OVER (PARTITION BY from_domain) AS share
    FROM steps WHERE from_domain <> to_domain AND pause_ms <= 1800000
    GROUP BY from_domain, to_domain
)"""

_CATEGORY_VISITS = f"""{sql.WEB_VISITS}, {sql.SITE_CATEGORIES}, {sql.PURCHASES},
category_visits AS (
    SELECT uid, ts_ms, category AS web_category
    FROM web_visits JOIN site_categories ON mart_domain = domain
)"""


def _load_attribution_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    return (
        read_table(spark, data_dir, "shop_visits"),
        inputs.load_mart_visits(spark, data_dir),
        read_table(spark, data_dir, "domain_cats"),
    )


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's web visits, splitting on inactivity gaps of more than 30 minutes."""
    return sessionize_visits(inputs.load_feature_visits(spark, data_dir))


WEB_SESSIONS_SQL = f"""
WITH {sql.WEB_VISITS},
paused AS (
    SELECT uid, ts_ms, feature_domain AS domain,
        ts_ms - lag(ts_ms) OVER (PARTITION BY uid ORDER BY ts_ms) AS pause_ms
    FROM web_visits WHERE uid NOT NULL AND ts_ms NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY uid ORDER BY ts_ms) AS k
    FROM paused
)
SELECT uid, k::INT AS session_no, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS visits,
    count(DISTINCT domain) AS domains,
    first(domain ORDER BY ts_ms, domain) FILTER (domain NOT NULL) AS entry_domain
FROM numbered GROUP BY uid, k"""


def domain_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and distinct users for each pair of consecutively visited domains."""
    return journeys.aggregate_transitions(inputs.load_feature_visits(spark, data_dir))


DOMAIN_TRANSITIONS_SQL = f"WITH {_MOVES} SELECT * FROM transitions"


def domain_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each domain with 20 PageRank iterations over the transition graph."""
    return journeys.compute_domain_pagerank(inputs.load_feature_visits(spark, data_dir))


DOMAIN_PAGERANK_SQL = f"""
WITH RECURSIVE {_MOVES},
flows AS (
    SELECT from_domain, to_domain, share, false AS is_dead_end FROM transitions
    UNION ALL SELECT domain, domain, 0, domain NOT IN (SELECT from_domain FROM transitions)
    FROM nodes
),
ranks AS (
    SELECT 0 AS step, domain, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT step + 1, to_domain,
        (0.15 + 0.85 * sum(sum(score * is_dead_end::INT)) OVER ()) / count(*) OVER ()
            + 0.85 * sum(score * share)
    FROM ranks JOIN flows ON domain = from_domain WHERE step < 20 GROUP BY step, to_domain
)
SELECT domain, score FROM ranks WHERE step = 20"""


def domain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of domains that exchange a large share of their traffic."""
    return journeys.find_domain_networks(inputs.load_feature_visits(spark, data_dir))


DOMAIN_COMPONENTS_SQL = f"""
WITH RECURSIVE {_MOVES},
links AS (
    SELECT a, b, sum(moves) AS n FROM (
        SELECT from_domain AS a, to_domain AS b, moves FROM transitions
        UNION ALL SELECT to_domain, from_domain, moves FROM transitions
    )
    GROUP BY a, b
    QUALIFY n >= 2
        AND 10 * n >= greatest(sum(n) OVER (PARTITION BY a), sum(n) OVER (PARTITION BY b))
),
reachable AS (
    SELECT domain, domain AS other FROM nodes
    UNION SELECT domain, b FROM reachable JOIN links ON other = a
)
SELECT domain, min(other) AS network, count(*) AS network_size FROM reachable GROUP BY domain"""


def web_shop_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift between browsed site categories and purchased shop categories."""
    return attribution.compute_category_affinity(
        *_load_attribution_inputs(spark, data_dir)
    )


WEB_SHOP_AFFINITY_SQL = f"""
WITH {_CATEGORY_VISITS},
both_ways AS (
    SELECT *, count(DISTINCT uid) OVER (PARTITION BY web_category) AS web_users,
        count(DISTINCT uid) OVER (PARTITION BY shop_category) AS shop_users,
        count(DISTINCT uid) OVER () AS everyone
    FROM (SELECT DISTINCT uid, web_category FROM category_visits)
    JOIN (SELECT DISTINCT uid, shop_category FROM buys WHERE shop_category NOT NULL) USING (uid)
)
SELECT web_category, shop_category, count(*) AS both_users, web_users, shop_users,
    both_users * everyone / (web_users * shop_users) AS lift
FROM both_ways GROUP BY web_category, shop_category, web_users, shop_users, everyone"""


def purchase_web_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and revenue to the last-touch domain within a 7-day lookback window."""
    shop_visits = read_table(spark, data_dir, "shop_visits")
    return attribution.attribute_last_touch(
        shop_visits, inputs.load_feature_visits(spark, data_dir)
    )


PURCHASE_WEB_ATTRIBUTION_SQL = f"""
WITH {sql.WEB_VISITS}, {sql.PURCHASES}
SELECT coalesce(feature_domain, '(none)') AS domain, count(*) AS purchases,
    sum(price)::BIGINT AS revenue
FROM (
    SELECT feature_domain, price FROM buys b LEFT JOIN web_visits v
        ON b.uid = v.uid AND b.ts_ms - v.ts_ms BETWEEN 0 AND 604800000 AND feature_domain NOT NULL
    QUALIFY row_number() OVER (PARTITION BY buy_id ORDER BY v.ts_ms DESC, feature_domain) = 1
)
GROUP BY ALL"""


def pre_purchase_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers' visits in the 24 hours before each purchase, by shop and site category."""
    return attribution.count_pre_purchase_browsing(
        *_load_attribution_inputs(spark, data_dir)
    )


PRE_PURCHASE_BROWSING_SQL = f"""
WITH {_CATEGORY_VISITS}
SELECT shop_category, web_category, count(DISTINCT buy_id) AS purchases, count(*) AS pairs
FROM buys b JOIN category_visits v ON b.uid = v.uid AND b.ts_ms - v.ts_ms BETWEEN 0 AND 86400000
WHERE shop_category NOT NULL GROUP BY ALL"""


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site category's removal effect: the share of first purchases lost without it."""
    return attribution.compute_removal_effects(
        *_load_attribution_inputs(spark, data_dir)
    )
