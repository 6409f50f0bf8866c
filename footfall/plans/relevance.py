"""Reports on domain relevance, affinity and reach for audience segments."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.relevance import read_report, score_segment_domains
from footfall.operators import relevance
from footfall.operators.filters import filter_not_null
from footfall.operators.graphs import propagate_membership
from footfall.operators.identities import find_always_active_users
from footfall.operators.mart import with_age_bands
from footfall.operators.reach import build_reach_plan
from footfall.operators.shop import get_category_buyers
from footfall.plans import inputs, sql
from footfall.scratch import create_workspace
from footfall.sources.tables import read_table

_DOMAIN_SCORES = f"""{sql.LOG_VISITS}, {sql.SEGMENT_LISTINGS},
domain_scores AS (
    SELECT domain, count(listed.uid) AS segment_visits, count(*) AS visits,
        segment_visits ** 2 / (visits * nullif(sum(segment_visits) OVER (), 0)) AS rel
    FROM log_visits LEFT JOIN listed ON log_visits.uid = listed.uid GROUP BY domain
)"""


def _segment_rankings_sql(segment: str, memberships_sql: str) -> str:
    return f"""
SELECT {segment},
    (row_number() OVER (PARTITION BY {segment} ORDER BY rel DESC, domain))::INT AS place,
    domain, segment_visits, rel
FROM (
    SELECT {segment}, domain, count(*) AS segment_visits,
        segment_visits ** 2 / (visits * sum(segment_visits) OVER (PARTITION BY {segment})) AS rel
    FROM (SELECT *, count(*) OVER (PARTITION BY domain) AS visits FROM log_visits)
    JOIN ({memberships_sql}) USING (uid)
    GROUP BY {segment}, domain, visits
)
QUALIFY place <= 100"""


def segment_domain_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visited domain's relevance to the segment."""
    visits = inputs.load_log_visits(spark, data_dir)
    return relevance.compute_domain_relevance(
        visits, inputs.load_segment_members(spark, data_dir)
    )


SEGMENT_DOMAIN_RELEVANCE_SQL = f"WITH {_DOMAIN_SCORES} SELECT * FROM domain_scores"


def segment_relevance_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relevance job and read back its report of the segment's top 100 domains."""
    logs_path = inputs.export_as_tsv(spark, data_dir, "raw_logs")
    segment_path = inputs.export_as_json(spark, data_dir, "segment_docs")
    report_path = create_workspace(spark, "report")
    score_segment_domains(spark, logs_path, segment_path, report_path)
    return read_report(spark, report_path)


SEGMENT_RELEVANCE_EXPORT_SQL = f"""
WITH {_DOMAIN_SCORES}
SELECT (row_number() OVER (ORDER BY s.rel DESC, domain))::INT AS line_no, domain AS url,
    printf('%.15f', s.rel) AS rel
FROM domain_scores s QUALIFY line_no <= 100"""


def demographic_domain_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 domains by relevance for each gender and age band."""
    clients = filter_not_null(
        read_table(spark, data_dir, "client_profiles"), "gender", "age"
    )
    memberships = with_age_bands(clients).select("uid", "gender", "age_cat")
    return relevance.rank_domains_per_segment(
        inputs.load_log_visits(spark, data_dir), memberships
    )


DEMOGRAPHIC_DOMAIN_RELEVANCE_SQL = (
    f"WITH {sql.LOG_VISITS}, {sql.CLIENTS}"
    + _segment_rankings_sql(
        "gender, age_cat",
        "SELECT * FROM clients WHERE gender NOT NULL AND age_cat NOT NULL",
    )
)


def buyer_domain_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 domains by relevance for each shop category's buyers."""
    buyers = get_category_buyers(read_table(spark, data_dir, "shop_visits"))
    return relevance.rank_domains_per_segment(
        inputs.load_log_visits(spark, data_dir), buyers
    )


BUYER_DOMAIN_RELEVANCE_SQL = (
    f"WITH {sql.LOG_VISITS}, {sql.PURCHASES}"
    + _segment_rankings_sql(
        "shop_category",
        "SELECT DISTINCT uid, shop_category FROM buys WHERE shop_category NOT NULL",
    )
)


def segment_category_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site category's relevance and lift for the segment."""
    return relevance.compute_category_relevance(
        inputs.load_log_visits(spark, data_dir),
        inputs.load_segment_members(spark, data_dir),
        read_table(spark, data_dir, "domain_cats"),
    )


SEGMENT_CATEGORY_RELEVANCE_SQL = f"""
WITH {sql.LOG_VISITS}, {sql.SEGMENT_LISTINGS}, {sql.SITE_CATEGORIES},
counts AS (
    SELECT category, count(*) AS visits,
        count(*) FILTER (uid IN (SELECT uid FROM listed)) AS segment_visits
    FROM log_visits JOIN site_categories USING (domain) GROUP BY category
)
SELECT *,
    segment_visits ** 2 / (visits * nullif(sum(segment_visits) OVER (), 0)) AS rel,
    segment_visits / nullif(sum(segment_visits) OVER (), 0) / (visits / sum(visits) OVER ()) AS lift
FROM counts"""


def segment_lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users outside the segment by the mean domain relevance of their visits."""
    visits = inputs.load_log_visits(spark, data_dir)
    return relevance.compute_lookalike_scores(
        visits, inputs.load_segment_members(spark, data_dir)
    )


SEGMENT_LOOKALIKE_USERS_SQL = f"""
WITH {_DOMAIN_SCORES}
SELECT uid, count(*) AS visits, avg(rel) AS score
FROM log_visits JOIN domain_scores USING (domain)
WHERE uid NOT IN (SELECT uid FROM listed) GROUP BY uid"""


def segment_affinity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users' segment affinity with ten label propagation steps on the user-domain graph."""
    return propagate_membership(
        inputs.load_log_visits(spark, data_dir),
        inputs.load_segment_members(spark, data_dir),
    )


SEGMENT_AFFINITY_SPREAD_SQL = f"""
WITH RECURSIVE {sql.LOG_VISITS}, {sql.SEGMENT_LISTINGS},
links AS (SELECT DISTINCT uid, domain, uid IN (FROM listed) AS is_member FROM log_visits),
spread AS (
    (SELECT DISTINCT 0 AS step, uid, is_member, is_member::INT::DOUBLE AS score FROM links)
    UNION ALL
    SELECT step + 1, uid, is_member, CASE WHEN is_member THEN 1 ELSE avg(domain_score) END
    FROM (
        SELECT step, uid, is_member, avg(score) OVER (PARTITION BY domain) AS domain_score
        FROM spread JOIN links USING (uid, is_member) WHERE step < 10
    )
    GROUP BY step, uid, is_member
)
SELECT uid, is_member, score FROM spread WHERE step = 10"""


def segment_relevance_without_automation(
    spark: SparkSession, data_dir: str, automated: DataFrame | None = None
) -> DataFrame:
    """Compare domain relevance ranks before and after excluding the `automated` uids.

    By default, excludes high-volume users who are active at nearly all hours of the day.
    """
    visits = inputs.load_log_visits(spark, data_dir)
    excluded_users = (
        find_always_active_users(visits) if automated is None else automated
    )
    return relevance.compare_relevance_excluding_users(
        visits, inputs.load_segment_members(spark, data_dir), excluded_users
    )


SEGMENT_RELEVANCE_WITHOUT_AUTOMATION_SQL = f"""
WITH {_DOMAIN_SCORES},
automated AS (
    SELECT uid FROM log_visits GROUP BY uid
    QUALIFY count(*) > 3 * avg(count(*)) OVER ()
        AND count(DISTINCT hour(epoch_ms(floor({sql.to_finite_double("ts")})::BIGINT))) >= 20
),
human AS (
    SELECT domain, count(listed.uid) AS s, s ** 2 / (count(*) * nullif(sum(s) OVER (), 0)) AS rel
    FROM log_visits v ANTI JOIN automated USING (uid) LEFT JOIN listed ON v.uid = listed.uid
    GROUP BY domain
)
SELECT domain, automated_visits, everyone.rel AS rel_before, human.rel,
    if(rel_before NOT NULL, row_number() OVER (ORDER BY rel_before DESC, domain), NULL)
        AS place_before,
    if(human.rel NOT NULL, row_number() OVER (ORDER BY human.rel DESC, domain), NULL) AS place,
    place_before - place AS moved
FROM (
    SELECT domain, count(*) FILTER (uid IN (FROM automated)) AS automated_visits
    FROM log_visits GROUP BY domain
)
JOIN domain_scores everyone USING (domain) LEFT JOIN human USING (domain)"""


def segment_reach_plan(
    spark: SparkSession, data_dir: str, picks: int | str = 20
) -> DataFrame:
    """Select domains to advertise on for high deduplicated reach among segment members."""
    visits = inputs.load_log_visits(spark, data_dir)
    return build_reach_plan(
        visits, inputs.load_segment_members(spark, data_dir), int(picks)
    )
