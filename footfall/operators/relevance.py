"""Domain relevance scoring for audience segments.

Relevance is the segment's share of the domain's visits times the domain's share of the segment's
visits. A niche site that only members visit and a portal that everyone visits both score low.
The functions take visits (uid, domain), such as the output of `logs.clean_logs`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.categories import get_site_categories
from footfall.operators.filters import filter_not_null
from footfall.operators.joins import lookup_join, shuffle_join
from footfall.operators.logs import to_unit_counts, count_visits
from footfall.operators.ordering import with_row_number, top_n_per_group
from footfall.scratch import materialize

REPORT_LIMIT = 100
REPORT_DECIMALS = 15
REPORT_SCHEMA = "url string, rel string"


def relevance_score(
    segment_visits: Column, visits: Column, segment_total: Column
) -> Column:
    """Compute relevance in doubles to avoid overflow. Null if the segment has no visits."""
    member_visits = segment_visits.cast("double")
    return F.try_divide(
        member_visits * member_visits, visits.cast("double") * segment_total
    )


def extract_segment_members(segment_docs: DataFrame) -> DataFrame:
    """Return one row per member: uid and `listings`, its occurrence count in the documents."""
    member_uids = segment_docs.select(F.explode("autousers").alias("uid"))
    return (
        filter_not_null(member_uids, "uid")
        .groupBy("uid")
        .agg(F.count("*").alias("listings"))
    )


def with_membership(
    df: DataFrame, members: DataFrame, fold: str | None = None
) -> DataFrame:
    """Add an `is_member` flag by joining on uid. `fold` is passed through to `lookup_join`."""
    member_flags = members.select("uid", F.lit(True).alias("is_member"))
    return lookup_join(df, member_flags, "uid", "left", fold).fillna(
        {"is_member": False}
    )


def aggregate_weighted_traffic(
    visit_counts: DataFrame, members: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate visit counts into `segment_visits` and `visits` per domain.

    A member's visits are weighted by `listings`. If the segment is small enough to broadcast,
    only the partial aggregates per domain are shuffled.
    """
    joined = lookup_join(visit_counts, members, "uid", "left", fold="visits")
    return joined.groupBy(*extra_keys, "domain").agg(
        F.sum(F.col("visits") * F.coalesce("listings", F.lit(0))).alias(
            "segment_visits"
        ),
        F.sum(F.col("visits") * F.coalesce("listings", F.lit(1))).alias("visits"),
    )


def compute_domain_relevance(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Score every visited domain in one scan of the logs: domain, segment_visits, visits, rel."""
    return with_relevance(aggregate_weighted_traffic(to_unit_counts(visits), members))


def with_relevance(traffic: DataFrame) -> DataFrame:
    """Add the relevance score `rel` to the output of `aggregate_weighted_traffic`."""
    traffic = materialize(traffic, "domain-traffic")
    segment_total = traffic.agg(F.sum("segment_visits")).first()[0]
    score = relevance_score(
        F.col("segment_visits"), F.col("visits"), F.lit(segment_total or 0)
    )
    return traffic.withColumn("rel", score)


def compare_relevance_excluding_users(
    visits: DataFrame, members: DataFrame, excluded_users: DataFrame
) -> DataFrame:
    """Compare each domain's relevance and rank before and after removing `excluded_users`.

    The columns are domain, automated_visits, rel_before, rel, place_before, place and moved. A
    domain with a null score has a null rank.
    """
    exclusion_flags = excluded_users.select(
        "uid", F.lit(True).alias("is_out")
    ).distinct()
    user_weights = materialize(
        shuffle_join(members, exclusion_flags, "uid", "full"), "user-weights"
    )
    visit_count = F.col("visits")
    is_excluded = F.col("is_out").eqNullSafe(True)
    segment_visits = visit_count * F.zeroifnull("listings")
    weighted_visits = visit_count * F.coalesce("listings", F.lit(1))
    traffic = (
        lookup_join(to_unit_counts(visits), user_weights, "uid", "left", fold="visits")
        .groupBy("domain")
        .agg(
            F.sum(F.when(is_excluded, visit_count).otherwise(0)).alias(
                "automated_visits"
            ),
            F.sum(segment_visits).alias("segment_before"),
            F.sum(weighted_visits).alias("visits_before"),
            F.sum(F.when(~is_excluded, segment_visits)).alias("segment"),
            F.sum(F.when(~is_excluded, weighted_visits)).alias("visits"),
        )
    )
    traffic = materialize(traffic, "domain-traffic")
    totals = traffic.agg(F.sum("segment_before"), F.sum("segment")).first()
    for suffix, total in zip(("_before", ""), totals):
        score_col = f"rel{suffix}"
        rank_col = f"place{suffix}"
        score = relevance_score(
            F.col(f"segment{suffix}"), F.col(f"visits{suffix}"), F.lit(total or 0)
        )
        traffic = with_row_number(
            traffic.withColumn(score_col, score),
            [F.desc(score_col), "domain"],
            rank_col,
        )
        traffic = traffic.withColumn(
            rank_col, F.when(F.isnotnull(score_col), F.col(rank_col))
        )
    rank_change = (F.col("place_before") - F.col("place")).alias("moved")
    return traffic.select(
        "domain",
        "automated_visits",
        "rel_before",
        "rel",
        "place_before",
        "place",
        rank_change,
    )


def build_relevance_report(scores: DataFrame, limit: int = REPORT_LIMIT) -> DataFrame:
    """Return the top domains in rank order, with the domain in `url` and `rel` as a string."""
    top_domains = scores.orderBy(F.desc("rel"), "domain").limit(limit)
    return top_domains.select(
        F.col("domain").alias("url"),
        F.format_number("rel", REPORT_DECIMALS).alias("rel"),
    )


def rank_domains(traffic: DataFrame, group_by: Sequence[str], limit: int) -> DataFrame:
    """Rank each group's top domains from materialized `segment_visits` and `visits` per domain."""
    visited = traffic.filter(F.col("segment_visits") > 0)
    totals = visited.groupBy(*group_by).agg(
        F.sum("segment_visits").alias("segment_total")
    )
    score = relevance_score(
        F.col("segment_visits"), F.col("visits"), F.col("segment_total")
    )
    scored = lookup_join(visited, totals, group_by).withColumn("rel", score)
    ranked = top_n_per_group(scored, group_by, [F.desc("rel"), "domain"], limit)
    return ranked.select(*group_by, "place", "domain", "segment_visits", "rel")


def rank_domains_per_segment(
    visits: DataFrame, memberships: DataFrame, limit: int = REPORT_LIMIT
) -> DataFrame:
    """Rank domains for multiple segments in one pass over the logs.

    `memberships` has one row per uid and segment; its other columns form the segment key. Segments
    may overlap, and a domain's total visits include users who belong to no segment.
    """
    segment_cols = [name for name in memberships.columns if name != "uid"]
    user_segments = memberships.groupBy("uid").agg(
        F.collect_list(F.struct(*segment_cols)).alias("all")
    )
    joined = lookup_join(
        to_unit_counts(visits),
        materialize(user_segments, "memberships"),
        "uid",
        "left",
        fold="visits",
    )
    # Also count each visit under a null segment, which holds the total across all users.
    exploded_segments = F.explode_outer(F.array_append("all", F.lit(None)))
    counts = (
        joined.withColumn("segment", exploded_segments)
        .groupBy("segment", "domain")
        .sum("visits")
    )
    counts = materialize(counts.toDF("segment", "domain", "visits"), "segment-traffic")

    segment_counts = filter_not_null(counts, "segment").withColumnRenamed(
        "visits", "segment_visits"
    )
    domain_totals = counts.filter(F.col("segment").isNull()).drop("segment")
    traffic = shuffle_join(segment_counts, domain_totals, "domain").select(
        "segment.*", "*"
    )
    return rank_domains(
        materialize(traffic.drop("segment"), "segment-domains"), segment_cols, limit
    )


def compute_category_relevance(
    visits: DataFrame, members: DataFrame, domain_cats: DataFrame
) -> DataFrame:
    """Compute relevance and lift per site category, without weighting members by `listings`."""
    traffic = aggregate_weighted_traffic(
        to_unit_counts(visits), members.withColumn("listings", F.lit(1))
    )
    per_category = (
        shuffle_join(traffic, get_site_categories(domain_cats), "domain")
        .groupBy("category")
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("segment_visits").alias("segment_visits"),
        )
    )
    category_traffic = materialize(per_category, "category-traffic")
    totals = category_traffic.agg(F.sum("segment_visits"), F.sum("visits")).first()
    segment_total, overall_total = (F.lit(total or 0) for total in totals)
    segment_share = F.try_divide("segment_visits", segment_total)
    overall_share = F.try_divide("visits", overall_total)
    return category_traffic.select(
        "*",
        relevance_score(F.col("segment_visits"), F.col("visits"), segment_total).alias(
            "rel"
        ),
        F.try_divide(segment_share, overall_share).alias("lift"),
    )


def compute_lookalike_scores(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Score each non-member by the mean relevance of their visits: uid, visits, score."""
    visit_counts = materialize(count_visits(visits), "visit-counts")
    domain_scores = with_relevance(
        aggregate_weighted_traffic(visit_counts, members)
    ).select("domain", "rel")
    user_scores = (
        lookup_join(visit_counts, domain_scores, "domain")
        .groupBy("uid")
        .agg(
            F.sum("visits").alias("visits"),
            (F.sum(F.col("visits") * F.col("rel")) / F.sum("visits")).alias("score"),
        )
    )
    return shuffle_join(user_scores, members, "uid", "left_anti")
