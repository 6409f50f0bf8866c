"""Query and validate the manually maintained domain-to-category lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.filters import filter_not_null
from footfall.operators.joins import shuffle_join
from footfall.operators.logs import count_visits
from footfall.operators.ordering import compute_running_totals


def count_category_listings(domain_cats: DataFrame) -> DataFrame:
    """Count the lookup rows for each non-null (domain, category) pair as `listings`."""
    valid_entries = filter_not_null(domain_cats, "domain", "category")
    return valid_entries.groupBy("domain", "category").agg(
        F.count("*").alias("listings")
    )


def get_site_categories(domain_cats: DataFrame) -> DataFrame:
    """Return the distinct (domain, category) pairs."""
    return count_category_listings(domain_cats).drop("listings")


def get_primary_categories(domain_cats: DataFrame) -> DataFrame:
    """Return the lexicographically smallest category for each domain."""
    valid_entries = filter_not_null(domain_cats, "domain", "category")
    return valid_entries.groupBy("domain").agg(F.min("category").alias("category"))


def find_uncategorized_domains(visits: DataFrame, domain_cats: DataFrame) -> DataFrame:
    """Rank uncategorized domains by descending visit count, as a backlog for lookup maintainers.

    `running_share` is the cumulative share of unmatched traffic covered by domains up to that rank.
    """
    domain_stats = (
        count_visits(filter_not_null(visits, "domain"))
        .groupBy("domain")
        .agg(F.sum("visits").alias("visits"), F.count("uid").alias("users"))
    )
    uncategorized = shuffle_join(
        domain_stats, get_site_categories(domain_cats), "domain", "left_anti"
    )
    ranked, totals = compute_running_totals(
        uncategorized,
        [F.desc("visits"), "domain"],
        place=F.lit(1),
        so_far=F.col("visits"),
    )
    running_share = F.try_divide("so_far", F.lit(totals["so_far"]))
    return ranked.select(
        "domain", "visits", "users", "place", running_share.alias("running_share")
    )


def find_lookup_issues(domain_cats: DataFrame, visits: DataFrame) -> DataFrame:
    """Find lookup data quality issues that distort the mart: domain, fault and affected visits.

    'repeated' entries double-count visits, 'conflicting' entries count them in multiple categories,
    and 'no_category' entries drop them. 'misspelled' flags a domain with uppercase letters,
    surrounding spaces or a 'www.' prefix whose normalized form has no category; the reported visits
    are those of the normalized domain.
    """
    normalized_domain = F.regexp_replace(F.lower(F.trim("domain")), r"^www\.", "")
    entries = (
        filter_not_null(domain_cats, "domain")
        .groupBy("domain", normalized_domain.alias("plain"))
        .agg(
            F.count("category").alias("listings"),
            F.count_distinct("category").alias("kinds"),
        )
        .join(
            get_primary_categories(domain_cats).toDF("plain", "plain_category"),
            "plain",
            "left",
        )
    )
    checks = {
        "repeated": F.col("listings") > F.col("kinds"),
        "conflicting": F.col("kinds") > 1,
        "no_category": F.col("kinds") == 0,
        "misspelled": (F.col("plain") != F.col("domain"))
        & F.col("plain_category").isNull(),
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(check, name) for name, check in checks.items()])
    )
    affected_domain = F.when(F.col("fault") == "misspelled", F.col("plain")).otherwise(
        F.col("domain")
    )
    issues = entries.withColumn("fault", F.explode(failed_checks)).withColumn(
        "affected", affected_domain
    )
    visit_counts = visits.groupBy(F.col("domain").alias("affected")).count()
    return shuffle_join(issues, visit_counts, "affected", "left").select(
        "domain", "fault", F.zeroifnull("count").alias("visits")
    )
