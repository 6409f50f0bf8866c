"""Build the client data mart: demographics and activity counts per shop and web category."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.arrays import literal_array
from footfall.functions.demographics import age_band, fill_unknown
from footfall.functions.text import add_prefix, slug
from footfall.operators import pivots
from footfall.operators.categories import count_category_listings
from footfall.operators.filters import filter_not_null
from footfall.operators.joins import lookup_join, shuffle_join
from footfall.operators.logs import to_unit_counts
from footfall.scratch import materialize

SHOP_PREFIX = "shop_"
WEB_PREFIX = "web_"
ALL = "(all)"


def with_age_bands(clients: DataFrame) -> DataFrame:
    """Replace `age` with `age_cat`; all other columns pass through."""
    return clients.withColumn("age_cat", age_band(F.col("age"))).drop("age")


def count_shop_cells(shop_visits: DataFrame) -> DataFrame:
    """Count shop events of any type per uid and category. Anonymous events have a null uid."""
    column_name = add_prefix(SHOP_PREFIX, slug(F.col("category"))).alias("column_name")
    return (
        filter_not_null(shop_visits, "category")
        .groupBy("uid", column_name)
        .agg(F.count("*").alias("n"))
    )


def count_web_cells(visits: DataFrame, domain_categories: DataFrame) -> DataFrame:
    """Count visits per uid and site category. A visit counts once per matching lookup row."""
    column_name = add_prefix(WEB_PREFIX, F.col("category")).alias("column_name")
    lookup = count_category_listings(domain_categories)
    matches = lookup_join(to_unit_counts(visits), lookup, "domain", fold="visits")
    return matches.groupBy("uid", column_name).agg(
        F.sum(F.col("visits") * F.col("listings")).alias("n")
    )


def build_activity_cells(
    shop_visits: DataFrame, visits: DataFrame, domain_categories: DataFrame
) -> DataFrame:
    """Union all users' shop and web cells, materialized so each source is scanned only once."""
    return materialize(
        count_shop_cells(shop_visits).unionByName(
            count_web_cells(visits, domain_categories)
        ),
        "cells",
    )


def get_count_columns(names: Iterable[str]) -> list[str]:
    """Filter a mart's column names to the shop_ and web_ count columns."""
    return [name for name in names if name.startswith((SHOP_PREFIX, WEB_PREFIX))]


def build_mart(
    clients: DataFrame, cells: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per client: profile, age band, then the sorted shop_ and web_ count columns.

    A column is included if any user, client or not, has a count in it, or if it is listed in
    `keep`. Missing counts are 0 for clients with any activity and null for clients with none.
    """
    pivot_columns = sorted({*pivots.collect_pivot_columns(cells), *keep})
    counts = pivots.to_wide(filter_not_null(cells, "uid"), pivot_columns)
    return shuffle_join(with_age_bands(clients), counts, "uid", "left")


def find_increased_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return cells (uid, column_name, n_before, n) whose count increased between two loads."""
    previous = filter_not_null(before, "n").select(
        "uid", "column_name", F.col("n").alias("n_before")
    )
    joined = shuffle_join(
        after.filter(F.col("n") > 0), previous, ["uid", "column_name"], "left"
    )
    increased = joined.filter(F.col("n") > F.zeroifnull("n_before"))
    return increased.select("uid", "column_name", "n_before", "n")


def build_demographic_rollup(clients: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute each count column's reach and total by gender and age band, with '(all)' subtotals."""
    dimensions = ["gender", "age_cat"]
    profiles = with_age_bands(clients).select(
        "uid", *[fill_unknown(F.col(name)).alias(name) for name in dimensions]
    )
    activity = (
        shuffle_join(cells, profiles, "uid")
        .groupBy(*dimensions, "column_name")
        .agg(F.count("*").alias("n_active"), F.sum("n").alias("total"))
    )
    exploded_names = F.explode(
        literal_array(pivots.collect_pivot_columns(cells), "string")
    )
    client_counts = profiles.groupBy(*dimensions).agg(F.count("*").alias("n_clients"))
    combined = client_counts.withColumn("column_name", exploded_names).unionByName(
        activity, allowMissingColumns=True
    )

    measures = ["n_clients", "n_active", "total"]
    grouping_sets = [
        [*keys, "column_name"] for keys in (dimensions, ["gender"], ["age_cat"], [])
    ]
    rolled_up = combined.groupingSets(grouping_sets, *dimensions, "column_name").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in measures]
    )
    return rolled_up.select(
        *[F.coalesce(name, F.lit(ALL)).alias(name) for name in dimensions],
        "column_name",
        *measures,
        (F.col("n_active") / F.col("n_clients")).alias("reach"),
    )
