"""User transitions between domains, and the resulting domain graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import times
from footfall.operators import graphs
from footfall.operators.filters import filter_not_null
from footfall.operators.joins import lookup_join, shuffle_join
from footfall.operators.ordering import with_previous_row
from footfall.operators.sessions import SESSION_GAP_MS
from footfall.scratch import materialize


def deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Return distinct (uid, ts_ms, domain) rows, dropping those with a null in any of the three."""
    return (
        filter_not_null(visits, "uid", "ts_ms", "domain")
        .select("uid", "ts_ms", "domain")
        .distinct()
    )


def extract_transitions(
    deduped_visits: DataFrame, max_gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return (uid, source, target) for consecutive visits to different domains within `max_gap_ms`.

    Expects the output of `deduplicate_visits`. Timestamp ties are broken by domain.
    """
    hour_bucket = times.period_index(F.col("ts_ms"), times.HOUR_MS)
    lagged_visits = with_previous_row(
        deduped_visits, ["uid"], ["ts_ms", "domain"], slice_by=hour_bucket
    )
    return lagged_visits.filter(
        (F.col("previous.domain") != F.col("domain"))
        & (F.col("ts_ms") - F.col("previous.ts_ms") <= max_gap_ms)
    ).select(
        "uid", F.col("previous.domain").alias("source"), F.col("domain").alias("target")
    )


def aggregate_transitions(visits: DataFrame) -> DataFrame:
    """Count transitions and distinct users per domain pair, with its share of outgoing traffic."""
    pair_counts = (
        extract_transitions(deduplicate_visits(visits))
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"), F.count_distinct("uid").alias("users"))
    )
    return _with_transition_share(pair_counts).withColumnsRenamed(
        {"source": "from_domain", "target": "to_domain"}
    )


def compute_domain_pagerank(
    visits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return PageRank (domain, score) for each visited domain, weighting edges by transitions."""
    deduped_visits = materialize(deduplicate_visits(visits), "visits")
    pair_counts = (
        extract_transitions(deduped_visits)
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"))
    )
    nodes = deduped_visits.select(F.col("domain").alias("node")).distinct()
    scores = graphs.pagerank(
        nodes, _with_transition_share(pair_counts), iterations, damping
    )
    return scores.withColumnRenamed("node", "domain")


def find_domain_networks(
    visits: DataFrame, min_transitions: int = 2, min_percent: int = 10
) -> DataFrame:
    """Cluster domains by the traffic between them, returning (domain, network, network_size).

    Two domains are connected if they share at least `min_transitions` transitions, making up at
    least `min_percent` of each domain's total. Each network is labelled with its smallest domain.
    """
    deduped_visits = materialize(deduplicate_visits(visits), "visits")
    endpoints = F.least("source", "target").alias("low"), F.greatest(
        "source", "target"
    ).alias("high")
    pair_counts = materialize(
        extract_transitions(deduped_visits)
        .groupBy(*endpoints)
        .agg(F.count("*").alias("n")),
        "pairs",
    )

    incident_edges = pair_counts.withColumn("domain", F.explode(F.array("low", "high")))
    domain_traffic = incident_edges.groupBy("domain").agg(F.sum("n").alias("traffic"))
    mutual_edges = (
        lookup_join(
            incident_edges.filter(F.col("n") >= min_transitions),
            domain_traffic,
            "domain",
        )
        .groupBy("low", "high")
        .agg(
            F.every(F.col("n") * 100 >= F.col("traffic") * min_percent).alias(
                "is_mutual"
            )
        )
        .filter("is_mutual")
    )

    components = graphs.connected_components(mutual_edges.select("low", "high")).toDF(
        "domain", "network"
    )
    network_sizes = components.groupBy("network").agg(
        F.count("*").alias("network_size")
    )
    connected_domains = lookup_join(components, network_sizes, "network")
    domains = deduped_visits.select("domain").distinct()
    return shuffle_join(domains, connected_domains, "domain", "left").select(
        "domain",
        F.coalesce("network", "domain").alias("network"),
        F.coalesce("network_size", F.lit(1)).alias("network_size"),
    )


def _with_transition_share(pair_counts: DataFrame) -> DataFrame:
    """Add each pair's share of its source's transitions. Hub domains such as portals may be hot keys."""
    pair_counts = materialize(pair_counts, "pairs")
    outgoing_totals = pair_counts.groupBy("source").agg(F.sum("moves").alias("leaving"))
    share = (F.col("moves") / F.col("leaving")).alias("share")
    return lookup_join(pair_counts, outgoing_totals, "source").select(
        *pair_counts.columns, share
    )
