"""Iterative graph algorithms. Each iteration joins, aggregates and saves to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join, repeated_lookup_join, shuffle_join
from footfall.operators.relevance import with_membership
from footfall.scratch import IterationState, materialize


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return PageRank (node, score) after a fixed number of iterations from uniform scores.

    `edges` has source, target and share, with shares summing to 1 per source. Dangling nodes
    distribute their score uniformly. Each score is therefore a common base score plus the inflow
    from incoming edges; only inflows are stored, and the base is derived so that scores sum to 1.
    """
    nodes = materialize(nodes, "nodes")
    edges = materialize(
        edges.select(F.col("source").alias("node"), "target", "share"), "edges"
    )
    node_count = max(nodes.count(), 1)

    base_score = 1 / node_count
    inflows = nodes.withColumn("inflow", F.lit(0.0))
    state = IterationState("pagerank")
    with repeated_lookup_join(edges, inflows, "node", "left") as join_edges:
        for _ in range(iterations):
            damped_inflow = damping * F.sum(
                F.col("share") * (base_score + F.zeroifnull("inflow"))
            )
            new_inflows = (
                join_edges(inflows)
                .groupBy("target")
                .agg(damped_inflow)
                .toDF("node", "inflow")
            )
            inflows = state.save(new_inflows)
            base_score = (
                1 - (inflows.agg(F.sum("inflow")).first()[0] or 0.0)
            ) / node_count
    score = (base_score + F.zeroifnull("inflow")).alias("score")
    return shuffle_join(nodes, inflows, "node", "left").select("node", score)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node in `edges`, where root is its component's smallest node.

    `edges` has the columns low and high, with low < high. Uses the alternating large-star and
    small-star algorithm of Kiveris et al. (2014), whose iteration count grows logarithmically
    rather than linearly with path length.
    """
    state = IterationState("components")
    checksum = None
    while True:
        edges = state.save(_small_star(state.save(_large_star(edges))))
        new_checksum = edges.agg(
            F.count("*"), F.bit_xor(F.xxhash64("low", "high"))
        ).first()
        if new_checksum == checksum:
            break
        checksum = new_checksum
    roots = edges.select("low", "low").toDF("node", "root").distinct()
    return edges.select("high", "low").toDF("node", "root").unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = lookup_join(edges, min_neighbours, "low", "left")
    return joined.select(F.coalesce("smallest", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    endpoint = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    new_edges = lookup_join(edges, min_neighbours, "high").select("smallest", endpoint)
    return new_edges.toDF("low", "high").distinct()


def propagate_membership(
    visits: DataFrame, members: DataFrame, iterations: int = 10
) -> DataFrame:
    """Score segment affinity by label propagation over shared domains: uid, is_member, score.

    Members are fixed at 1 and non-members start at 0. Each iteration sets a domain's score to the
    mean of its users, then a non-member's score to the mean of their domains. Members contribute a
    constant to each domain, so it is precomputed and their edges are excluded from the iterations.
    """
    edges = with_membership(visits.select("uid", "domain").distinct(), members)
    edges = materialize(edges, "links")
    domain_totals = edges.groupBy("domain").agg(
        F.count_if("is_member").cast("double").alias("points"),
        F.count("*").alias("users"),
    )
    domain_totals = materialize(domain_totals, "audiences")
    non_member_edges = edges.filter(~F.col("is_member")).select("uid", "domain")

    state = IterationState("affinity")
    user_scores = state.save(
        non_member_edges.select("uid", F.lit(0.0).alias("score")).distinct()
    )
    with (
        repeated_lookup_join(non_member_edges, user_scores, "uid") as join_on_uid,
        repeated_lookup_join(
            non_member_edges, domain_totals, "domain"
        ) as join_on_domain,
    ):
        for _ in range(iterations):
            contributions = join_on_uid(user_scores).select(
                "domain", F.col("score").alias("points")
            )
            domain_scores = (
                contributions.unionByName(domain_totals, allowMissingColumns=True)
                .groupBy("domain")
                .agg((F.sum("points") / F.sum("users")).alias("score"))
            )
            new_scores = (
                join_on_domain(domain_scores)
                .groupBy("uid")
                .agg(F.avg("score").alias("score"))
            )
            user_scores = state.save(new_scores)

    member_scores = edges.filter("is_member").select(
        "uid", "is_member", F.lit(1.0).alias("score")
    )
    return member_scores.distinct().unionByName(
        user_scores.withColumn("is_member", F.lit(False))
    )
