"""Select domains to reach a segment's members using greedy maximum coverage."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import lookup_join
from footfall.operators.relevance import with_membership
from footfall.scratch import IterationState, materialize


def build_reach_plan(
    visits: DataFrame, members: DataFrame, picks: int = 20
) -> DataFrame:
    """Greedily select up to `picks` domains and report their incremental and cumulative reach.

    Each iteration selects the domain with the most unreached members, breaking ties by ascending
    name. Rows for those members are then dropped, so the input shrinks with every iteration.
    """
    user_domains = materialize(visits.select("uid", "domain").distinct(), "links")
    state = IterationState("unreached")
    selected_domains = []
    unreached = state.save(
        lookup_join(
            user_domains, members.select("uid"), "uid", "left_semi", stored=True
        )
    )
    audience_size = unreached.select("uid").distinct().count()
    while len(selected_domains) < picks:
        top_row = (
            unreached.groupBy("domain")
            .count()
            .orderBy(F.desc("count"), "domain")
            .first()
        )
        if top_row is None:
            break
        selected_domains.append(top_row["domain"])
        reached = unreached.filter(F.col("domain") == top_row["domain"]).select("uid")
        unreached = state.save(
            lookup_join(unreached, reached, "uid", "left_anti", stored=True)
        )

    ranks = pa.array(range(1, len(selected_domains) + 1), pa.int32())
    plan = pa.table({"place": ranks, "domain": pa.array(selected_domains, pa.string())})
    ranked = user_domains.join(
        F.broadcast(visits.sparkSession.createDataFrame(plan)), "domain"
    )
    first_reached = ranked.groupBy("uid").agg(
        F.min(F.struct("place", "domain")).alias("pick")
    )
    incremental_reach = with_membership(first_reached, members).groupBy(
        "pick.place", "pick.domain"
    )
    incremental_reach = incremental_reach.agg(
        F.count_if("is_member").alias("new_members"), F.count("*").alias("new_users")
    )

    running_window = Window.orderBy("place")
    members_reached = F.sum("new_members").over(running_window)
    return incremental_reach.select(
        "place",
        "domain",
        "new_members",
        members_reached.alias("members_reached"),
        F.sum("new_users").over(running_window).alias("users_reached"),
        F.try_divide(members_reached, F.lit(audience_size)).alias("coverage"),
    )
