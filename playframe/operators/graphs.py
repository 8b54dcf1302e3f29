"""Iterative graph algorithms. Each iteration's state is materialised as a table in shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack

from playframe.functions.numbers import or_zero
from playframe.operators.columns import rename_project
from playframe.operators.skew import repeated_join, salted_join
from playframe.storage.parquet import materialize, materialize_measured


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from weighted `source`, `target` edges, for a fixed iteration count.

    Scores start uniform and always sum to 1: a dangling node's score is redistributed evenly across all nodes.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    endpoints = edges.select(
        stack(lit(2), "source", "weight", "target", lit(None)).alias("node", "weight")
    )
    nodes, node_metrics = materialize_measured(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing")),
        count=count("*"),
    )
    if not node_metrics["count"]:
        return nodes.select("node", lit(0.0).alias("score"))
    transitions = salted_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"], spread_by=["target"]
    )
    transitions = materialize(
        rename_project(
            transitions, "node", "target", share=col("weight") / col("outgoing")
        )
    )

    # A node's score is its incoming contributions plus a uniform base score. The base score redistributes the
    # mass that was not propagated along edges, which covers both teleportation and dangling nodes.
    incoming = rename_project(nodes, "node", received=lit(0.0))
    base_score = 1 / node_metrics["count"]
    with repeated_join(
        transitions, ["node"], "left", spread_by=["target"]
    ) as join_transitions:
        for _ in range(iterations):
            contribution = damping * col("share") * (base_score + or_zero("received"))
            by_target = join_transitions(incoming).groupBy(col("target").alias("node"))
            incoming, iteration_metrics = materialize_measured(
                by_target.agg(F.sum(contribution).alias("received")),
                total=F.sum("received"),
            )
            base_score = (1 - iteration_metrics["total"]) / node_metrics["count"]
    return rename_project(
        nodes.join(incoming, "node", "left"),
        "node",
        score=base_score + or_zero("received"),
    )


def compute_bipartite_distances(
    memberships: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute the shortest `distance` from `sources` to each `member` reachable through shared groups.

    The breadth-first search alternates between members and groups, so a group of size n costs n rows, not n^2 pairs.
    `memberships` has columns `member` and `group` and should already be materialised.
    """
    visited, metrics = materialize_measured(
        rename_project(sources, "member", distance=lit(0)), new=count("*")
    )
    distance = 0
    with (
        repeated_join(memberships, ["member"], spread_by=["group"]) as join_groups,
        repeated_join(memberships, ["group"], spread_by=["member"]) as join_members,
    ):
        while metrics["new"]:
            frontier = visited.filter(col("distance") == distance).select("member")
            distance += 1
            neighbours = join_members(join_groups(frontier).select("group").distinct())
            candidates = visited.unionByName(
                rename_project(neighbours, "member", distance=lit(distance))
            )
            visited, metrics = materialize_measured(
                candidates.groupBy("member").agg(F.min("distance").alias("distance")),
                new=count_if(col("distance") == distance),
            )
    return visited
