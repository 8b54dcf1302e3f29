"""Player graph analytics: assist and teammate networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, struct

from playframe.functions.plays import is_shot
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.graphs import compute_bipartite_distances, pagerank
from playframe.operators.skew import salted_join
from playframe.plans.details import player_in_role
from playframe.plans.timeline import get_player_appearances, attach_participants
from playframe.storage.parquet import materialize


def aggregate_assist_pairs(timeline: DataFrame, participants: DataFrame) -> DataFrame:
    """Aggregate assists, assisted points and games with an assist for each passer-scorer pair."""
    made_shots = timeline.filter(is_shot(col("action_type")) & (col("points") > 0))
    passer = player_in_role("Shot", "assisted_by")
    scorer = player_in_role("Shot", "by")
    return (
        attach_participants(made_shots, participants)
        .filter(passer != scorer)
        .groupBy("game_id", *alias_columns(passer_id=passer, scorer_id=scorer))
        .agg(*alias_columns(assists=count("*"), points=F.sum("points")))
        .groupBy("passer_id", "scorer_id")
        .agg(
            *alias_columns(
                assists=F.sum("assists"), points=F.sum("points"), games=count("*")
            )
        )
    )


def with_passer_shares(pairs: DataFrame) -> DataFrame:
    """Add `passer_share`, the fraction of the passer's assists that went to each scorer."""
    pairs = materialize(pairs)
    passer_totals = pairs.groupBy("passer_id").agg(
        F.sum("assists").alias("all_assists")
    )
    joined = salted_join(pairs, passer_totals, ["passer_id"], spread_by=["scorer_id"])
    return rename_project(
        joined, *pairs.columns, passer_share=col("assists") / col("all_assists")
    )


def compute_playmaker_scores(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on edges directed from scorer to passer and weighted by assists."""
    edges = rename_project(
        pairs, source="scorer_id", target="passer_id", weight="assists"
    )
    return pagerank(edges, iterations).withColumnRenamed("node", "player_id")


def teammate_distance(participants: DataFrame) -> DataFrame:
    """Compute each player's game count and degrees of separation from the player with the most games."""
    appearances = get_player_appearances(participants).distinct()
    memberships = materialize(
        rename_project(
            appearances, member="player_id", group=struct("game_id", "team_id")
        )
    )
    players = materialize(
        memberships.groupBy("member").agg(
            count_distinct("group.game_id").alias("games")
        )
    )
    source_player = players.orderBy(desc("games"), "member").limit(1)
    distances = compute_bipartite_distances(memberships, source_player)
    return players.join(distances, "member", "left").withColumnRenamed(
        "member", "player_id"
    )
