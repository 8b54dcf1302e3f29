"""Approximate distinct player and game counts from HyperLogLog sketches, mergeable without rescanning the plays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

# A sketch with 2^14 registers takes 16 kB and has a standard error of 0.8%.
_LOG_REGISTERS = 14


def build_activity_sketches(actions: DataFrame, seasons: DataFrame) -> DataFrame:
    """Build HLL sketches of the active `players` and the `games` for each team and season."""
    player_actions = actions.filter((col("team_id") != 0) & (col("person_id") != 0))
    return (
        player_actions.select("game_id", "team_id", "person_id")
        .distinct()
        .join(seasons, "game_id")
        .groupBy("team_id", "season")
        .agg(
            hll_sketch_agg("person_id", _LOG_REGISTERS).alias("players"),
            # Hash the game IDs because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("game_id"), _LOG_REGISTERS).alias("games"),
        )
    )


def active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players and games per team and season, with rollup rows labeled 'all'.

    The input may be a union of sketches from multiple runs, even if the runs overlap.
    """
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("players", "games")
    )
    team, season = (
        coalesce(col(name).cast("string"), lit("all")) for name in ("team_id", "season")
    )
    merged = sketches.cube("team_id", "season").agg(*estimates)
    return merged.select(team.alias("team"), season.alias("season"), "players", "games")
