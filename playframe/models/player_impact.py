"""Regularised adjusted plus-minus (Sill, 2010): each player's effect, controlling for the other nine on court."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, col, explode, lit, when

from playframe.analytics.lineups import TEAM_SIZE, aggregate_by_lineup
from playframe.analytics.stints import get_court_changes
from playframe.functions.numbers import sum_if
from playframe.operators.columns import rename_project
from playframe.operators.ridge import solve_ridge
from playframe.storage.parquet import materialize_measured

RIDGE_PENALTY = 2000.0
_TOLERANCE = 0.005


def _build_design_terms(possessions: DataFrame, stints: DataFrame) -> DataFrame:
    """Return one row per player for each run of possessions with the same five-on-five lineups."""
    possession_starts = rename_project(
        possessions, "game_id", "team_id", "points", seq="start_seq", weight=lit(1)
    )
    matchups = aggregate_by_lineup(
        possession_starts,
        get_court_changes(stints),
        2 * TEAM_SIZE,
        ["points", "weight"],
    )
    num_defenders = array_size(array_remove("on_court.team_id", col("team_id")))
    five_on_five = matchups.filter(num_defenders == TEAM_SIZE).withColumn(
        "player", explode("on_court")
    )
    return rename_project(
        five_on_five,
        "game_id",
        "seq",
        "player.player_id",
        "weight",
        rating=100 * col("points") / col("weight"),
        attacking=col("player.team_id") == col("team_id"),
    )


def adjusted_plus_minus(
    possessions: DataFrame, stints: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Return each player's `possessions` and points added (`offence`) and saved (`defence`) per 100 possessions."""
    is_attacking = col("attacking")
    weight = col("weight")
    rating = col("rating")
    terms, league_metrics = materialize_measured(
        _build_design_terms(possessions, stints),
        mean=F.sum(weight * rating) / F.sum(weight),
    )
    terms = terms.withColumns(
        {
            "factor": when(is_attacking, 1.0).otherwise(-1.0),
            "target": rating - league_metrics["mean"],
        }
    )
    coefficients = solve_ridge(
        terms, ["game_id", "seq"], ["player_id", "attacking"], penalty, _TOLERANCE
    )
    return coefficients.groupBy("player_id").agg(
        F.sum(weight).alias("possessions"),
        sum_if(is_attacking, "coefficient").alias("offence"),
        sum_if(~is_attacking, "coefficient").alias("defence"),
    )
