"""Possession segmentation and per-possession efficiency metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, try_divide

from playframe.functions.plays import event_type_recode, free_throw_sequence, is_shot
from playframe.operators.columns import alias_columns
from playframe.operators.per_game import build_game_ordering


def split_into_possessions(timeline: DataFrame) -> DataFrame:
    """Return one row per possession: a run of consecutive on-ball actions by one team within a period.

    Shots, rebounds, turnovers and numbered free throws indicate possession. Technical free throws
    are excluded because play resumes from the point of interruption.
    """
    action_type = col("action_type")
    attempt, _ = free_throw_sequence(col("sub_type"))
    has_possession = (
        is_shot(action_type)
        | action_type.isin("Rebound", "Turnover")
        | ((action_type == "Free Throw") & attempt.isNotNull())
    )
    possession_actions = timeline.filter(has_possession).dropna(
        subset=["team_id", "period"]
    )
    return (
        build_game_ordering(possession_actions)
        .number_runs(possession_actions, ["team_id", "period"], "possession_no")
        .groupBy("game_id", "possession_no", "team_id", "period")
        .agg(
            F.min("seq").alias("start_seq"),
            F.max("seq").alias("end_seq"),
            F.sum("points").alias("points"),
            count_if(is_shot(action_type)).alias("shots"),
            max_by(event_type_recode(action_type), "seq").alias("last_type"),
        )
    )


def compute_team_efficiency(possessions: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute pace, turnover rate, and points scored and allowed per 100 possessions for each season and team."""
    per_game = possessions.groupBy("game_id", "team_id").agg(
        *alias_columns(
            own=count("*"),
            scored=F.sum("points"),
            lost=count_if(col("last_type") == "Turnover"),
        )
    )
    game_window = Window.partitionBy("game_id")
    with_opponents = per_game.withColumns(
        {
            "faced": F.sum("own").over(game_window) - col("own"),
            "allowed": F.sum("scored").over(game_window) - col("scored"),
        }
    )
    total_possessions = F.sum("own")
    return (
        with_opponents.join(seasons, "game_id")
        .groupBy("season", "team_id")
        .agg(
            count("*").alias("games"),
            total_possessions.alias("possessions"),
            (total_possessions / count("*")).alias("pace"),
            (F.sum("lost") / total_possessions).alias("turnover_rate"),
            (100 * F.sum("scored") / total_possessions).alias("offensive_rating"),
            try_divide(100 * F.sum("allowed"), F.sum("faced")).alias(
                "defensive_rating"
            ),
        )
    )
