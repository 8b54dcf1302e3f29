"""Team box scores and the Four Factors (Oliver, 2004)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from playframe.analytics.box_scores import FREE_THROW_WEIGHT
from playframe.analytics.incidents import with_rebound_kinds
from playframe.operators.columns import alias_columns


def compute_team_box_scores(timeline: DataFrame) -> DataFrame:
    """Compute a box score per game and team. Unlike summed player box scores, it includes team rebounds and turnovers."""
    is_shot = col("type") == "Shot"
    is_free_throw = col("type") == "Free Throw"
    is_made = col("points") > 0
    aggregations = alias_columns(
        points=F.sum("points"),
        fga=count_if(is_shot),
        fgm=count_if(is_shot & is_made),
        fg3m=count_if(is_shot & is_made & (col("shot_value") == 3)),
        fta=count_if(is_free_throw),
        ftm=count_if(is_free_throw & is_made),
        offensive_rebounds=count_if(col("kind") == "offensive"),
        defensive_rebounds=count_if(col("kind") == "defensive"),
        turnovers=count_if(col("type") == "Turnover"),
    )
    return (
        with_rebound_kinds(timeline)
        .dropna(subset=["team_id"])
        .groupBy("game_id", "team_id")
        .agg(*aggregations)
    )


def compute_four_factors(team_box_scores: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute effective field goal, turnover, offensive rebound and free throw rates per season and team."""
    opponent_defensive_rebounds = F.sum("defensive_rebounds").over(
        Window.partitionBy("game_id")
    ) - col("defensive_rebounds")
    attempts = F.sum("fga")
    turnovers = F.sum("turnovers")
    offensive_rebounds = F.sum("offensive_rebounds")
    factors = alias_columns(
        games=count("*"),
        effective_fg_pct=try_divide(F.sum("fgm") + F.sum("fg3m") / 2, attempts),
        turnover_pct=try_divide(
            turnovers, attempts + FREE_THROW_WEIGHT * F.sum("fta") + turnovers
        ),
        offensive_rebound_pct=try_divide(
            offensive_rebounds, offensive_rebounds + F.sum("conceded")
        ),
        free_throw_rate=try_divide(F.sum("ftm"), attempts),
    )
    with_seasons = team_box_scores.withColumn(
        "conceded", opponent_defensive_rebounds
    ).join(seasons, "game_id")
    return with_seasons.groupBy("season", "team_id").agg(*factors)
