"""Player box scores derived from events, and aggregates built on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_divide,
    try_subtract,
)

from playframe.analytics.roles import explode_event_roles
from playframe.functions.numbers import sum_if, sum_columns
from playframe.functions.plays import is_shot
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ranking import get_top_ranked
from playframe.plans.details import player_in_role
from playframe.plans.timeline import attach_participants

LEADER_STATS = ("points", "rebounds", "assists", "steals", "blocks")

# Standard estimate of the fraction of a possession used by one free throw attempt.
FREE_THROW_WEIGHT = 0.44

_COUNTED_ROLES = {
    "rebounds": "rebound_by",
    "assists": "shot_assisted_by",
    "steals": "steal_by",
    "blocks": "block_by",
    "turnovers": "turnover_by",
    "fouls": "foul_by",
}


def compute_box_scores(events: DataFrame) -> DataFrame:
    """Return one row per game and player with at least one recorded stat. Assists count only on made shots."""
    role, is_made = col("role"), col("points") > 0
    is_field_goal = role == "shot_by"
    is_free_throw = role == "free_throw_by"
    is_three = is_field_goal & (col("shot_value") == 3)
    is_counted = (
        is_field_goal | is_free_throw | role.isin(*_COUNTED_ROLES.values())
    ) & (is_made | (role != "shot_assisted_by"))
    aggregations = alias_columns(
        points=sum_if((is_field_goal | is_free_throw) & is_made, "points"),
        fga=count_if(is_field_goal),
        fgm=count_if(is_field_goal & is_made),
        fg3a=count_if(is_three),
        fg3m=count_if(is_three & is_made),
        fta=count_if(is_free_throw),
        ftm=count_if(is_free_throw & is_made),
        **{
            name: count_if(role == role_name)
            for name, role_name in _COUNTED_ROLES.items()
        },
    )
    return (
        explode_event_roles(events)
        .filter(is_counted)
        .groupBy("game_id", "player_id")
        .agg(*aggregations)
    )


def compute_season_totals(
    boxes: DataFrame, seasons: DataFrame, player_list: DataFrame
) -> DataFrame:
    """Aggregate player totals by `span`: each season, 'unknown' for games without a season, and 'career'."""
    stat_cols = "points", "rebounds", "assists", "fga", "fta"
    per_season = (
        boxes.join(seasons, "game_id", "left")
        .groupBy("player_id", "season")
        .agg(count("*").alias("games"), *sum_columns(*stat_cols))
    )
    spans = array(coalesce(col("season").cast("string"), lit("unknown")), lit("career"))
    totals = (
        per_season.withColumn("span", explode(spans))
        .groupBy("player_id", "span")
        .agg(*sum_columns("games", *stat_cols))
    )
    player_names = rename_project(player_list, "full_name", player_id="id")
    return rename_project(
        totals.join(player_names, "player_id", "left"),
        "player_id",
        "span",
        "full_name",
        "games",
        "points",
        "rebounds",
        "assists",
        points_per_game=col("points") / col("games"),
        true_shooting=try_divide(
            "points", 2 * (col("fga") + FREE_THROW_WEIGHT * col("fta"))
        ),
    )


def rank_season_leaders(
    boxes: DataFrame, seasons: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` players for each season and statistic, including ties."""
    totals = (
        boxes.join(seasons, "game_id")
        .groupBy("season", "player_id")
        .agg(*sum_columns(*LEADER_STATS))
        .unpivot(["season", "player_id"], list(LEADER_STATS), "stat", "total")
        .filter(col("total") > 0)
    )
    leaders = get_top_ranked(totals, ["season", "stat"], top_n, desc("total"))
    return leaders.select("season", "stat", "player_id", "total", "place")


def clutch_scoring(
    timeline: DataFrame,
    participants: DataFrame,
    last_minutes: int = 5,
    max_margin: int = 5,
) -> DataFrame:
    """Aggregate each player's shooting late in the fourth period or overtime while the score was close."""
    action_type = col("action_type")
    is_made = col("points") > 0
    is_field_goal = is_shot(action_type)
    is_free_throw = action_type == "Free Throw"
    is_late = (col("period") >= 4) & (col("mins_remaining") <= last_minutes)
    is_close = try_subtract("home_before", "away_before").between(
        -max_margin, max_margin
    )
    aggregations = {
        "points": F.sum("points"),
        "fga": count_if(is_field_goal),
        "fgm": count_if(is_field_goal & is_made),
        "fta": count_if(is_free_throw),
        "ftm": count_if(is_free_throw & is_made),
    }
    return (
        attach_participants(
            timeline.filter((is_field_goal | is_free_throw) & is_late & is_close),
            participants,
        )
        .withColumn("player_id", player_in_role("Shot", "by"))
        .filter(col("player_id").isNotNull())
        .groupBy("game_id", "player_id")
        .agg(*alias_columns(**aggregations))
        .groupBy("player_id")
        .agg(count("*").alias("games"), *sum_columns(*aggregations))
    )
