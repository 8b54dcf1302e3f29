"""Player career analytics: age curves, draft classes and team tenures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    median,
    when,
)

from playframe.functions.dates import age_on
from playframe.functions.numbers import sum_columns
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import Ordering
from playframe.plans.timeline import get_player_appearances, get_player_teams

_PRODUCTION_STATS = ("points", "rebounds", "assists")


def compute_age_curve(
    boxes: DataFrame, dates: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute per-game production by first listed position and age on the game date."""
    # Pre-aggregate by date to bound the rows per player and limit skew in the join with profiles.
    per_day = (
        boxes.join(dates, "game_id")
        .groupBy("player_id", "date")
        .agg(count("*").alias("games"), *sum_columns(*_PRODUCTION_STATS))
    )
    position = coalesce(get("positions", 0), lit("unknown"))
    date = col("date")
    birthday = col("birthday")
    total_games = F.sum("games")
    return (
        per_day.join(
            rename_project(profiles, "player_id", "birthday", position=position),
            "player_id",
        )
        .filter(date >= birthday)
        .groupBy("position", age_on(date, birthday).alias("age"))
        .agg(
            count_distinct("player_id").alias("players"),
            total_games.alias("player_games"),
            *(
                (F.sum(name) / total_games).alias(f"{name}_per_game")
                for name in _PRODUCTION_STATS
            ),
        )
    )


def summarize_draft_classes(profiles: DataFrame) -> DataFrame:
    """Compute player counts, mean height and weight, and exact median career length per draft class."""
    year = col("draft.year")
    draft_class = when(year.rlike(r"\A([0-9]{4}|Undrafted)\z"), year).otherwise(
        "unknown"
    )
    career_length = get("years_active", 1).cast("double") - get("years_active", 0) + 1
    return profiles.groupBy(draft_class.alias("draft_class")).agg(
        count("*").alias("players"),
        count_if("is_nba").alias("league_players"),
        avg("height").alias("mean_height"),
        avg("weight").alias("mean_weight"),
        # The median's aggregation buffer holds one count per distinct career length, not one entry per player.
        median(when(career_length > 0, career_length)).alias("median_career"),
    )


def compute_team_tenures(participants: DataFrame, dates: DataFrame) -> DataFrame:
    """Group each player's games, in date order, into tenures of consecutive games with the same team."""
    career_ordering = Ordering(["player_id"], ["date", "game_id"], block=col("date"))
    # A player's appearance count is an upper bound on their game count and is much cheaper to compute.
    career_ordering = career_ordering.fitted(get_player_appearances(participants))
    return (
        career_ordering.number_runs(
            get_player_teams(participants).join(dates, "game_id"),
            ["team_id"],
            "spell_no",
        )
        .groupBy("player_id", "spell_no", "team_id")
        .agg(
            *alias_columns(
                first_date=F.min("date"), last_date=F.max("date"), games=count("*")
            )
        )
    )
