"""Data quality checks for the team game log, including reconciliation with the play-by-play feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from playframe.functions.dates import truncate_to_minute
from playframe.functions.games import (
    game_complete,
    has_play_by_play,
    is_away_side,
    is_home_side,
)
from playframe.operators.columns import alias_columns
from playframe.operators.ordered import Ordering, previous_non_null
from playframe.operators.per_game import count_distinct_plays
from playframe.operators.ranking import get_latest_per_key
from playframe.plans.games import TIE_BREAKERS, get_completed_games, last_fetch
from playframe.plans.timeline import SIDES, clean_actions, last_score


def game_log_audit(game_log: DataFrame) -> DataFrame:
    """Check that each game's latest fetch has one row per side, one winner and one loser."""
    matchup, wl = col("matchup"), col("wl")
    counts = alias_columns(
        row_count=count("*"),
        home_rows=count_if(is_home_side(matchup)),
        away_rows=count_if(is_away_side(matchup)),
        wins=count_if(wl == "W"),
        losses=count_if(wl == "L"),
    )
    status = (
        when(col("wins") + col("losses") == 0, "unfinished")
        .when(
            (col("row_count") != 2) | (col("home_rows") != 1) | (col("away_rows") != 1),
            "bad_sides",
        )
        .when((col("wins") != 1) | (col("losses") != 1), "bad_result")
        .otherwise("ok")
    )
    return (
        last_fetch(game_log)
        .groupBy("game_id")
        .agg(*counts)
        .withColumn("status", status)
    )


def result_corrections(game_log: DataFrame) -> DataFrame:
    """Return the fetches whose winner differs from the previous fetch of the same completed game."""
    versions = get_latest_per_key(
        get_completed_games(game_log, "fetched_at"),
        ["game_id", "fetched_at"],
        *TIE_BREAKERS,
    )
    fetch_order = Ordering(
        ["game_id"], ["fetched_at"], block=truncate_to_minute(col("fetched_at"))
    ).fitted(game_log)
    with_previous = fetch_order.scan(
        versions, previous=previous_non_null(struct("fetched_at", "winner"))
    )
    winner_changed = col("previous").isNotNull() & ~col("winner").eqNullSafe(
        col("previous.winner")
    )
    previous_cols = alias_columns(
        previous_at="previous.fetched_at", previous_winner="previous.winner"
    )
    return with_previous.filter(winner_changed).select(
        "game_id", "fetched_at", *previous_cols, "winner"
    )


def final_score_check(actions: DataFrame, game_log: DataFrame) -> DataFrame:
    """Compare each game's last score in the action feed with the points in its latest completed game log rows."""

    def get_latest_points(side_filter: Column) -> Column:
        return F.max(when(side_filter, struct("fetched_at", "pts")))["pts"]

    feed_scores = (
        clean_actions(actions)
        .groupBy("game_id")
        .agg(*(last_score(side).alias(f"feed_{side}") for side in SIDES))
    )
    matchup = col("matchup")
    log_scores = (
        game_log.filter(game_complete(col("wl")) & col("pts").isNotNull())
        .groupBy("game_id")
        .agg(
            *alias_columns(
                log_home=get_latest_points(is_home_side(matchup)),
                log_away=get_latest_points(is_away_side(matchup)),
            )
        )
    )
    home_matches, away_matches = (
        col(f"feed_{side}") == col(f"log_{side}") for side in SIDES
    )
    status = (
        when(home_matches.isNull() | away_matches.isNull(), "unknown")
        .when(home_matches & away_matches, "match")
        .otherwise("differs")
    )
    return feed_scores.join(log_scores, "game_id", "left").withColumn("status", status)


def play_by_play_coverage(
    game_log: DataFrame, actions: DataFrame, participants: DataFrame
) -> DataFrame:
    """Count the distinct rows in each feed for every completed game expected to have play-by-play data."""
    completed_games = (
        get_completed_games(game_log)
        .groupBy("game_id")
        .agg(F.max("season").alias("season"))
    )
    has_actions = col("actions") > 0
    has_participants = col("participant_rows") > 0
    coverage = (
        when(has_actions & has_participants, "both")
        .when(has_actions, "actions_only")
        .when(has_participants, "participants_only")
        .otherwise("none")
    )
    return (
        completed_games.filter(has_play_by_play(col("season")))
        .join(count_distinct_plays(actions, "actions"), "game_id", "left")
        .join(count_distinct_plays(participants, "participant_rows"), "game_id", "left")
        .fillna(0, ["actions", "participant_rows"])
        .withColumn("coverage", coverage)
    )
