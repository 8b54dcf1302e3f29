"""Rebound, free throw and foul statistics that depend on preceding plays.

Plays are filtered before participants are joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from playframe.functions.plays import free_throw_sequence
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import previous_non_null, last_non_null, running_count
from playframe.operators.per_game import drop_copies, build_game_ordering, profile_feed
from playframe.plans.details import player_in_role
from playframe.plans.timeline import attach_participants, clean_actions

FOUL_LIMIT = 6


def with_rebound_kinds(timeline: DataFrame) -> DataFrame:
    """Add `previous_type`, and `kind` for rebounds that directly follow a shot, free throw or block."""
    previous_type = col("previous.type")
    is_same_team = col("team_id") == col("previous.team_id")
    after_attempt = previous_type.isin("Shot", "Free Throw")
    after_block = previous_type == "Block"
    is_offensive = when(after_attempt, is_same_team).when(after_block, ~is_same_team)
    kind = when(
        col("type") == "Rebound",
        when(is_offensive, "offensive").when(~is_offensive, "defensive"),
    )
    with_previous = build_game_ordering(timeline).scan(
        timeline, previous=previous_non_null(struct("type", "team_id"))
    )
    return with_previous.withColumns(
        {"previous_type": previous_type, "kind": kind}
    ).drop("previous")


def classify_rebounds(timeline: DataFrame, participants: DataFrame) -> DataFrame:
    """Classify each rebound as offensive or defensive based on the preceding action."""
    rebounds = attach_participants(
        with_rebound_kinds(timeline).filter(col("type") == "Rebound"), participants
    )
    player_id = player_in_role("Rebound", "by").alias("player_id")
    return rebounds.select(
        "game_id", "seq", "team_id", player_id, "previous_type", "kind"
    )


def group_free_throw_trips(timeline: DataFrame, participants: DataFrame) -> DataFrame:
    """Group free throws into trips to the line: one shooter's consecutive attempts (1 of M, 2 of M, and so on)."""
    attempt, awarded = free_throw_sequence(col("sub_type"))
    free_throws = attach_participants(
        timeline.filter(col("action_type") == "Free Throw"), participants
    ).withColumns(
        {
            "player_id": player_in_role("Free Throw", "by"),
            "attempt": attempt,
            "awarded": awarded,
        }
    )
    is_same_trip = (
        (col("player_id") == col("previous.player_id"))
        & (col("awarded") == col("previous.awarded"))
        & (col("attempt") == col("previous.attempt") + 1)
    )
    ordering = build_game_ordering(free_throws)
    free_throws = ordering.scan(
        free_throws,
        previous=previous_non_null(struct("player_id", "awarded", "attempt")),
    )
    free_throws = ordering.scan(
        free_throws,
        start_seq=last_non_null(when(~is_same_trip.eqNullSafe(True), col("seq"))),
    )
    return free_throws.groupBy("game_id", "start_seq", "player_id", "awarded").agg(
        *alias_columns(attempts=count("*"), makes=count_if(col("points") > 0))
    )


def foul_trouble(actions: DataFrame, participants: DataFrame) -> DataFrame:
    """Return each non-technical foul with running counts for the player (per game) and the team (per period)."""
    is_counted_foul = (col("action_type") == "Foul") & ~col("sub_type").eqNullSafe(
        "Technical"
    )
    # Foul counts do not depend on the score, so filter out all other raw actions before the shuffle.
    fouls = drop_copies(clean_actions(profile_feed(actions)).filter(is_counted_foul))
    fouls = attach_participants(fouls, participants).withColumn(
        "player_id", player_in_role("Foul", "by")
    )
    fouls = build_game_ordering(fouls, "player_id").scan(
        fouls, by_player=running_count()
    )
    fouls = build_game_ordering(fouls, "team_id", "period").scan(
        fouls, by_team=running_count()
    )
    has_player_id = col("player_id").isNotNull()
    return rename_project(
        fouls,
        "game_id",
        "seq",
        "period",
        "team_id",
        "player_id",
        player_fouls=when(has_player_id, col("by_player")),
        team_period_fouls=when(
            col("team_id").isNotNull() & col("period").isNotNull(), col("by_team")
        ),
        fouled_out=has_player_id & (col("by_player") >= FOUL_LIMIT),
    )
