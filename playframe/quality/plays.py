"""Data quality checks for the two play-by-play feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from playframe.functions.numbers import sum_if
from playframe.functions.plays import clock_seconds
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import previous_non_null
from playframe.operators.per_game import (
    drop_copies,
    build_game_ordering,
    profile_feed,
    union_by_game,
)
from playframe.plans.timeline import SLOTS, clean_actions


def feed_reconciliation(actions: DataFrame, participants: DataFrame) -> DataFrame:
    """Count each feed's total and unmatched rows, and the duplicate participant event numbers, per game."""
    actions = profile_feed(actions)
    participants = profile_feed(participants, beside=actions)
    unioned = union_by_game(
        rename_project(
            drop_copies(actions), "game_id", number="action_number", is_action=lit(True)
        ),
        rename_project(
            drop_copies(participants),
            "game_id",
            number="eventnum",
            is_action=lit(False),
        ),
    )
    counts_by_number = unioned.groupBy("game_id", "number").agg(
        *alias_columns(
            in_actions=count_if("is_action"),
            in_participants=count_if(~col("is_action")),
        )
    )
    has_number = col("number").isNotNull()
    is_matched = has_number & (col("in_actions") > 0) & (col("in_participants") > 0)
    return counts_by_number.groupBy("game_id").agg(
        F.sum("in_actions").alias("actions"),
        F.sum("in_participants").alias("participant_rows"),
        sum_if(~is_matched, "in_actions").alias("unmatched_actions"),
        sum_if(~is_matched, "in_participants").alias("unmatched_participant_rows"),
        count_if(has_number & (col("in_participants") > 1)).alias("repeated_numbers"),
    )


def scoring_audit(timeline: DataFrame) -> DataFrame:
    """Return the actions whose action type is inconsistent with the points derived from the running score."""
    points = col("points")
    is_made_shot, is_free_throw = (
        col("action_type").eqNullSafe(label) for label in ("Made Shot", "Free Throw")
    )
    issue = (
        when(points < 0, "negative")
        .when(is_made_shot & (points == 0), "made_without_points")
        .when(
            (is_made_shot & (points != col("shot_value")))
            | (is_free_throw & (points > 1)),
            "wrong_value",
        )
        .when((points > 0) & ~is_made_shot & ~is_free_throw, "unexpected_points")
    )
    audited = rename_project(
        timeline, "game_id", "seq", "action_type", "shot_value", "points", issue=issue
    )
    return audited.filter(col("issue").isNotNull())


def play_order_audit(actions: DataFrame) -> DataFrame:
    """Count unparsable clocks, and rows that are out of order by clock or action number, per game."""
    seconds = col("seconds")
    action_number = col("action_number")
    df = drop_copies(
        clean_actions(actions).withColumn("seconds", clock_seconds(col("clock")))
    )
    df = build_game_ordering(df).scan(
        df, previous_number=previous_non_null(action_number)
    )
    df = build_game_ordering(df, "period").scan(
        df, previous_seconds=previous_non_null(seconds)
    )
    return df.groupBy("game_id").agg(
        count("*").alias("actions"),
        count_if(seconds.isNull()).alias("unreadable_clocks"),
        count_if(col("period").isNotNull() & (seconds > col("previous_seconds"))).alias(
            "clock_reversals"
        ),
        count_if(action_number < col("previous_number")).alias("number_reversals"),
    )


def unknown_players(
    participants: DataFrame, player_list: DataFrame, player_records: DataFrame
) -> DataFrame:
    """Return the players referenced in plays who are missing from the player list or have no archived profile."""
    exploded_ids = explode(array(*(f"{slot}_id" for slot in SLOTS))).alias("player_id")
    mention_counts = (
        drop_copies(participants)
        .select("game_id", exploded_ids)
        .filter(col("player_id") != 0)
        .groupBy("game_id", "player_id")
        .count()
        .groupBy("player_id")
        .agg(*alias_columns(mentions=F.sum("count"), games=count("*")))
    )
    listed_ids = rename_project(player_list, player_id="id", in_list=lit(True))
    profile_ids = rename_project(player_records, player_id="person_id").distinct()
    return (
        mention_counts.join(listed_ids, "player_id", "left")
        .join(profile_ids.withColumn("has_profile", lit(True)), "player_id", "left")
        .fillna(False)
        .filter(~(col("in_list") & col("has_profile")))
        .select("player_id", "in_list", "has_profile", "mentions", "games")
    )
