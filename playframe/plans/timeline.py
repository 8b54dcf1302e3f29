"""Clean and type the action feed, compute running scores and join in the participants.

This module builds the two DataFrames behind the plays table and all play analysis:

    timeline   one row per action, with `type`, `mins_remaining`, the score and the action's `points`
    events     the timeline plus `players`, the three slots from the participant feed

Apply filters on anything but `game_id` only after building the timeline, because points depend on neighbouring rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    format_string,
    inline,
    max_by,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.types import NumericType, StringType

from playframe.functions.numbers import horizontal_sum, or_zero, zero_id_to_null
from playframe.functions.plays import (
    clock_minutes,
    event_type_fallback,
    event_type_recode,
    parse_score,
    participant_array,
)
from playframe.functions.text import blank_to_null
from playframe.operators.columns import (
    map_columns,
    alias_columns,
    rename_project,
    select_columns,
)
from playframe.operators.ordered import previous_non_null
from playframe.operators.per_game import (
    drop_copies,
    get_first_play_per_key,
    build_game_ordering,
    lookup_join_in_game,
    profile_feed,
)

SIDES = ("home", "away")
SLOTS = ("player1", "player2", "player3")


def clean_actions(actions: DataFrame, *, strict: bool = False) -> DataFrame:
    """Apply row-level cleaning: trim strings, null out blanks and zero ids, parse scores, and add type and time.

    A non-integer score becomes null or, with `strict`, fails the job.
    """
    scores = {
        name: parse_score(col(name), strict=strict)
        for name in select_columns(actions, "score_.*")
    }
    parsed = actions.withColumns(
        {**scores, "mins_remaining": clock_minutes(col("clock"))}
    )
    string_cols = [
        name for name in select_columns(parsed, of_type=StringType) if name != "game_id"
    ]
    cleaned = map_columns(parsed, string_cols, blank_to_null)
    cleaned = map_columns(
        cleaned, select_columns(actions, ".*_id", NumericType), zero_id_to_null
    )
    recoded_type = event_type_recode(col("action_type"))
    return cleaned.withColumn(
        "type", event_type_fallback(recoded_type, col("description"))
    )


def add_running_score(actions: DataFrame) -> DataFrame:
    """Add each side's score (e.g. `home`), previous score (`home_before`) and delta (`home_change`), plus `points`.

    Scores are sparse in the feed, so they are forward-filled within each game. `points` is the sum of
    both deltas on a row: 0 if no earlier score is known, and negative for a correction.
    """
    previous_scores = {
        f"{side}_before": previous_non_null(f"score_{side}") for side in SIDES
    }
    scores = {side: coalesce(f"score_{side}", f"{side}_before") for side in SIDES}
    deltas = {
        f"{side}_change": try_subtract(scores[side], f"{side}_before") for side in SIDES
    }
    with_previous = build_game_ordering(actions).scan(actions, **previous_scores)
    return with_previous.withColumns(
        {**scores, **deltas, "points": horizontal_sum(*deltas.values())}
    )


def last_score(side: str) -> Column:
    """Aggregate cleaned actions to a side's last non-null score, which may be below its maximum after a correction."""
    return max_by(f"score_{side}", when(col(f"score_{side}").isNotNull(), col("seq")))


def build_timeline(actions: DataFrame, *, strict: bool = False) -> DataFrame:
    """Build the timeline from a raw action feed, dropping duplicate rows."""
    return add_running_score(
        drop_copies(clean_actions(profile_feed(actions), strict=strict))
    )


def participant_slots(participants: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the first row's `players` per game and `action_number`, with the distinct row count as `candidates`.

    With `strict`, the job fails if more than one distinct row has the same action number in a game.
    """
    id_cols = [f"{slot}_id" for slot in SLOTS]
    numbered_rows = profile_feed(participants).filter(col("eventnum").isNotNull())
    slots = get_first_play_per_key(
        numbered_rows, "eventnum", id_cols, count="candidates"
    )
    if strict:
        message = format_string(
            "Game %s repeats participant number %d", "game_id", "eventnum"
        )
        slots = slots.filter(assert_true(col("candidates") == 1, message).isNull())
    players = participant_array(*map(col, id_cols))
    return rename_project(
        slots,
        "game_id",
        action_number="eventnum",
        players=players,
        candidates="candidates",
    )


def attach_participants(
    actions: DataFrame, participants: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Left join `players` onto each action by game and action number; null if there is no match.

    A steal or block has the same number as the preceding turnover or shot, so they share players.
    The join never adds or duplicates actions.
    """
    slots = participant_slots(profile_feed(participants, beside=actions), strict=strict)
    joined = lookup_join_in_game(actions, slots, "action_number")
    return joined.withColumn("candidates", or_zero("candidates"))


def build_events(
    actions: DataFrame, participants: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Build events from the raw action and participant feeds."""
    return attach_participants(
        build_timeline(actions, strict=strict), participants, strict=strict
    )


def get_player_appearances(participants: DataFrame) -> DataFrame:
    """Return `game_id`, `player_id` and `team_id` for every slot that has both a player and a team."""
    slots = (
        struct(*alias_columns(player_id=f"{slot}_id", team_id=f"{slot}_team_id"))
        for slot in SLOTS
    )
    is_populated = (col("player_id") != 0) & (col("team_id") != 0)
    return participants.select("game_id", inline(array(*slots))).filter(is_populated)


def get_player_teams(participants: DataFrame) -> DataFrame:
    """Return each player's `team_id` per game, taking the minimum if the feed has several."""
    return (
        get_player_appearances(participants)
        .groupBy("game_id", "player_id")
        .agg(F.min("team_id").alias("team_id"))
    )
