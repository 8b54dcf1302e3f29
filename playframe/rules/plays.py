"""Jobs that demonstrate the rules used to derive the basic columns of the plays table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, transform
from pyspark.sql.types import NumericType, StringType

from playframe.functions import numbers, plays, text
from playframe.operators import columns
from playframe.plans.archive import Archive
from playframe.plans.timeline import clean_actions, participant_slots
from playframe.rules.effects import count_value_changes, build_value_mapping
from playframe.sources.tables import read_table

_LOCATION_COLUMNS = ("x_legacy", "y_legacy")


def _read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_actions")


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whitespace-padded and blank values in each string column of the actions table."""
    actions = _read_actions(spark, data_dir).drop("game_id")
    return count_value_changes(
        actions, columns.select_columns(actions, of_type=StringType), text.blank_to_null
    )


def zero_id_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zeros used as a missing-value sentinel in each ID column of the actions table."""
    actions = _read_actions(spark, data_dir)
    return count_value_changes(
        actions,
        columns.select_columns(actions, ".*_id", NumericType),
        numbers.zero_id_to_null,
    )


def select_columns(
    spark: SparkSession, data_dir: str, *, matching: str = "player._id"
) -> DataFrame:
    """Count the populated and empty slots in the participant columns whose names match a pattern."""
    participants = read_table(spark, data_dir, "play_participants")
    matching_cols = columns.select_columns(participants, matching, NumericType)
    return count_value_changes(participants, matching_cols, numbers.zero_id_to_null)


def action_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action ID with the number of stored rows that share it."""
    key = plays.action_key(col("game_id"), col("action_number"))
    return build_value_mapping(
        _read_actions(spark, data_dir), "game_id", "action_number", action_id=key
    )


def clock_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw clock value to the minutes remaining."""
    return build_value_mapping(
        _read_actions(spark, data_dir),
        "clock",
        mins_remaining=plays.clock_minutes(col("clock")),
    )


def event_type_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw action type to its play type."""
    recoded = plays.event_type_recode(text.blank_to_null(col("action_type")))
    return build_value_mapping(
        _read_actions(spark, data_dir), "action_type", type=recoded
    )


def event_type_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each description to its inferred play type, for actions with no action type."""
    untyped_actions = clean_actions(_read_actions(spark, data_dir)).filter(
        col("action_type").isNull()
    )
    return build_value_mapping(untyped_actions, "description", "type")


def free_throw_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each subtype to its free throw attempt number and the number of attempts awarded."""
    attempt, awarded = plays.free_throw_sequence(col("sub_type"))
    return build_value_mapping(
        _read_actions(spark, data_dir), "sub_type", attempt=attempt, awarded=awarded
    )


def shot_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw coordinate pair to a court location in feet."""
    return build_value_mapping(
        _read_actions(spark, data_dir),
        *_LOCATION_COLUMNS,
        location=plays.shot_location(*map(col, _LOCATION_COLUMNS)),
    )


def shot_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw coordinate pair to its distance from the basket."""
    return build_value_mapping(
        _read_actions(spark, data_dir),
        *_LOCATION_COLUMNS,
        distance=plays.shot_distance(*map(col, _LOCATION_COLUMNS)),
    )


def shot_angle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw coordinate pair to its angle to the basket."""
    return build_value_mapping(
        _read_actions(spark, data_dir),
        *_LOCATION_COLUMNS,
        angle=plays.shot_angle(*map(col, _LOCATION_COLUMNS)),
    )


def array_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw coordinate pair to its squared distance in feet, treating null coordinates as zero."""
    squares = transform(
        plays.shot_location(*map(col, _LOCATION_COLUMNS)), lambda coord: coord * coord
    )
    return build_value_mapping(
        _read_actions(spark, data_dir),
        *_LOCATION_COLUMNS,
        squared_distance=numbers.array_sum(squares),
    )


def horizontal_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pair of raw scores to its total, treating unparseable scores as zero."""
    score_cols = "score_home", "score_away"
    total = numbers.horizontal_sum(
        *(plays.parse_score(col(name)) for name in score_cols)
    )
    return build_value_mapping(_read_actions(spark, data_dir), *score_cols, total=total)


def score_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's reported scores alongside the forward-filled scores."""
    return Archive(spark, data_dir).timeline.select(
        "game_id", "seq", "score_home", "score_away", "home", "away"
    )


def score_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions where either score changed, with the score deltas."""
    score_changed = (col("home_change") != 0) | (col("away_change") != 0)
    return (
        Archive(spark, data_dir)
        .timeline.filter(score_changed)
        .select("game_id", "seq", "home_change", "away_change")
    )


def event_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions by play type and points credited."""
    return build_value_mapping(Archive(spark, data_dir).timeline, "type", "points")


def participant_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participants for each event number, including events with no matching action."""
    return participant_slots(read_table(spark, data_dir, "play_participants"))


def participant_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each of the three participant slots is populated, per play type."""
    slot_counts = (
        count(plays.get_participant_at_slot("players", slot)).alias(
            f"with_player{slot + 1}"
        )
        for slot in range(3)
    )
    return (
        Archive(spark, data_dir)
        .events.groupBy("type")
        .agg(count("*").alias("plays"), *slot_counts)
    )
