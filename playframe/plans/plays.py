"""The plays table: one typed row per action, keyed by `game_id` and `seq`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get
from pyspark.sql.types import StructType

from playframe.functions.plays import action_key
from playframe.operators.per_game import mark_oversized_games
from playframe.plans.details import build_detail_columns
from playframe.plans.timeline import build_events
from playframe.sources.decode import actions_decode, result_set_decode
from playframe.sources.requests import ACTIONS, PARTICIPANTS
from playframe.sources.responses import get_game_responses
from playframe.sources.schemas import ACTION_COLUMNS, PARTICIPANT_COLUMNS

PLAYS_SCHEMA = """
    game_id string, seq int, action_id string, team_id bigint, period bigint, mins_remaining double,
    type string, points bigint, description string,
    block struct<`by`: bigint, `on`: bigint>,
    free_throw struct<attempt: bigint, `of`: bigint, made: boolean>,
    foul struct<`by`: bigint, `on`: bigint>,
    jump_ball struct<players: array<bigint>, recovered_by: bigint>,
    rebound struct<`by`: bigint, type: string>,
    shot struct<points: bigint, made: boolean, type: string, location: array<double>, distance: double,
                angle: double, `by`: bigint, assisted_by: bigint>,
    steal struct<`by`: bigint, stolen_from: bigint>,
    substitution struct<`in`: bigint, `out`: bigint>,
    turnover struct<`by`: bigint, recovered_by: bigint, type: string>
"""

# Column name suffixes used when flattening the two-element array fields.
_PAIR_FIELDS = {"players": ("player1", "player2"), "location": ("x", "y")}


def build_typed_plays(
    actions: DataFrame, participants: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Build plays from the two raw feeds. Each row has nine detail structs, at most one of which is non-null.

    With `strict`, an unparseable score or a duplicate event number in the participant feed fails the job.
    """
    return build_events(actions, participants, strict=strict).select(
        "game_id",
        "seq",
        action_key(col("game_id"), col("action_number")).alias("action_id"),
        "team_id",
        "period",
        "mins_remaining",
        "type",
        "points",
        "description",
        *build_detail_columns(),
    )


def _filter_requested_game_rows(decoded_df: DataFrame) -> DataFrame:
    """Keep the decoded rows whose `game_id` matches the requested game."""
    matching_df = decoded_df.filter(col("game_id") == col("fetched_for"))
    # All rows of a game come from one JSON document, so they fit in one task and need no size check.
    return mark_oversized_games(
        matching_df.drop("game_id").withColumnRenamed("fetched_for", "game_id"), []
    )


def decode_feeds(
    actions: DataFrame, participants: DataFrame, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Decode the two raw feeds. Each input has `game_id`, `fetched_at` and `body`, with at most one row per game."""
    response_columns = col("game_id").alias("fetched_for"), "fetched_at", "body"
    action_rows = actions_decode(
        actions.select(*response_columns), ACTION_COLUMNS, strict=strict
    )
    participant_rows = result_set_decode(
        participants.select(*response_columns), PARTICIPANT_COLUMNS, strict=strict
    )
    return _filter_requested_game_rows(action_rows), _filter_requested_game_rows(
        participant_rows
    )


def build_plays_from_responses(
    responses: DataFrame, game_ids: DataFrame | None = None, *, strict: bool = False
) -> DataFrame:
    """Build plays from the latest responses for all stored games, or those in the `game_id` column of `game_ids`."""
    actions, participants = (
        get_game_responses(responses, endpoint, game_ids)
        for endpoint in (ACTIONS, PARTICIPANTS)
    )
    return build_typed_plays(
        *decode_feeds(actions, participants, strict=strict), strict=strict
    )


def flatten_plays(plays: DataFrame) -> DataFrame:
    """Flatten the detail structs into top-level columns such as `shot_by`, for tools that cannot read structs."""
    columns = []
    for field in plays.schema:
        if not isinstance(field.dataType, StructType):
            columns.append(col(field.name))
            continue
        for subfield in field.dataType.names:
            value = col(field.name)[subfield]
            if subfield in _PAIR_FIELDS:
                columns += [
                    get(value, i).alias(f"{field.name}_{suffix}")
                    for i, suffix in enumerate(_PAIR_FIELDS[subfield])
                ]
            else:
                columns.append(value.alias(f"{field.name}_{subfield}"))
    return plays.select(*columns)
