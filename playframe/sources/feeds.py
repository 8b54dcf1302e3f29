"""Decode the four feeds into raw rows, using the latest valid response for each request.

Every function returns `request_key`, `fetched_at`, `seq` and the feed's declared columns, with values
uncleaned. With `all_columns`, a schema inference pass finds every column in any payload and its widest
type. With `strict`, valid JSON without the feed's envelope fails the job instead of producing no rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.sources.decode import actions_decode, result_set_decode
from playframe.sources.inference import (
    PayloadColumn,
    infer_action_columns,
    infer_result_set_columns,
)
from playframe.sources.requests import (
    ACTIONS,
    FIRST_YEAR,
    LAST_YEAR,
    PARTICIPANTS,
    PROFILES,
    SEASON_LISTS,
    game_key,
    player_key,
    requested_season,
)
from playframe.sources.responses import get_endpoint_responses
from playframe.sources.schemas import (
    ACTION_COLUMNS,
    GAME_LOG_COLUMNS,
    PARTICIPANT_COLUMNS,
    PLAYER_COLUMNS,
)

_PLAY_ENDPOINTS = {2: PARTICIPANTS, 3: ACTIONS}
_RESERVED_COLUMNS = ("request_key", "fetched_at", "seq")


def _extend_schema(
    declared_schema: Mapping[str, str],
    inferred_cols: Sequence[PayloadColumn],
    *excluded_names: str,
) -> dict[str, str]:
    return {
        **declared_schema,
        **{
            col.name: col.type
            for col in inferred_cols
            if col.name not in (*_RESERVED_COLUMNS, *excluded_names)
        },
    }


def _decode_result_set_feed(
    responses: DataFrame,
    declared_schema: Mapping[str, str],
    all_columns: bool,
    strict: bool,
) -> DataFrame:
    inferred_cols = infer_result_set_columns(responses) if all_columns else []
    return result_set_decode(
        responses, _extend_schema(declared_schema, inferred_cols), strict=strict
    )


def raw_games(
    responses: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    *,
    all_columns: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Decode all pages of the team game log for seasons starting in an inclusive range of years."""
    season_responses = responses.filter(
        requested_season(F.col("request_key")).between(first_year, last_year)
    )
    return _decode_result_set_feed(
        get_endpoint_responses(season_responses, SEASON_LISTS),
        GAME_LOG_COLUMNS,
        all_columns,
        strict,
    )


def decode_raw_plays(
    responses: DataFrame,
    game_ids: DataFrame | None = None,
    *,
    version: int = 3,
    all_columns: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Decode actions (`version` 3) or participants (2), optionally filtered by the `game_id` column of `game_ids`."""
    if version not in _PLAY_ENDPOINTS:
        raise ValueError(f"The play-by-play feed has versions 2 and 3, not {version!r}")
    request_keys = (
        None
        if game_ids is None
        else game_ids.select(game_key(F.col("game_id")).alias("request_key"))
    )
    latest_responses = get_endpoint_responses(
        responses, _PLAY_ENDPOINTS[version], request_keys
    )
    if version == 2:
        return _decode_result_set_feed(
            latest_responses, PARTICIPANT_COLUMNS, all_columns, strict
        )
    inferred_cols = infer_action_columns(latest_responses) if all_columns else []
    columns = _extend_schema(ACTION_COLUMNS, inferred_cols, "game_id")
    spellings = {col.name: col.spellings for col in inferred_cols}
    return actions_decode(latest_responses, columns, strict=strict, spellings=spellings)


def raw_players(
    responses: DataFrame,
    player_ids: DataFrame | None = None,
    *,
    all_columns: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Decode player records, optionally filtered by the `player_id` column of `player_ids`."""
    request_keys = None
    if player_ids is not None:
        request_keys = player_ids.select(
            player_key(F.col("player_id")).alias("request_key")
        )
    return _decode_result_set_feed(
        get_endpoint_responses(responses, PROFILES, request_keys),
        PLAYER_COLUMNS,
        all_columns,
        strict,
    )
