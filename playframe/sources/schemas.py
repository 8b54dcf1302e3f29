"""Column definitions for the four feeds and schemas for the input tables."""

import re

GAME_LOG_COLUMNS = {
    "season_id": "string",
    "game_id": "string",
    "team_id": "bigint",
    "game_date": "string",
    "matchup": "string",
    "wl": "string",
    "pts": "bigint",
}

ACTION_COLUMNS = {
    "action_number": "bigint",
    "clock": "string",
    "period": "bigint",
    "team_id": "bigint",
    "person_id": "bigint",
    "action_type": "string",
    "sub_type": "string",
    "description": "string",
    "score_home": "string",
    "score_away": "string",
    "x_legacy": "bigint",
    "y_legacy": "bigint",
    "shot_value": "bigint",
}

# Map each column name to its camelCase field name in the action JSON documents.
ACTION_FIELDS = {
    name: re.sub("_(.)", lambda match: match[1].upper(), name)
    for name in ACTION_COLUMNS
}

PARTICIPANT_COLUMNS = {
    "game_id": "string",
    "eventnum": "bigint",
    "player1_id": "bigint",
    "player1_team_id": "bigint",
    "player2_id": "bigint",
    "player2_team_id": "bigint",
    "player3_id": "bigint",
    "player3_team_id": "bigint",
}

PLAYER_COLUMNS = {
    "person_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "school": "string",
    "birthdate": "string",
    "country": "string",
    "height": "string",
    "weight": "string",
    "position": "string",
    "from_year": "bigint",
    "to_year": "bigint",
    "draft_year": "string",
    "draft_number": "string",
    "nba_flag": "string",
}


def build_ddl(**columns: str) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


TABLE_SCHEMAS = {
    "responses": build_ddl(
        endpoint="string",
        request_key="string",
        fetched_at="timestamp_ntz",
        body="string",
    ),
    "api_requests": build_ddl(
        request_id="bigint",
        endpoint="string",
        params="array<struct<name: string, value: string>>",
        requested_at="timestamp_ntz",
    ),
    "game_log": build_ddl(**GAME_LOG_COLUMNS, fetched_at="timestamp_ntz"),
    "play_actions": build_ddl(
        game_id="string", seq="int", **ACTION_COLUMNS, fetched_at="timestamp_ntz"
    ),
    "play_participants": build_ddl(
        **PARTICIPANT_COLUMNS, seq="int", fetched_at="timestamp_ntz"
    ),
    "player_records": build_ddl(**PLAYER_COLUMNS, fetched_at="timestamp_ntz"),
    "team_list": build_ddl(id="bigint", abbreviation="string", full_name="string"),
    "player_list": build_ddl(id="bigint", full_name="string", is_active="boolean"),
}
