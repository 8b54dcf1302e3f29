"""Factories for test input rows. All names, games and responses are synthetic."""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playframe.sources.requests import ACTIONS, PARTICIPANTS
from playframe.sources.schemas import ACTION_FIELDS, TABLE_SCHEMAS

Row = dict[str, Any]


def fetch_time(hours: float) -> datetime:
    """Return a fetch timestamp `hours` after midnight on a date when many time zones start daylight saving time."""
    return datetime(2025, 3, 9) + timedelta(hours=hours)


def _to_arrow_table(name: str, rows: Iterable[Row]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(
        [{"fetched_at": fetch_time(0), **row} for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame for the named input table. Omitted columns are null, except `fetched_at`, which has a default."""
    return spark.createDataFrame(_to_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Append one Parquet file to each input table in `data_dir`. The file is empty unless rows are provided."""
    for name in TABLE_SCHEMAS:
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])),
            data_dir / f"{name}.parquet" / f"{uuid.uuid4()}.parquet",
        )
    return str(data_dir)


def make_rows(columns: str, *values: Sequence) -> list[Row]:
    """Build row dicts from space-separated column names and tuples of values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_log_row(
    game_id: str, matchup: str, wl: str | None, hour: float = 0, **others: Any
) -> Row:
    defaults = {
        "season_id": "22024",
        "game_date": "2024-11-01",
        "fetched_at": fetch_time(hour),
    }
    return {"game_id": game_id, "matchup": matchup, "wl": wl, **defaults, **others}


def make_response(
    endpoint: str, request_key: str, body: str | None, hour: float = 0
) -> Row:
    return {
        "endpoint": endpoint,
        "request_key": request_key,
        "fetched_at": fetch_time(hour),
        "body": body,
    }


def make_result_set(headers: Sequence[str], *rows: Sequence) -> str:
    return json.dumps({"resultSets": [{"headers": headers, "rowSet": rows}]})


def make_result_set_from_dicts(
    rows: Sequence[Mapping[str, Any]], columns: Sequence[str]
) -> str:
    return make_result_set(
        [name.upper() for name in columns],
        *([row.get(name) for name in columns] for row in rows),
    )


def make_action_document(game_id: str, actions: Iterable[Mapping[str, Any]]) -> str:
    api_actions = [
        {ACTION_FIELDS[name]: row[name] for name in row if name in ACTION_FIELDS}
        for row in actions
    ]
    return json.dumps(
        {"game": {"gameId": game_id, "actions": api_actions}}, ensure_ascii=False
    )


def make_game_request_key(game_id: str) -> str:
    return f"EndPeriod=0&GameID={game_id}&StartPeriod=0"


def make_shots_response(game_id: str, num_shots: int, hour: float = 0) -> Row:
    """Build an actions response with an opening score and `num_shots` made two-point shots, numbered from 1."""
    actions = [{"action_number": 0, "score_home": "0", "score_away": "0"}]
    actions += [
        {"action_number": n, "action_type": "Made Shot", "score_home": str(2 * n)}
        for n in range(1, num_shots + 1)
    ]
    return make_response(
        ACTIONS,
        make_game_request_key(game_id),
        make_action_document(game_id, actions),
        hour,
    )


def make_shooter_response(game_id: str, player_id: int, hour: float = 0) -> Row:
    """Build a participants response that attributes action number 1 to the given player."""
    body = make_result_set(
        ["GAME_ID", "EVENTNUM", "PLAYER1_ID"], [game_id, 1, player_id]
    )
    return make_response(PARTICIPANTS, make_game_request_key(game_id), body, hour)
