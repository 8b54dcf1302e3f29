"""Export the responses table to flat feed tables, so that the JSON is parsed only once."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from playframe.operators.columns import alias_columns
from playframe.plans.plays import decode_feeds
from playframe.sources.feeds import raw_games, raw_players
from playframe.sources.requests import ACTIONS, PARTICIPANTS
from playframe.sources.responses import get_game_responses
from playframe.sources.schemas import TABLE_SCHEMAS
from playframe.storage.parquet import write_table


def export_archive(responses: DataFrame, data_dir: str) -> DataFrame:
    """Write the latest responses as four raw feed tables and return each table's row count and last fetch time.

    Values are not cleaned. Rows with a null game or player ID, or for a game that was not requested, are dropped.
    """
    actions, participants = decode_feeds(
        get_game_responses(responses, ACTIONS),
        get_game_responses(responses, PARTICIPANTS),
    )
    feeds = {
        "game_log": raw_games(responses).dropna(subset=["game_id"]),
        "play_actions": actions,
        "play_participants": participants,
        "player_records": raw_players(responses).dropna(subset=["person_id"]),
    }
    summaries = []
    for name, df in feeds.items():
        written_df = write_table(
            df.select(StructType.fromDDL(TABLE_SCHEMAS[name]).names),
            f"{data_dir}/{name}.parquet",
        )
        aggregates = alias_columns(
            table_name=lit(name),
            row_count=count("*"),
            last_fetched_at=F.max("fetched_at"),
        )
        summaries.append(written_df.agg(*aggregates))
    return reduce(DataFrame.union, summaries)
