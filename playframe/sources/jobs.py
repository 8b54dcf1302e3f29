"""Jobs that read, validate and maintain stored responses and the static lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower

from playframe.operators import unions
from playframe.operators.columns import alias_columns, rename_project
from playframe.sources import calls, dimensions, feeds
from playframe.sources.decode import result_set_decode
from playframe.sources.inference import infer_header_types
from playframe.sources.positional import union_result_sets_by_position
from playframe.sources.requests import (
    FETCH_KEY_COLUMNS,
    FIRST_YEAR,
    LAST_YEAR,
    PROFILES,
    SEASON_LISTS,
)
from playframe.sources.responses import get_endpoint_responses
from playframe.sources.schemas import GAME_LOG_COLUMNS
from playframe.sources.store import ResponseStore
from playframe.sources.tables import Ids, read_ids, read_table
from playframe.sources.validation import quarantine_responses
from playframe.storage.folders import new_scratch_path
from playframe.storage.parquet import write_table

# Season list columns that are not in the archived game log.
_UNARCHIVED_COLUMNS = {"team_name": "string", "fg_pct": "double", "reb": "bigint"}


def raw_games(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    all_columns: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Decode the stored season lists for a range of years into one raw game log."""
    responses = read_table(spark, data_dir, "responses")
    games = feeds.raw_games(
        responses, first_year, last_year, all_columns=all_columns, strict=strict
    )
    return games.drop("fetched_at")


def raw_plays_v2(
    spark: SparkSession,
    data_dir: str,
    *,
    game_ids: Ids = None,
    all_columns: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Decode stored participant feeds into raw rows, optionally filtered by the `game_ids` table."""
    responses = read_table(spark, data_dir, "responses")
    game_ids_df = read_ids(spark, game_ids)
    return feeds.decode_raw_plays(
        responses, game_ids_df, version=2, all_columns=all_columns, strict=strict
    ).drop("fetched_at")


def raw_plays_v3(
    spark: SparkSession,
    data_dir: str,
    *,
    game_ids: Ids = None,
    all_columns: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Decode stored action documents into raw rows, optionally filtered by the `game_ids` table."""
    responses = read_table(spark, data_dir, "responses")
    game_ids_df = read_ids(spark, game_ids)
    return feeds.decode_raw_plays(
        responses, game_ids_df, version=3, all_columns=all_columns, strict=strict
    ).drop("fetched_at")


def raw_players(
    spark: SparkSession,
    data_dir: str,
    *,
    player_ids: Ids = None,
    all_columns: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Decode stored profiles into raw player records, optionally filtered by the `player_ids` table."""
    responses = read_table(spark, data_dir, "responses")
    player_ids_df = read_ids(spark, player_ids)
    return feeds.raw_players(
        responses, player_ids_df, all_columns=all_columns, strict=strict
    ).drop("fetched_at")


def response_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append responses to a store, skipping existing ones, and return its fetch count and time range per endpoint."""
    store = ResponseStore(spark, output or new_scratch_path(spark, "responses"))
    store.append(read_table(spark, data_dir, "responses"))
    aggregates = alias_columns(
        fetches=count("*"),
        first_fetched_at=F.min("fetched_at"),
        last_fetched_at=F.max("fetched_at"),
    )
    return store.read().groupBy("endpoint").agg(*aggregates)


def response_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Assign each fetch a validation status, and write accepted and quarantined fetches separately."""
    validated_df = quarantine_responses(
        read_table(spark, data_dir, "responses"), output
    )
    return validated_df.select(*FETCH_KEY_COLUMNS, "status", "row_count")


def response_compaction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a store with only the latest valid response per request, and report what was dropped."""
    store = ResponseStore(spark, output or new_scratch_path(spark, "responses"))
    return store.compact(read_table(spark, data_dir, "responses"))


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged API call to its latest valid stored response."""
    api_requests = read_table(spark, data_dir, "api_requests")
    responses = read_table(spark, data_dir, "responses")
    return calls.resolve_digests(api_requests, responses).select(
        "request_id", *FETCH_KEY_COLUMNS, "body_sha256"
    )


def cache_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cache hit rates per day and endpoint."""
    api_requests = read_table(spark, data_dir, "api_requests")
    responses = read_table(spark, data_dir, "responses")
    return calls.compute_hit_rates(api_requests, responses)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and type of every result set column, using all of its values."""
    return infer_header_types(read_table(spark, data_dir, "responses"))


def union_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived game log and the stored season lists by column name."""
    latest_responses = get_endpoint_responses(
        read_table(spark, data_dir, "responses"), SEASON_LISTS
    )
    dfs_by_origin = {
        "archive": read_table(spark, data_dir, "game_log"),
        "store": result_set_decode(
            latest_responses, GAME_LOG_COLUMNS | _UNARCHIVED_COLUMNS, name_of=lower
        ),
    }
    unioned_df = unions.union_relaxed(
        [df.withColumn("origin", lit(origin)) for origin, df in dfs_by_origin.items()]
    )
    game_log_cols = (
        "game_id",
        "season_id",
        "team_id",
        "game_date",
        "matchup",
        "wl",
        "pts",
    )
    return unioned_df.select("origin", *game_log_cols, *_UNARCHIVED_COLUMNS)


def union_positional(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Union stored profiles by position using the first profile's header, and flag rows whose header differs."""
    union_result = union_result_sets_by_position(
        get_endpoint_responses(read_table(spark, data_dir, "responses"), PROFILES),
        output,
    )
    profile_cols = {
        name: union_result.cell(name.upper())
        for name in ("person_id", "first_name", "last_name")
    }
    return rename_project(
        union_result.stacked,
        "request_key",
        "seq",
        **profile_cols,
        same_header="same_header",
    )


def team_dimension(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the team dimension, including each team's game count and alternate codes from the game log."""
    teams = read_table(spark, data_dir, "team_list")
    game_log = read_table(spark, data_dir, "game_log")
    return write_table(dimensions.build_team_dimension(teams, game_log), output)


def player_dimension(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the player dimension, including the fetch time of each player's latest archived profile."""
    players = read_table(spark, data_dir, "player_list")
    player_records = read_table(spark, data_dir, "player_records")
    return write_table(
        dimensions.build_player_dimension(players, player_records), output
    )
