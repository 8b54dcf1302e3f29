"""Jobs that demonstrate each step of decoding stored responses into raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from playframe.functions.documents import (
    body_bytes,
    parse_first_headers,
    may_contain_result_set,
)
from playframe.functions.text import snake_case
from playframe.operators.columns import rename_project
from playframe.plans.games import get_game_seasons
from playframe.rules.effects import build_value_mapping
from playframe.sources import decode, requests, responses
from playframe.sources.requests import ACTIONS, FETCH_KEY_COLUMNS
from playframe.sources.schemas import ACTION_COLUMNS
from playframe.sources.tables import read_table


def _read_valid_fetches(
    spark: SparkSession, data_dir: str, *, with_result_set: bool
) -> DataFrame:
    condition = (
        may_contain_result_set(col("body"))
        if with_result_set
        else col("endpoint") == ACTIONS
    )
    return responses.deduplicate_fetches(
        responses.filter_valid_responses(
            read_table(spark, data_dir, "responses").filter(condition)
        )
    )


def response_scan(
    spark: SparkSession, data_dir: str, *, endpoint: str = ACTIONS
) -> DataFrame:
    """List the stored responses for one endpoint, with their body sizes."""
    endpoint_responses = responses.filter_by_endpoint(
        read_table(spark, data_dir, "responses"), endpoint
    )
    return rename_project(
        endpoint_responses, *FETCH_KEY_COLUMNS, body_bytes=body_bytes(col("body"))
    )


def valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored responses whose body is valid, non-null JSON."""
    valid_df = responses.filter_valid_responses(
        read_table(spark, data_dir, "responses")
    )
    return rename_project(
        valid_df, *FETCH_KEY_COLUMNS, body_bytes=body_bytes(col("body"))
    )


def season_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular season and postseason request keys for refetching each archived season."""
    return requests.build_season_keys(
        get_game_seasons(read_table(spark, data_dir, "game_log"))
        .select("season")
        .distinct()
    )


def result_set_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the game, team and player IDs of every result set row, including superseded fetches."""
    id_schema = {"game_id": "string", "team_id": "bigint", "person_id": "bigint"}
    return decode.result_set_decode(
        _read_valid_fetches(spark, data_dir, with_result_set=True), id_schema
    )


def actions_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every action document, including superseded fetches."""
    documents = _read_valid_fetches(spark, data_dir, with_result_set=False).drop(
        "endpoint"
    )
    return decode.actions_decode(documents, ACTION_COLUMNS)


def snake_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each endpoint's headers to their snake_case column names."""
    fetches = _read_valid_fetches(spark, data_dir, with_result_set=True)
    headers = fetches.select(
        "endpoint", explode(parse_first_headers(col("body"))).alias("header")
    )
    return build_value_mapping(
        headers, "endpoint", "header", column_name=snake_case(col("header"))
    )
