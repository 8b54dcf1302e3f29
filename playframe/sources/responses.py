"""Filter and deduplicate stored responses.

A request may have been fetched many times, and a fetch may be stored more than once. The latest fetch
with a valid body is used, so a refetch corrects the data and an invalid refetch is ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from playframe.functions.documents import is_valid_body
from playframe.operators.ranking import get_first_per_key, get_latest_per_key
from playframe.operators.skew import Lookup
from playframe.sources.requests import (
    FETCH_KEY_COLUMNS,
    REQUEST_KEY_COLUMNS,
    game_key,
    requested_game,
)

# Up to this many request keys are pushed down as a Parquet filter, applied before any body is read.
_MAX_PUSHDOWN_KEYS = 200


def filter_by_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the responses for one endpoint. Partition pruning applies if the store is partitioned by endpoint."""
    return responses.filter(col("endpoint") == endpoint)


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses whose body is valid, non-null JSON."""
    return responses.filter(is_valid_body(col("body")))


def deduplicate_fetches(responses: DataFrame) -> DataFrame:
    """Keep one row per fetch. Rows with the same request and fetch time are duplicates, so bodies are not compared."""
    return get_first_per_key(responses, FETCH_KEY_COLUMNS, "fetched_at")


def get_latest_responses(
    responses: DataFrame, keys: Sequence[str] = tuple(REQUEST_KEY_COLUMNS)
) -> DataFrame:
    """Return the latest valid response for each request."""
    return get_latest_per_key(filter_valid_responses(responses), keys)


def _get_latest_responses_by_key(
    fetches: DataFrame, key: str, request_keys: DataFrame | None
) -> DataFrame:
    if request_keys is None:
        return get_latest_responses(fetches, [key])
    key_lookup = Lookup.of(
        request_keys.dropna().distinct().withColumn("is_wanted", lit(True))
    )
    if key_lookup.size <= _MAX_PUSHDOWN_KEYS:
        pushdown_keys = [row.request_key for row in key_lookup.table.collect()]
        return get_latest_responses(
            fetches.filter(col("request_key").isin(pushdown_keys)), [key]
        )
    matched_fetches = key_lookup.join(
        fetches, request_keys.columns, spread_by=["fetched_at"]
    )
    # Make the body depend on the lookup side so that Spark cannot push the validity filter below the join.
    body = when(col("is_wanted"), col("body"))
    return get_latest_responses(
        matched_fetches.withColumn("body", body).drop("is_wanted"), [key]
    )


def get_endpoint_responses(
    responses: DataFrame, endpoint: str, request_keys: DataFrame | None = None
) -> DataFrame:
    """Return `request_key`, `fetched_at` and `body` of an endpoint's latest valid responses, optionally filtered by `request_keys`."""
    return _get_latest_responses_by_key(
        filter_by_endpoint(responses, endpoint).drop("endpoint"),
        "request_key",
        request_keys,
    )


def get_game_responses(
    responses: DataFrame, endpoint: str, game_ids: DataFrame | None = None
) -> DataFrame:
    """Return `game_id`, `fetched_at` and `body` of an endpoint's latest valid response per game, optionally filtered by `game_ids`.

    The result is partitioned by game, so rows decoded from it do not need a second shuffle.
    """
    fetches = filter_by_endpoint(responses, endpoint).withColumn(
        "game_id", requested_game(col("request_key"))
    )
    if game_ids is not None:
        game_ids = game_ids.select(
            "game_id", game_key(col("game_id")).alias("request_key")
        )
    latest_responses = _get_latest_responses_by_key(
        fetches.filter(col("game_id").isNotNull()), "game_id", game_ids
    )
    return latest_responses.select("game_id", "fetched_at", "body")
