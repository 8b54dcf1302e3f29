"""Resolve logged API calls against stored responses, simulating a cache.

Clients repeatedly request the current season's list, which skews the join key, so the joins are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    sha2,
    when,
)

from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.skew import salted_join
from playframe.sources.requests import (
    FETCH_KEY_COLUMNS,
    REQUEST_KEY_COLUMNS,
    build_request_key,
)
from playframe.sources.responses import get_latest_responses, filter_valid_responses


def add_request_key(calls: DataFrame) -> DataFrame:
    """Replace the `params` column with the `request_key` built from it."""
    return calls.withColumn("request_key", build_request_key(col("params"))).drop(
        "params"
    )


def resolve_calls(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each call to the `fetched_at` and `body` of its latest valid response, dropping unmatched calls."""
    return salted_join(
        add_request_key(calls),
        get_latest_responses(responses),
        REQUEST_KEY_COLUMNS,
        spread_by=["request_id"],
    )


def resolve_digests(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Like `resolve_calls`, but return the body's SHA-256, computed up front to avoid shuffling bodies."""
    digests = rename_project(
        filter_valid_responses(responses),
        *FETCH_KEY_COLUMNS,
        body_sha256=sha2("body", 256)
    )
    latest_digests = digests.groupBy(*REQUEST_KEY_COLUMNS).agg(
        *alias_columns(
            fetched_at=F.max("fetched_at"),
            body_sha256=max_by("body_sha256", "fetched_at"),
        )
    )
    return salted_join(
        add_request_key(calls),
        latest_digests,
        REQUEST_KEY_COLUMNS,
        spread_by=["request_id"],
    )


def compute_hit_rates(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute cache hit rates per day and endpoint. A call is a hit if a valid response was already stored."""
    first_fetches = (
        filter_valid_responses(responses)
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(F.min("fetched_at").alias("available_at"))
    )
    is_hit = coalesce(col("available_at") <= col("requested_at"), lit(False))
    return (
        salted_join(
            add_request_key(calls),
            first_fetches,
            REQUEST_KEY_COLUMNS,
            "left",
            spread_by=["request_id"],
        )
        .groupBy(col("requested_at").cast("date").alias("day"), "endpoint")
        .agg(
            count("*").alias("calls"),
            count_if(is_hit).alias("hits"),
            count_distinct(when(~is_hit, col("request_key"))).alias("missed_keys"),
        )
        .withColumn("hit_rate", col("hits") / col("calls"))
    )
