"""Plan the requests for a full load and find those still missing from the response store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, explode, lit

from playframe.functions.documents import is_valid_body
from playframe.functions.games import has_play_by_play
from playframe.functions.numbers import or_zero
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.skew import salted_join
from playframe.plans.games import get_completed_games
from playframe.sources import requests
from playframe.sources.calls import add_request_key
from playframe.sources.feeds import raw_games
from playframe.sources.requests import (
    FETCH_KEY_COLUMNS,
    FIRST_YEAR,
    LAST_YEAR,
    REQUEST_KEY_COLUMNS,
)
from playframe.sources.responses import get_latest_responses
from playframe.sources.validation import classify_responses
from playframe.storage.parquet import materialize


def plan_requests(
    responses: DataFrame,
    player_ids: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the distinct season list, game feed and profile requests for a full load, with their `kind`.

    Games are discovered from the season lists stored so far, so the plan grows as more lists are fetched.
    """
    years = requests.build_season_range(responses.sparkSession, first_year, last_year)
    season_requests = requests.build_season_keys(years).withColumn(
        "endpoint", lit(requests.SEASON_LISTS)
    )

    completed_games = get_completed_games(raw_games(responses, first_year, last_year))
    game_requests = rename_project(
        completed_games.filter(has_play_by_play(col("season")))
        .select("game_id")
        .dropna()
        .distinct(),
        endpoint=explode(lit([requests.PARTICIPANTS, requests.ACTIONS])),
        request_key=requests.game_key(col("game_id")),
        kind=lit("game"),
    )
    player_requests = rename_project(
        player_ids.select("player_id").dropna().distinct(),
        endpoint=lit(requests.PROFILES),
        request_key=requests.player_key(col("player_id")),
        kind=lit("player"),
    )
    return (
        season_requests.select(*REQUEST_KEY_COLUMNS, "kind")
        .unionByName(game_requests)
        .unionByName(player_requests)
    )


def find_pending_requests(
    planned_requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the planned requests that have no valid response, with their failure count and last failure time."""
    fetch_stats = (
        rename_project(responses, *FETCH_KEY_COLUMNS, valid=is_valid_body(col("body")))
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            *alias_columns(
                answered=bool_or("valid"),
                tries=count_distinct("fetched_at"),
                last=F.max("fetched_at"),
            )
        )
    )
    pending = planned_requests.join(fetch_stats, REQUEST_KEY_COLUMNS, "left").filter(
        ~col("answered").eqNullSafe(True)
    )
    return rename_project(
        pending,
        *REQUEST_KEY_COLUMNS,
        failed_fetches=or_zero("tries"),
        last_failed_at="last"
    )


def find_empty_responses(responses: DataFrame, calls: DataFrame) -> DataFrame:
    """Return requests whose latest response is valid JSON with no rows, and the number of calls it has served.

    An error message or an empty list counts as a valid response, so these requests are never pending.
    """
    classified = materialize(
        classify_responses(get_latest_responses(responses)).select(
            *FETCH_KEY_COLUMNS, "status"
        )
    )
    empty_responses = classified.filter(col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )
    call_counts = (
        salted_join(
            add_request_key(calls),
            empty_responses,
            REQUEST_KEY_COLUMNS,
            spread_by=["request_id"],
        )
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(count_if(col("requested_at") >= col("fetched_at")).alias("calls_served"))
    )
    return empty_responses.join(call_counts, REQUEST_KEY_COLUMNS, "left").fillna(
        {"calls_served": 0}
    )
