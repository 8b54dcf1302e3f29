"""Tests that each job with a SQL definition matches its reference query on sample, messy and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from playframe.catalog import JOBS
from playframe.definitions import build_definition_query, has_sql_definition
from playframe.operators.skew import MAX_GROUP_ROWS
from tests.support import assert_matches_reference, get_reference_rows

# Data directory fixture and Spark session config for each scenario.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "messy": (
        "messy_dir",
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": 3,
        },
    ),
    "long_games": (
        "messy_dir",
        {MAX_GROUP_ROWS: 180, "spark.sql.shuffle.partitions": 2},
    ),
    "hot_keys": ("messy_dir", {MAX_GROUP_ROWS: 3, "spark.sql.shuffle.partitions": 2}),
    "empty": ("empty_dir", {"spark.sql.shuffle.partitions": 2}),
}

JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]
PLAY_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if "FROM play_" in build_definition_query(name)
    and "responses" not in build_definition_query(name)
]
OTHER_GROUPED_JOBS = [
    "cache_hit_rates",
    "feed_revisions",
    "player_profile_history",
    "player_team_spells",
    "resolve_requests",
    "result_corrections",
    "team_form",
    "win_streaks",
]

CASES = [
    *((situation, name) for situation in ("sample", "messy") for name in JOBS_WITH_SQL),
    *(("long_games", name) for name in PLAY_JOBS),
    *(("hot_keys", name) for name in OTHER_GROUPED_JOBS),
    *(("empty", name) for name in JOBS),
]


def check(spark: SparkSession, settings: dict, data_dir: str, name: str) -> None:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result = JOBS[name](session, data_dir)
    if has_sql_definition(name):
        assert_matches_reference(result, data_dir, name)
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def outcomes(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since query planning dominates the runtime at this data size."""
    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if "outcomes" in item.fixturenames:
            situation = item.callspec.params["situation"]
            name = item.callspec.params["name"]
            data_fixture, settings = SCENARIOS[situation]
            futures[situation, name] = pool.submit(
                check, spark, settings, request.getfixturevalue(data_fixture), name
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("situation", "name"), CASES)
def test_job_matches_sql_definition(outcomes, situation, name):
    outcomes[situation, name].result()


def test_every_reference_query_returns_rows_on_messy_data(messy_dir):
    assert [
        name for name in JOBS_WITH_SQL if not get_reference_rows(messy_dir, name)
    ] == []
