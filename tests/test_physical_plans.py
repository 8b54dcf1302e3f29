"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id

from playframe.catalog import JOBS
from playframe.operators.skew import MAX_GROUP_ROWS
from playframe.plans.games import get_completed_games, latest_games
from playframe.plans.plays import build_plays_from_responses, build_typed_plays
from playframe.plans.timeline import build_timeline
from playframe.sources.tables import read_feeds, read_table
from tests.support import settings

# The JVM does not JIT-compile methods larger than this; they run interpreted, which is much slower.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(
        spark, {**large_table_conf, "spark.sql.maxMetadataStringLength": 1000}
    ):
        yield capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_plays_shuffle_each_feed_once_and_stay_under_jit_limit(
    spark, small_dir, explain
):
    archive_plays_df = build_typed_plays(*read_feeds(spark, small_dir))
    for plays_df in (
        archive_plays_df,
        build_plays_from_responses(read_table(spark, small_dir, "responses")),
    ):
        assert count_shuffles(explain(plays_df)) == 2
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(plays_df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("possessions", 1),
        ("game_flow", 1),
        ("player_box_scores", 2),
        ("foul_trouble", 2),
        ("feed_revisions", 1),
    ],
)
def test_per_game_operations_add_no_shuffle(spark, small_dir, explain, name, expected):
    plan = explain(JOBS[name](spark, small_dir))
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["raw_games", "raw_plays_v3"])
def test_response_bodies_are_validated_once_parsed_once_and_partially_deduplicated_before_shuffle(
    spark, small_dir, explain, name
):
    plan = explain(JOBS[name](spark, small_dir))
    after_shuffle, before_shuffle = plan.split("FileScan")[0].split("- Exchange ")
    envelope_parses = re.findall(
        r"from_json\(StructField\((?:resultSets|game),", after_shuffle
    )
    assert (before_shuffle.count("from_json("), len(envelope_parses)) == (1, 1)
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert re.search(r"PushedFilters: \[.*EqualTo\(endpoint", plan)


def test_scan_prunes_unused_columns(spark, small_dir, explain):
    read_schema = re.search(
        "ReadSchema: struct<(.*)>", explain(JOBS["score_timeline"](spark, small_dir))
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "game_id",
        "seq",
        "score_home",
        "score_away",
    ]


def test_latest_games_avoid_full_sort_and_push_down_key_filter(
    spark, small_dir, explain
):
    latest_games_df = latest_games(
        get_completed_games(read_table(spark, small_dir, "game_log")), 30
    )
    assert "TakeOrderedAndProject" in explain(latest_games_df)
    plan = explain(
        build_plays_from_responses(
            read_table(spark, small_dir, "responses"), latest_games_df
        )
    )
    assert plan.count("In(request_key") == 2


@pytest.mark.parametrize(
    "name", ["plays_build", "raw_plays_v2", "raw_plays_v3", "raw_players"]
)
def test_large_id_set_filters_responses_before_validation_and_shuffle(
    spark, small_dir, explain, name
):
    ids_df = spark.range(5_000).selectExpr("string(id) AS game_id", "id AS player_id")
    if name == "plays_build":
        plan = explain(
            build_plays_from_responses(
                read_table(spark, small_dir, "responses"), ids_df
            )
        )
    else:
        plan = explain(
            JOBS[name](
                spark,
                small_dir,
                **{"player_ids" if name == "raw_players" else "game_ids": ids_df},
            )
        )
    join_subplans = re.findall(
        r"(?s)BroadcastHashJoin[^\n]*(.*?responses\.parquet)", plan
    )
    assert len(join_subplans) == plan.count("responses.parquet") > 0
    assert not re.search("from_json|Exchange", "".join(join_subplans))


@pytest.mark.parametrize(
    ("name", "expected"), [("player_plus_minus", 3), ("player_on_off", 5)]
)
def test_time_on_court_and_score_share_single_actions_scan(
    spark, small_dir, explain, name, expected
):
    plan = explain(JOBS[name](spark, small_dir))
    assert (count_shuffles(plan), plan.count("play_actions.parquet")) == (expected, 1)


def test_skewed_game_is_distributed_across_partitions(spark, explain):
    actions_df = spark.range(30_000).selectExpr(
        "if(id < 20000, 'long', string(id % 100)) AS game_id",
        "int(id) AS seq",
        *(
            f"string(id) AS {name}"
            for name in (
                "score_home",
                "score_away",
                "clock",
                "action_type",
                "description",
            )
        ),
    )
    with settings(spark, {MAX_GROUP_ROWS: 1000}):
        partition_counts_df = (
            build_timeline(actions_df)
            .groupBy(spark_partition_id())
            .agg(count_if(col("points") >= 0))
        )
        assert max(row_count for _, row_count in partition_counts_df.collect()) < 6_000
