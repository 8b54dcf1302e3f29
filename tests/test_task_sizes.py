"""Tests that plays per task stay bounded as a feed grows, even when the session has few shuffle partitions."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from playframe.catalog import JOBS
from playframe.operators.ordered import running_count
from playframe.operators.per_game import (
    PLAYS_PER_TASK,
    drop_copies,
    build_game_ordering,
    profile_feed,
    union_by_game,
)
from playframe.operators.skew import MAX_GROUP_ROWS
from playframe.plans.timeline import attach_participants, participant_slots
from playframe.storage import parquet
from tests.support import assert_matches_reference, settings, collect_tuples


def make_synthetic_feed(spark, num_plays: int) -> DataFrame:
    """Build a feed with ten plays per game, each with an event number and three player IDs."""
    id_exprs = (
        f"id % 10 AS {name}"
        for name in ("eventnum", "player1_id", "player2_id", "player3_id")
    )
    return spark.range(num_plays).selectExpr(
        "string(id DIV 10) AS game_id", "int(id % 10) AS seq", *id_exprs
    )


def get_max_partition_size(df: DataFrame) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.fixture
def small_tasks(spark):
    with settings(spark, {PLAYS_PER_TASK: 1000, "spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def shuffles_of(spark, messy_dir, monkeypatch, capsys):
    """Return a function that checks a job's output against the reference and lists each shuffle's partitioning.

    A shuffle on game_id whose partition count is derived from the feed size is listed as "plays".
    """
    cores = spark.sparkContext.defaultParallelism
    original_append = parquet.append_files
    num_plays = spark.read.parquet(f"{messy_dir}/play_actions.parquet").count()

    def explain_and_write(df, path, partition_by):
        df.explain()
        original_append(df, path, partition_by)

    def list_shuffles(job_name: str, shuffle_partitions: int = 1) -> list[str]:
        conf = {
            PLAYS_PER_TASK: (num_plays - 1) // cores,
            "spark.sql.shuffle.partitions": shuffle_partitions,
        }
        with settings(spark, conf):
            (result_df := JOBS[job_name](spark, messy_dir)).explain()
            assert_matches_reference(result_df, messy_dir, job_name)
        plans = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        feed_exchange = f"hashpartitioning(game_id, {2 * cores}), REPARTITION_BY_NUM"
        return [
            "plays" if exchange == feed_exchange else exchange
            for exchange in re.findall(r"- Exchange (.*), \[plan_id", plans)
        ]

    monkeypatch.setattr(parquet, "append_files", explain_and_write)
    return list_shuffles


@pytest.mark.parametrize("plays", [8_000, 40_000])
def test_partition_size_stays_bounded_as_feed_grows(spark, small_tasks, plays):
    assert get_max_partition_size(drop_copies(make_synthetic_feed(spark, plays))) < 1500


def test_union_of_small_and_large_feeds_keeps_partitions_bounded(spark, small_tasks):
    small_df = drop_copies(make_synthetic_feed(spark, 2_000))
    union_df = union_by_game(
        small_df, profile_feed(make_synthetic_feed(spark, 40_000), beside=small_df)
    )
    assert get_max_partition_size(union_df) < 1600
    assert union_df.count() == 42_000


def test_reconciled_feeds_are_copartitioned(shuffles_of):
    assert shuffles_of("feed_reconciliation") == ["plays"] * 2


def test_participant_arrays_are_built_in_bounded_partitions(
    spark, small_tasks, tmp_path
):
    make_synthetic_feed(spark, 40_000).write.parquet(
        f"{tmp_path}/play_participants.parquet"
    )
    assert (
        get_max_partition_size(JOBS["participant_array"](spark, str(tmp_path))) < 1500
    )


def test_participant_arrays_are_copartitioned_with_actions(shuffles_of):
    assert shuffles_of("attach_participants") == ["plays"] * 2


def test_player_on_off_sizes_partitions_by_play_count(shuffles_of):
    shuffles = shuffles_of("player_on_off")
    assert (shuffles.count("plays"), len(shuffles)) == (3, 5)


def test_positions_and_dates_are_copartitioned_with_shots(shuffles_of):
    assert shuffles_of("shot_log").count("plays") == 4


def test_season_join_does_not_reshuffle_shots_when_session_has_more_partitions(
    spark, shuffles_of
):
    shuffles = shuffles_of(
        "shooting_over_expectation", 3 * spark.sparkContext.defaultParallelism
    )
    assert shuffles.count("plays") == 3
    assert (
        len([partitioning for partitioning in shuffles if "game_id" in partitioning])
        == 1
    )


PER_GAME_TRANSFORMS = {
    "copies": drop_copies,
    "running": lambda feed: build_game_ordering(feed).scan(
        feed, so_far=running_count()
    ),
    "overall": lambda feed: build_game_ordering(feed).overall(feed, plays=F.count("*")),
    "slots": participant_slots,
    "attached": lambda feed: attach_participants(
        feed.withColumnRenamed("eventnum", "action_number"), feed
    ),
}


@pytest.mark.parametrize("name", PER_GAME_TRANSFORMS)
def test_partition_size_stays_bounded_with_skewed_game(spark, small_tasks, name):
    skewed_game_df = spark.range(4_000).selectExpr("'long'", "int(id)", *["id"] * 4)
    feed = make_synthetic_feed(spark, 20_000).union(skewed_game_df)
    transform = PER_GAME_TRANSFORMS[name]
    with settings(
        spark, {MAX_GROUP_ROWS: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        rows = (
            transform(profile_feed(feed))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in rows).values()) < 1500
    assert sorted(row[:-1] for row in rows) == collect_tuples(transform(feed))


def test_participant_slots_keeps_first_players_and_count_for_skewed_event_number(
    spark, small_tasks
):
    key_exprs = "'long' AS game_id", "int(id % 3000) AS seq", "7 AS eventnum"
    player_exprs = (
        "id % 3000 + 1 AS player1_id",
        "nullif(id % 3000, 0) AS player2_id",
        "3000 - id % 3000 AS player3_id",
    )
    with settings(spark, {MAX_GROUP_ROWS: 1000}):
        slots_df = participant_slots(
            spark.range(3_500).selectExpr(*key_exprs, *player_exprs)
        )
        assert collect_tuples(slots_df) == [("long", 7, [1, None, 3000], 3000)]


def test_shot_aggregation_includes_all_shots_of_skewed_games(spark, messy_dir):
    play_counts_df = (
        spark.read.parquet(f"{messy_dir}/play_actions.parquet")
        .groupBy("game_id")
        .count()
    )
    total_plays, max_game_plays = play_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    with settings(
        spark, {PLAYS_PER_TASK: total_plays // 4, MAX_GROUP_ROWS: max_game_plays // 2}
    ):
        assert_matches_reference(
            JOBS["shooting_over_expectation"](spark, messy_dir),
            messy_dir,
            "shooting_over_expectation",
        )
