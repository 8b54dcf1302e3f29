"""Tests for streaming jobs with out-of-order and duplicate input across multiple runs, including an interrupted run."""

import random

import pytest
from pyspark.sql.functions import input_file_name

from playframe.catalog import JOBS
from playframe.operators.skew import MAX_GROUP_ROWS
from playframe.sources.schemas import TABLE_SCHEMAS
from playframe.sources.store import ResponseStore
from playframe.storage.folders import list_names, new_scratch_path
from playframe.storage.versions import VersionLog
from playframe.streaming.feed_join import FeedJoinTable
from playframe.streaming.jobs import stream_feed_join, stream_plays, stream_standings
from playframe.streaming.responses import LatestResponses
from tests.made_up import (
    fetch_time,
    make_shooter_response,
    make_shots_response,
    make_log_row,
    make_response,
    make_rows,
    table,
    write_tables,
)
from tests.messy_league import generate_messy_league
from tests.support import (
    assert_matches_reference,
    count_shuffled_rows,
    settings,
    stopping_at_commit,
    collect_tuples,
)

# 1-based index of the last commit that each job makes in a micro-batch.
LAST_COMMIT = {
    "stream_response_ingest": 3,
    "stream_plays": 3,
    "stream_fetch_health": 1,
    "stream_standings": 2,
    "stream_scoreboard": 1,
    "stream_feed_join": 1,
}


@pytest.mark.parametrize("name", LAST_COMMIT)
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    spark, tmp_path, name
):
    tables = {
        table_name: random.Random(4).sample(rows, len(rows))
        for table_name, rows in generate_messy_league(seed=2).items()
    }

    def write_batch(batch_index: int) -> str:
        return write_tables(
            tmp_path / "in",
            **{
                table_name: rows[batch_index::3] + rows[:5]
                for table_name, rows in tables.items()
            },
        )

    output = str(tmp_path / "out")
    JOBS[name](spark, write_batch(0), output=output)
    with stopping_at_commit(LAST_COMMIT[name]):
        JOBS[name](spark, write_batch(1), output=output)
    data_dir = write_batch(2)
    assert_matches_reference(JOBS[name](spark, data_dir, output=output), data_dir, name)
    assert_matches_reference(
        JOBS[name](spark, data_dir, output=output, compact=True), data_dir, name
    )
    assert not spark.streams.active


def test_game_is_not_emitted_until_both_feeds_arrive(spark, tmp_path):
    def run_batch(*fetches):
        plays_df = stream_plays(
            spark,
            write_tables(tmp_path / "in", responses=fetches),
            output=str(tmp_path / "out"),
        )
        return collect_tuples(plays_df, "seq", "shot_by")

    assert run_batch(make_shots_response("g", 1)) == []
    assert run_batch(make_shooter_response("g", 7)) == [(0, None), (1, 7)]


def test_correction_retracts_previous_result_across_seasons(spark, tmp_path):
    def run_batch(*rows):
        data_dir = write_tables(tmp_path / "in", game_log=rows)
        return collect_tuples(
            stream_standings(spark, data_dir, output=str(tmp_path / "out"))
        )

    old_games = [
        make_log_row(game_id, "A vs. B", "W", team_id=1, season_id=game_id)
        for game_id in ("21990", "22023")
    ]
    assert run_batch(*old_games) == [(1990, 1, 1, 0), (2023, 1, 1, 0)]
    assert run_batch(make_log_row("22023", "A vs. B", "L", hour=1, team_id=1)) == [
        (1990, 1, 1, 0),
        (2024, 1, 0, 1),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_invalid_bodies_are_quarantined_once(spark, tmp_path):
    latest_responses = LatestResponses(spark, str(tmp_path))
    for _ in range(2):
        latest_responses.apply(
            table(
                spark,
                "responses",
                [make_response("e", "k", "{}"), make_response("e", "k", "null", hour=1)]
                * 2,
            )
        )
    assert collect_tuples(latest_responses.quarantine.read(), "body") == [("null",)]
    assert collect_tuples(latest_responses.answers.read(), "body") == [("{}",)]


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("stream_fetch_health", "fetches", [1, 2]),
        ("stream_response_ingest", "versions", [1, 2]),
        ("stream_plays", "seq", [0, 1, 2]),
    ],
)
def test_stream_reads_response_store_across_appends_and_compaction(
    spark, tmp_path, name, column, expected
):
    store = ResponseStore(spark, f"{tmp_path}/responses.parquet")
    store.append(table(spark, "responses", [make_shots_response("g", 1)]))
    JOBS[name](spark, str(tmp_path), output=f"{tmp_path}/out")
    store.compact(table(spark, "responses", [make_shooter_response("g", 7)]))
    store.append(table(spark, "responses", [make_shots_response("g", 2, hour=0.5)]))
    assert collect_tuples(
        JOBS[name](spark, str(tmp_path), output=f"{tmp_path}/out"), column
    ) == list(zip(expected))


def test_long_running_stream_bounds_live_versions_and_cleans_up_scratch(
    spark, tmp_path
):
    scratch_root = new_scratch_path(spark, "probe").rpartition("/")[0]
    folder_counts = []

    class InstrumentedFeedJoinTable(FeedJoinTable):
        def apply(self, batch):
            folder_counts.append(
                (
                    len(VersionLog(spark, f"{tmp_path}/out").live()),
                    len(list_names(spark, scratch_root)),
                )
            )
            super().apply(batch)

    # Each micro-batch contains a new game's actions and one late-arriving participant row for the first game.
    for game in range(50):
        actions = [
            {"game_id": f"{game:02d}", "seq": seq, "action_number": seq}
            for seq in range(50)
        ]
        late_participants = [{"game_id": "00", "seq": game, "eventnum": game}]
        write_tables(
            tmp_path, play_actions=actions, play_participants=late_participants
        )
    reader = spark.readStream.option("maxFilesPerTrigger", 1)
    join_table = InstrumentedFeedJoinTable(spark, f"{tmp_path}/out")
    table_names = "play_actions", "play_participants"
    feeds = [
        reader.schema(TABLE_SCHEMAS[name]).parquet(f"{tmp_path}/{name}.parquet")
        for name in table_names
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        join_table.run(*feeds)

    version_counts, scratch_counts = zip(*folder_counts)
    assert (
        len(version_counts) == 50
        and max(version_counts) <= 12
        and len(set(scratch_counts)) == 1
    )
    assert collect_tuples(join_table.read(), "game_id", "seq") == [
        ("00", seq) for seq in range(50)
    ]


def test_skewed_join_key_is_split_across_tasks(spark, tmp_path):
    rows = [
        {"game_id": "g", "seq": seq, "action_number": 1, "eventnum": 1}
        for seq in range(200)
    ]
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with settings(spark, {MAX_GROUP_ROWS: 8_000, **shuffle_join_conf}):
        joined_df = stream_feed_join(
            spark, write_tables(tmp_path, play_actions=rows, play_participants=rows)
        )
    rows_per_file = [
        count for _, count in joined_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 200 * 200 > 3 * max(rows_per_file)


def test_feed_join_shuffles_once_to_deduplicate_and_once_to_join(spark, tmp_path):
    rows = make_rows(
        "game_id seq action_number eventnum",
        *((game_id, n, n, n) for game_id in "abcd" for n in range(500)),
    )
    data_dir = write_tables(tmp_path / "in", play_actions=rows, play_participants=rows)
    output = f"{tmp_path}/out"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffled_row_count = count_shuffled_rows(
            spark, lambda: stream_feed_join(spark, data_dir, output=output)
        )
    assert 2 <= shuffled_row_count / (2 * len(rows)) < 2.1
    assert FeedJoinTable(spark, output).read().count() == len(rows)


@pytest.mark.parametrize(
    "sizes", [{}, {MAX_GROUP_ROWS: 32}], ids=["ordinary", "crowded"]
)
def test_edge_case_rows_are_joined_once_across_batches(spark, tmp_path, sizes):
    def run_batch(actions, participants):
        feeds = {
            "play_actions": make_rows("game_id seq action_number", *actions),
            "play_participants": make_rows(
                "game_id seq eventnum fetched_at", *participants
            ),
        }
        with settings(spark, sizes):
            joined_df = stream_feed_join(
                spark, write_tables(tmp_path / "in", **feeds), output=f"{tmp_path}/out"
            )
        return collect_tuples(joined_df, "seq", "participant_seq")

    # Synthetic data with duplicate rows, a repeated join key, null keys, and fetches exactly and just over a week apart.
    actions = [
        ("g", 0, 1),
        ("g", 0, 1),
        ("g", 1, None),
        (None, 2, 1),
        ("g", None, 5),
        ("g", None, 5),
    ]
    participants = [
        ("g", 0, 1, fetch_time(168)),
        ("g", 1, 1, fetch_time(169)),
        ("g", 2, None, fetch_time(0)),
        (None, 3, 1, fetch_time(0)),
    ]
    assert run_batch(
        actions, [*participants, *participants, ("g", 4, 5, fetch_time(0))]
    ) == [(None, 4), (0, 0)]
    # A row with a null seq cannot be deduplicated across batches.
    pairs = run_batch(
        [*actions, ("g", 70, 1)], [*participants, ("g", 90, 1, fetch_time(0))]
    )
    assert pairs == [(None, 4), (None, 4), (0, 0), (0, 90), (70, 0), (70, 90)]
