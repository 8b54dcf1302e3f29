"""Tests for table storage under duplicate, out-of-order and interrupted writes."""

import random
import re
from collections import Counter
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest

from playframe.operators.per_game import PLAYS_PER_TASK
from playframe.operators.skew import MAX_GROUP_ROWS
from playframe.plans.backfill import COUNT_COLUMNS, SeasonArchive
from playframe.plans.players import build_player_profiles
from playframe.plans.refresh import PlaysStore
from playframe.plans.upserts import (
    open_games_table,
    upsert_games,
    upsert_players,
    open_players_table,
)
from playframe.sources.store import ResponseStore
from playframe.sources.tables import read_feeds, read_table
from playframe.storage import versions
from playframe.storage.folders import (
    exists,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)
from playframe.storage.parquet import materialize, write_table
from playframe.storage.versions import KeyedTable
from tests.made_up import (
    fetch_time,
    make_shooter_response,
    make_shots_response,
    make_log_row,
    make_response,
    make_rows,
    table,
)
from tests.support import (
    assert_matches_reference,
    get_reference_rows,
    executed_plans,
    count_scanned_rows,
    settings,
    stopping_at_commit,
    collect_tuples,
)


def read_data_files(folder: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in folder.rglob("*.parquet")}


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    mock_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert new_scratch_path(mock_session, "trial").startswith(f"{tmp_path}/playframe-")


def test_missing_checkpoint_dir_falls_back_locally_and_raises_on_cluster(spark):
    def make_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(
        get_shared_folder(make_session("local[2]")).removeprefix("file:")
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn"))


def test_scratch_scope_deletes_only_its_own_scratch_files(spark, tmp_path):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1))
        table_df = write_table(spark.range(1), f"{tmp_path}/table")
    assert [
        exists(spark, df.inputFiles()[0]) for df in (outer_df, scoped_df, table_df)
    ] == [True, False, True]


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_failed_write_can_be_retried_at_same_path(spark, tmp_path):
    with pytest.raises(Exception, match="on purpose"):
        write_table(
            spark.range(1).selectExpr("string(raise_error('on purpose')) AS id"),
            f"{tmp_path}/table",
        )
    assert collect_tuples(write_table(spark.range(1), f"{tmp_path}/table")) == [(0,)]


def test_keyed_table_upsert_replaces_all_rows_per_key_atomically(spark, tmp_path):
    def make_df(*values):
        return spark.createDataFrame(values, "key string, n int")

    keyed_table = KeyedTable(spark, str(tmp_path), "key string, n int", ["key"])
    assert collect_tuples(keyed_table.read()) == []
    keyed_table.upsert(make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    snapshot_df = keyed_table.read()
    with stopping_at_commit(1):
        keyed_table.upsert(make_df(("c", 99)))
    keyed_table.upsert(make_df(("a", 5)), keys=make_df(("a", 0), ("b", 0)))
    keyed_table.upsert(make_df(("d", 6)))
    assert collect_tuples(keyed_table.read()) == [("a", 5), ("c", 4), ("d", 6)]
    assert collect_tuples(
        keyed_table.lookup(make_df(("a", 0), ("d", 0)).select("key"))
    ) == [("a", 5), ("d", 6)]
    keyed_table.compact()
    assert collect_tuples(keyed_table.read()) == [("a", 5), ("c", 4), ("d", 6)]
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 1
    assert snapshot_df.count() == 4


def test_auto_compaction_bounds_version_count_and_tolerates_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MERGE_WIDTH", 2)
    writer, reader = (
        KeyedTable(spark, str(tmp_path), "key int, n int", ["key"]) for _ in range(2)
    )
    rng, expected = random.Random(1), {}
    for step in range(10):
        upserted_key, deleted_key = rng.sample(range(5), 2)
        expected = {key: n for key, n in expected.items() if key != deleted_key} | {
            upserted_key: step
        }
        keys_df = (
            spark.range(5)
            .selectExpr("int(id) AS key")
            .filter(f"key IN ({upserted_key}, {deleted_key})")
        )
        with stopping_at_commit(2) if step == 4 else nullcontext():
            writer.upsert(
                keys_df.filter(f"key = {upserted_key}").selectExpr(
                    "key", f"{step} AS n"
                ),
                keys_df,
            )
        assert dict(collect_tuples(reader.read())) == expected
        assert (
            len({Path(file).parent.name for file in reader.read().inputFiles()})
            <= 2 + step.bit_length()
        )


def test_lookup_skips_data_between_distant_keys(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), "key string", ["key"])
    for start in (0, 100_000):
        keyed_table.upsert(
            spark.range(start, start + 100_000).selectExpr("lpad(id, 6, '0') AS key")
        )
    result_df = keyed_table.lookup(
        spark.createDataFrame([("000007",), ("199998",), ("199999",)], "key string")
    )
    assert count_scanned_rows(result_df) < 5_000 and result_df.count() == 3


def test_append_deduplicates_fetches_and_preserves_existing_files(spark, tmp_path):
    fetches = [
        make_response("", "k", "{}"),
        make_response("a", "k", None, hour=1),
        make_response("b/c", "", ""),
    ]
    store = ResponseStore(spark, str(tmp_path))
    store.append(table(spark, "responses", fetches[:1] * 2))
    initial_files = read_data_files(tmp_path)
    for _ in range(2):
        store.append(table(spark, "responses", fetches * 2))
    assert collect_tuples(store.read()) == [tuple(fetch.values()) for fetch in fetches]
    assert initial_files.items() <= read_data_files(tmp_path).items()
    new_files = read_data_files(tmp_path).keys() - initial_files.keys()
    assert {file.parent.name for file in new_files} == {"endpoint=a", "endpoint=b%2Fc"}


def test_append_ignores_orphaned_task_files_from_killed_load(spark, tmp_path):
    store = ResponseStore(spark, str(tmp_path))
    batch_df = table(spark, "responses", [make_response("a", "new", "{}")])
    store.append(table(spark, "responses", [make_response("a", "old", "{}")]))
    # Hadoop stages the output of a completed task at this path until its job commits.
    batch_df.write.partitionBy("endpoint").parquet(
        f"{tmp_path}/rows/version=1/_temporary/0/task_1_0001_m_000000"
    )
    store.append(batch_df)
    assert collect_tuples(store.read(), "request_key") == [("new",), ("old",)]


def test_read_table_reads_response_store_as_responses_table(spark, tmp_path):
    store = ResponseStore(spark, f"{tmp_path}/responses.parquet")
    store.append(
        table(
            spark,
            "responses",
            [make_response("a", "k", "1"), make_response("a", "k", "2", hour=1)],
        )
    )
    store.compact()
    assert collect_tuples(read_table(spark, str(tmp_path), "responses")) == [
        ("a", "k", fetch_time(1), "2")
    ]


def test_compaction_is_atomic_and_idempotent(spark, tmp_path):
    store = ResponseStore(spark, str(tmp_path))
    fetches = [
        make_response("a", "k", body, hour)
        for hour, body in enumerate(["1", "22", "{é"])
    ]
    store.append(table(spark, "responses", fetches))
    with stopping_at_commit(1):
        store.compact()
    assert store.read().count() == 3
    assert collect_tuples(store.compact()) == [("a", "k", fetch_time(1), 3, 2, 4)]
    assert collect_tuples(store.compact()) == [("a", "k", fetch_time(1), 1, 0, 0)]


def test_upsert_games_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        [
            make_log_row("1", "A vs. B", "W"),
            make_log_row("2", "C vs. D", "W", hour=1),
            make_log_row("3", "E vs. F", "W"),
        ],
        [
            make_log_row("1", "A vs. B", "L", 2),
            make_log_row("2", "B vs. D", "W", hour=1),
            make_log_row("3", "E vs. F", None, hour=3),
        ],
    ]
    for name, order in {"forwards": [0, 1, 1], "backwards": [1, 0]}.items():
        games = open_games_table(spark, str(tmp_path / name))
        for batch_index in order:
            upsert_games(games, table(spark, "game_log", batches[batch_index]))
        merged = collect_tuples(games.read(), "game_id", "winner", "fetched_at")
        assert merged == [
            ("1", "B", fetch_time(2)),
            ("2", "B", fetch_time(1)),
            ("3", "E", fetch_time(0)),
        ]


def test_upsert_players_updates_only_when_profile_is_strictly_newer(spark, tmp_path):
    def make_profiles(*records):
        rows = [
            {"person_id": player_id, "school": school, "fetched_at": fetch_time(hour)}
            for player_id, school, hour in records
        ]
        return build_player_profiles(table(spark, "player_records", rows), "fetched_at")

    players = open_players_table(spark, str(tmp_path))
    upsert_players(players, make_profiles((1, "old", 1), (2, "old", 1)))
    incoming_df = make_profiles((1, None, 2), (2, "new", 1), (3, "new", 0))
    assert collect_tuples(upsert_players(players, incoming_df)) == [
        (1, "updated"),
        (2, "kept"),
        (3, "inserted"),
    ]
    assert set(collect_tuples(upsert_players(players, incoming_df), "outcome")) == {
        ("kept",)
    }
    assert collect_tuples(players.read(), "player_id", "college") == [
        (1, None),
        (2, "old"),
        (3, "new"),
    ]


INITIAL_LOAD = [
    make_shots_response(game_id, 3, hour=1)
    for game_id in ("shortened", "emptied", "credited", "untouched")
]
INCREMENTAL_LOAD = [
    make_shots_response("shortened", 1, hour=2),
    {**make_shots_response("emptied", 0, hour=2), "body": '{"game": null}'},
    make_shooter_response("credited", 7, hour=2),
    make_shots_response("untouched", 9, hour=0),
]
EXPECTED_AFTER_REFRESH = [
    ("credited", 4, 6, 1, fetch_time(1), fetch_time(2)),
    ("shortened", 2, 2, 0, fetch_time(2), None),
    ("untouched", 4, 6, 0, fetch_time(1), None),
]


def test_refresh_rebuilds_only_games_with_newer_responses(spark, tmp_path):
    store = PlaysStore(spark, str(tmp_path))
    rebuilt_counts = [
        store.refresh(table(spark, "responses", load))
        for load in (INITIAL_LOAD, INCREMENTAL_LOAD, INITIAL_LOAD)
    ]
    assert rebuilt_counts == [4, 3, 0]
    assert collect_tuples(store.summary()) == EXPECTED_AFTER_REFRESH


def test_interrupted_refresh_is_completed_by_next_run(spark, tmp_path):
    store = PlaysStore(spark, str(tmp_path))
    store.refresh(table(spark, "responses", INITIAL_LOAD))
    for commit in (2, 3):
        with stopping_at_commit(commit):
            store.refresh(table(spark, "responses", INCREMENTAL_LOAD))
    assert store.refresh(table(spark, "responses", [])) == 3
    assert collect_tuples(store.summary()) == EXPECTED_AFTER_REFRESH


def test_backfill_skips_completed_seasons_and_retries_partial_writes(
    spark, messy_dir, tmp_path
):
    source_dfs = read_table(spark, messy_dir, "game_log"), *read_feeds(spark, messy_dir)
    archive = SeasonArchive(spark, str(tmp_path))
    with stopping_at_commit(2):
        archive.publish(*source_dfs, seasons_per_step=41)
    assert set(collect_tuples(archive.games(), "season")) == {(1995,), (2022,), (2023,)}

    assert archive.publish(*source_dfs) == [2024, 2025]
    assert archive.publish(*source_dfs) == []
    for name in ("games", "plays"):
        attempts = Counter(
            folder.parent.name for folder in tmp_path.glob(f"{name}/season=*/attempt=*")
        )
        assert attempts.pop("season=2024") == 2
        assert set(attempts.values()) == {1}
    manifest_df = archive.manifest.read().filter("game_rows > 0")
    assert_matches_reference(
        manifest_df.select("season", *COUNT_COLUMNS), messy_dir, "season_backfill"
    )
    published, quarantined = (
        collect_tuples(df, "game_id", "seq")
        for df in (archive.plays(), archive.set_aside.read())
    )
    assert quarantined
    all_plays = [
        (row["game_id"], row["seq"])
        for row in get_reference_rows(messy_dir, "timeline")
    ]
    assert sorted(published + quarantined) == sorted(all_plays)
    with pytest.raises(ValueError, match="another range"):
        SeasonArchive(spark, str(tmp_path), 2000, 2025).publish(*source_dfs)


def test_backfill_scans_each_feed_once_across_steps(spark, messy_dir, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feeds = read_feeds(spark, messy_dir)
    instrumented_feeds = (feed.mapInArrow(count_rows, feed.schema) for feed in feeds)
    archive = SeasonArchive(spark, str(tmp_path), 2022, 2024)
    assert archive.publish(
        read_table(spark, messy_dir, "game_log"),
        *instrumented_feeds,
        seasons_per_step=1,
    ) == [2022, 2023, 2024]
    assert rows_read.value == sum(feed.count() for feed in feeds)


def publish_edge_case_archive(
    spark, folder: Path, long_game_plays: int = 0
) -> tuple[SeasonArchive, str]:
    """Publish an archive for 2022 to 2024 and return it with the query plan that wrote its plays.

    The synthetic data covers duplicates, nulls, a game listed in two seasons, a game without plays and orphaned plays.
    Season 2024 has twenty single-play games per core, plus one game with `long_game_plays` plays.
    """
    short_game_ids = [str(i) for i in range(20 * spark.sparkContext.defaultParallelism)]
    game_seasons = [
        ("a", "22022"),
        ("a", "22023"),
        ("b", "22022"),
        ("b", "22022"),
        ("idle", "22023"),
        (None, "22022"),
    ]
    game_seasons += [(game_id, "22024") for game_id in [*short_game_ids, "long"]]
    game_log = [
        make_log_row(game_id, "A vs. B", "W", season_id=season_id)
        for game_id, season_id in game_seasons
    ]
    scored_plays = [
        (game_id, seq, seq or None, str(2 * seq))
        for game_id in ("a", "b", "lost", None)
        for seq in range(3)
    ]
    plays_2024 = [(game_id, 0, 1, None) for game_id in short_game_ids] + [
        ("long", seq, seq, None) for seq in range(long_game_plays)
    ]
    actions = make_rows(
        "game_id seq action_number score_home",
        *scored_plays,
        *scored_plays,
        ("a", 3, 2, None),
        *plays_2024,
    )
    participants = make_rows(
        "game_id seq eventnum player1_id",
        ("a", 0, 2, 7),
        ("a", 1, 2, 8),
        ("b", 0, None, 9),
    )
    tables = {
        "game_log": game_log,
        "play_actions": actions,
        "play_participants": participants,
    }
    archive = SeasonArchive(spark, str(folder), 2022, 2024)
    with executed_plans(spark) as plans:
        archive.publish(*(table(spark, name, rows) for name, rows in tables.items()))
    (plan,) = (
        plan
        for plan in plans
        if f"InsertIntoHadoopFsRelationCommand file:{folder}/plays," in plan
    )
    return archive, plan


@pytest.mark.parametrize(
    ("is_large", "long_game", "max_group", "regrouped"),
    [
        (True, 0, 1000, False),
        (False, 0, 1000, True),
        (True, 40, 1000, True),
        (True, 40, 30, True),
    ],
    ids=["large", "small", "long_game", "oversized_game"],
)
def test_backfill_repartitions_by_season_only_for_small_feeds_or_long_games(
    spark, tmp_path, is_large, long_game, max_group, regrouped
):
    cores = spark.sparkContext.defaultParallelism
    with settings(
        spark,
        {
            PLAYS_PER_TASK: 20 * cores if is_large else 1_000_000,
            MAX_GROUP_ROWS: max_group,
        },
    ):
        archive, plan = publish_edge_case_archive(spark, tmp_path, long_game)

    last_season = (
        2024,
        20 * cores + 1,
        20 * cores + bool(long_game),
        20 * cores + long_game,
        0,
    )
    assert collect_tuples(archive.manifest.read(), "season", *COUNT_COLUMNS) == [
        (2022, 3, 1, 3, 4),
        (2023, 2, 1, 4, 4),
        last_season,
    ]
    assert (
        collect_tuples(archive.plays().filter("season < 2024"), "season", "game_id")
        == [(2022, "b")] * 3 + [(2023, "a")] * 4
    )
    assert (
        collect_tuples(archive.set_aside.read(), "game_id")
        == [(None,)] * 3 + [("lost",)] * 3
    )
    assert ("hashpartitioning(season" in plan) == regrouped
    game_partition_counts = re.findall(
        r"hashpartitioning\(game_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert (
        any(
            int(num_partitions) >= 2 * cores for num_partitions in game_partition_counts
        )
        == is_large
    )
