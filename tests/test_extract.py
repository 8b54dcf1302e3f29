"""Tests for jobs that filter by a caller-supplied table of IDs."""

from playframe.catalog import JOBS
from playframe.plans.extract import Extractor
from playframe.sources.requests import PROFILES
from tests.made_up import (
    fetch_time,
    make_shooter_response,
    make_shots_response,
    make_response,
    make_result_set,
    table,
    write_tables,
)
from tests.support import collect_tuples

RESPONSES = [
    *(make_shots_response(game_id, 2, hour=1) for game_id in ("01", "1", "02")),
    *(
        make_shooter_response(game_id, player)
        for game_id, player in (("01", 7), ("1", 8), ("03", 9))
    ),
    *(
        make_response(
            PROFILES,
            f"PlayerID={n}",
            make_result_set(["PERSON_ID", "DRAFT_YEAR"], [n, 2020]),
            2,
        )
        for n in (7, 8)
    ),
    {**make_shots_response("02", 0, hour=3), "body": '{"message": "busy"}'},
]
DATASETS = ("raw_plays_v2", "raw_plays_v3", "raw_players", "players")


def test_extract_contains_only_requested_games_and_their_players(spark, tmp_path):
    game_ids = spark.createDataFrame(
        [("01",), ("02",), ("03",), ("01",), (None,)], "game_id string"
    )
    data_dir = write_tables(tmp_path, responses=RESPONSES)
    output = f"{tmp_path}/extract"
    assert collect_tuples(
        JOBS["game_extract"](spark, data_dir, game_ids=game_ids, output=output)
    ) == [
        ("players", "7", 1, fetch_time(2)),
        ("players", "9", 0, None),
        ("raw_players", "7", 1, fetch_time(2)),
        ("raw_players", "9", 0, None),
        ("raw_plays_v2", "01", 1, fetch_time(0)),
        ("raw_plays_v2", "02", 0, None),
        ("raw_plays_v2", "03", 1, fetch_time(0)),
        ("raw_plays_v3", "01", 3, fetch_time(1)),
        ("raw_plays_v3", "02", 0, fetch_time(3)),
        ("raw_plays_v3", "03", 0, None),
    ]
    assert collect_tuples(
        spark.read.parquet(f"{output}/players"), "player_id", "draft.year"
    ) == [(7, "2020")]

    assert (
        collect_tuples(
            Extractor(table(spark, "responses", RESPONSES), f"{tmp_path}/none").games(
                game_ids.limit(0)
            )
        )
        == []
    )
    for name in (*DATASETS, "manifest"):
        empty_df = spark.read.parquet(f"{tmp_path}/none/{name}")
        assert (
            empty_df.isEmpty()
            and empty_df.schema == spark.read.parquet(f"{output}/{name}").schema
        )


def test_single_export_writes_only_its_own_dataset(spark, tmp_path):
    export = Extractor(table(spark, "responses", RESPONSES), str(tmp_path)).players(
        spark.range(8, 9).toDF("player_id")
    )
    assert collect_tuples(export.entries) == [("players", "8", 1, fetch_time(2))]
    assert [path.name for path in tmp_path.iterdir()] == ["players"]


def test_raw_jobs_and_players_build_accept_path_to_id_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, responses=RESPONSES)
    ids_path = f"{tmp_path}/ids"
    spark.createDataFrame([("1", 8)], "game_id string, player_id long").write.parquet(
        ids_path
    )
    for name in ("raw_plays_v2", "raw_plays_v3"):
        assert set(
            collect_tuples(JOBS[name](spark, data_dir, game_ids=ids_path), "game_id")
        ) == {("1",)}
    for name in ("raw_players", "players_build"):
        assert collect_tuples(
            JOBS[name](spark, data_dir, player_ids=ids_path), "draft_year"
        ) == [("2020",)]
