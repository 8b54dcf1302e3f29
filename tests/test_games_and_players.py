"""Tests for the games and players tables using handwritten input rows."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from playframe.plans import jobs
from playframe.plans.games import (
    get_completed_games,
    sort_games_newest_first,
    filter_league_games,
)
from playframe.plans.loading import plan_requests
from playframe.plans.players import (
    PLAYERS_SCHEMA,
    build_player_profiles,
    build_profile_history,
)
from playframe.sources.dimensions import build_player_dimension, build_team_dimension
from playframe.sources.feeds import raw_players
from tests.made_up import fetch_time, make_log_row, make_rows, table
from tests.support import collect_tuples

GAME_LOG_ROWS = make_rows(
    "season_id game_id game_date matchup wl",
    ("22024", "001", "2024-11-01", "AAA vs. BBB", "W"),
    ("22024", "001", "2024-11-01", "BBB @ AAA", "L"),
    ("42024", "002", "2025-04-20", "CCC vs. AAA", "L"),
    ("22024", "003", "not yet set", "BBB vs. CCC", None),
    ("21995", "004", "1996-01-05", "AAA vs. ZZZ", "W"),
)


def test_completed_games_keeps_only_finished_home_team_rows(spark):
    games = sort_games_newest_first(
        get_completed_games(table(spark, "game_log", GAME_LOG_ROWS), strict=True)
    )
    assert games.collect() == [
        (date(2025, 4, 20), "CCC", "AAA", "AAA", "002", 2024),
        (date(2024, 11, 1), "AAA", "BBB", "AAA", "001", 2024),
        (date(1996, 1, 5), "AAA", "ZZZ", "AAA", "004", 1995),
    ]
    teams = spark.createDataFrame(
        [("AAA",), ("AAA",), ("BBB",), ("CCC",)], "abbreviation string"
    )
    assert collect_tuples(filter_league_games(games, teams), "game_id") == [
        ("001",),
        ("002",),
    ]


@pytest.mark.parametrize("fault", [{"game_date": "TBD"}, {"season_id": "2XXXX"}])
def test_strict_mode_raises_on_unparseable_date_or_season(spark, fault):
    game_log = table(spark, "game_log", [make_log_row("1", "A vs. B", "W", **fault)])
    assert get_completed_games(game_log).count() == 1
    with pytest.raises(Exception, match="Expected"):
        get_completed_games(game_log, strict=True).collect()


def test_writes_games_sorted_by_date_descending_nulls_first(spark, messy_dir, tmp_path):
    jobs.games_clean(spark, messy_dir, output=str(tmp_path / "games"))
    games = [
        row
        for file in sorted(tmp_path.glob("games/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    sort_keys = [
        (-(game["date"] or date.max).toordinal(), game["game_id"]) for game in games
    ]
    assert games[0]["date"] is None
    assert sort_keys == sorted(sort_keys)


def test_profiles_are_typed_but_not_trimmed(spark):
    records = make_rows(
        "person_id first_name school birthdate height weight position from_year draft_year nba_flag",
        (
            1,
            "Ash",
            "North",
            "1990-02-28T00:00:00",
            "6-7",
            "215",
            "Guard-Forward",
            2012,
            "2012",
            "Y",
        ),
        (2, None, "", None, "", "215.5", "", None, "Undrafted", None),
    )
    birth_date = date(1990, 2, 28)
    assert collect_tuples(
        build_player_profiles(table(spark, "player_records", records), strict=True)
    ) == [
        (
            1,
            ["Ash", None],
            "North",
            birth_date,
            None,
            79,
            215,
            ["Guard", "Forward"],
            [2012, None],
            ("2012", None),
            True,
        ),
        (
            2,
            [None, None],
            "",
            None,
            None,
            None,
            None,
            None,
            None,
            ("Undrafted", None),
            None,
        ),
    ]


def test_empty_player_ids_return_empty_table_with_full_schema(spark, small_dir):
    responses = spark.read.parquet(f"{small_dir}/responses.parquet")
    profiles = build_player_profiles(
        raw_players(responses, spark.range(0).toDF("player_id"))
    )
    assert profiles.collect() == []
    assert (
        profiles.schema.simpleString()
        == StructType.fromDDL(PLAYERS_SCHEMA).simpleString()
    )


def test_reverting_to_earlier_values_creates_new_profile_version(spark):
    schools = ["North", "North", None, "North"]
    records = [
        {"person_id": 1, "school": school, "fetched_at": fetch_time(hour)}
        for hour, school in enumerate(schools)
    ]
    history = build_profile_history(table(spark, "player_records", records * 2))
    assert collect_tuples(
        history, "version", "valid_from", "valid_to", "fetches", "school"
    ) == [
        (1, fetch_time(0), fetch_time(2), 2, "North"),
        (2, fetch_time(2), fetch_time(3), 1, None),
        (3, fetch_time(3), None, 1, "North"),
    ]


def test_season_keys_handle_century_rollover_and_reversed_range(spark):
    empty_inputs = table(spark, "responses", []), spark.range(0).toDF("player_id")
    assert collect_tuples(
        plan_requests(*empty_inputs, 1999, 2000), "request_key", "kind"
    ) == [
        ("Season=1999", "postseason"),
        ("Season=1999-00", "regular_season"),
        ("Season=2000", "postseason"),
        ("Season=2000-01", "regular_season"),
    ]
    assert plan_requests(*empty_inputs, 2000, 1999).collect() == []


def test_dimension_builders_accept_lists_of_dicts(spark):
    game_log = table(
        spark,
        "game_log",
        [
            make_log_row("1", "OLD @ B", None, team_id=1),
            make_log_row("1", "AAA @ B", "W", team_id=1),
        ],
    )
    teams = [
        {"id": 1, "abbreviation": "AAA", "full_name": "As", "city": "unused"},
        {"id": 2, "abbreviation": "B"},
    ]
    assert collect_tuples(build_team_dimension(teams, game_log)) == [
        (1, "AAA", "As", 1, ["OLD"]),
        (2, "B", None, 0, []),
    ]
    records = table(spark, "player_records", [{"person_id": 1}])
    players = [{"id": 1, "full_name": "Ash", "is_active": True}]
    players_df = spark.createDataFrame(
        [(True, "Ash", 1)], "isActive boolean, FULL_NAME string, id int"
    )
    for source in (players, players_df):
        assert collect_tuples(build_player_dimension(source, records)) == [
            (1, "Ash", True, fetch_time(0))
        ]
