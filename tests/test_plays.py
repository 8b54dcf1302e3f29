"""Test the plays table on a hand-written game and check its invariants on the sample archive."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, when
from pyspark.sql.types import StructType

from playframe.plans import jobs
from playframe.plans.details import SLOT_ROLES, detail_name
from playframe.plans.plays import (
    PLAYS_SCHEMA,
    flatten_plays,
    build_plays_from_responses,
    build_typed_plays,
)
from playframe.plans.timeline import build_timeline
from playframe.sources.requests import ACTIONS, SEASON_LISTS
from playframe.sources.schemas import GAME_LOG_COLUMNS
from playframe.sources.tables import read_feeds
from tests import made_up
from tests.made_up import (
    make_shooter_response,
    make_shots_response,
    make_response,
    make_rows,
    table,
)
from tests.support import assert_same_rows, collect_tuples

DETAIL_COLUMNS = list(map(detail_name, SLOT_ROLES))

ACTION_ROWS = make_rows(
    "action_number clock team_id action_type sub_type description score_home score_away x_legacy y_legacy shot_value",
    (2, "PT12M00.00S", 0, "period", "start", "Start", "0", "0", 0, 0, 0),
    (4, "PT12M00.00S", 10, "Jump Ball", "", "Tip", "", "", 0, 0, 0),
    (7, "PT11M30.00S", 10, "Made Shot", "Jump Shot", "Jumper", "2", "0", 30, 40, 2),
    (9, "PT11M15.00S", 20, "Missed Shot", "Layup", "MISS", "", "", 0, 0, 2),
    (9, "PT11M15.00S", 10, "", "", "Bo BLOCK", "", "", 0, 0, 0),
    (11, "PT11M12.00S", 10, "Rebound", "", "Board", "", "", 0, 0, 0),
    (12, "PT11M00.00S", 10, "Turnover", "Bad Pass", "Lost", "", "", 0, 0, 0),
    (12, "PT11M00.00S", 20, " ", "", "Di STEAL", "", "", 0, 0, 0),
    (14, "PT10M45.00S", 10, "Foul\t", "Shooting", "Hack", "", "", 0, 0, 0),
    (16, "PT10M45.00S", 20, "Free Throw", "Free Throw 1 of 2", "FT", "2", "1", 0, 0, 0),
    (
        17,
        "PT10M45.00S",
        20,
        "Free Throw",
        "Free Throw 2 of 2",
        "MISS FT",
        "",
        "",
        0,
        0,
        0,
    ),
    (
        15,
        "PT10M45.00S",
        20,
        "Free Throw",
        "Free Throw Technical",
        "FT",
        "2",
        "2",
        0,
        0,
        0,
    ),
    (19, "PT10M45.00S", 10, "Substitution", "", "SUB", "", "", 0, 0, 0),
    (20, "PT00M04.50S", 20, "Violation", "Kicked Ball", "Kick", "", "", 0, 0, 0),
    (12345, "PT5M3S", 10, "Made Shot", "Jump Shot", "Corner", "5", "2", -220, 0, 3),
    (21, "", 0, "Instant Replay", "", "Overturned", "2", "2", 0, 0, 0),
    (22, "", 0, "", "", "no steal", "", "", 0, 0, 0),
)
PARTICIPANT_ROWS = make_rows(
    "eventnum player1_id player2_id player3_id",
    *[
        (2, 0, 0, 0),
        (4, 101, 201, 102),
        (7, 101, 102, 0),
        (9, 201, 0, 102),
        (11, 103, 0, 0),
    ],
    *[
        (12, 103, 202, 0),
        (14, 101, 202, 0),
        (19, 101, 104, 0),
        (20, 201, 0, 0),
        (99, 101, 0, 0),
    ],
)


def build_game_plays(
    spark, actions=ACTION_ROWS, participants=PARTICIPANT_ROWS, **options
):
    def make_feed(name, rows):
        return table(
            spark,
            name,
            [{"game_id": "001", "seq": seq, **row} for seq, row in enumerate(rows)] * 2,
        )

    return build_typed_plays(
        make_feed("play_actions", actions),
        make_feed("play_participants", participants),
        **options,
    )


@pytest.fixture(scope="module")
def plays(spark):
    return [
        row.asDict(recursive=True)
        for row in build_game_plays(spark, strict=True).orderBy("seq").collect()
    ]


def test_points_follow_arrival_order_and_corrections_are_negative(plays):
    assert [play["points"] for play in plays] == [
        0,
        0,
        2,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        0,
        1,
        0,
        0,
        3,
        -3,
        0,
    ]


def test_derives_ids_clock_and_type(plays):
    actual = [
        (play["action_id"], play["team_id"], play["mins_remaining"], play["type"])
        for play in plays
    ]
    assert [actual[seq] for seq in (0, 4, 7, 13, 14, 16)] == [
        ("001-0002", None, 12.0, "period"),
        ("001-0009", 10, 11.25, "Block"),
        ("001-0012", 20, 11.0, "Steal"),
        ("001-0020", 20, 0.075, "Foul"),
        ("001-12345", 10, 0.0, "Shot"),
        ("001-0022", None, 0.0, None),
    ]


def test_detail_structs_map_players_to_roles(plays):
    assert [
        (play["seq"], name, play[name])
        for play in plays
        for name in DETAIL_COLUMNS
        if play[name] and name != "shot"
    ] == [
        (1, "jump_ball", {"players": [101, 201], "recovered_by": 102}),
        (4, "block", {"by": 102, "on": 201}),
        (5, "rebound", {"by": 103, "type": None}),
        (6, "turnover", {"by": 103, "recovered_by": 202, "type": "Bad Pass"}),
        (7, "steal", {"by": 202, "stolen_from": 103}),
        (8, "foul", {"by": 101, "on": 202}),
        (9, "free_throw", {"attempt": 1, "of": 2, "made": True}),
        (10, "free_throw", {"attempt": 2, "of": 2, "made": False}),
        (11, "free_throw", {"attempt": None, "of": None, "made": True}),
        (12, "substitution", {"in": 104, "out": 101}),
        (13, "foul", {"by": 201, "on": None}),
    ]


def test_shot_details(plays):
    assert [tuple(play["shot"].values()) for play in plays if play["shot"]] == [
        (2, True, "Jump Shot", [3.0, 4.0], 5.0, pytest.approx(0.643501), 101, 102),
        (
            2,
            False,
            "Layup",
            [0.0, 0.0],
            0.0,
            pytest.approx(math.nan, nan_ok=True),
            201,
            None,
        ),
        (3, True, "Jump Shot", [-22.0, 0.0], 22.0, -math.pi / 2, None, None),
    ]


def test_shot_without_previous_score_is_not_marked_made(spark):
    assert collect_tuples(
        build_game_plays(spark, ACTION_ROWS[2:3]), "points", "shot.made"
    ) == [(0, False)]


def test_duplicate_participant_key_keeps_first_row_or_raises_in_strict_mode(spark):
    duplicate_key_rows = [*PARTICIPANT_ROWS, {"eventnum": 11, "player1_id": 999}]
    assert collect_tuples(
        build_game_plays(spark, participants=duplicate_key_rows).filter(
            "type = 'Rebound'"
        ),
        "rebound.by",
    ) == [(103,)]
    with pytest.raises(Exception, match="Game 001 repeats participant number 11"):
        build_game_plays(spark, participants=duplicate_key_rows, strict=True).collect()


def test_strict_mode_raises_on_unparseable_score(spark):
    with pytest.raises(Exception, match="Expected a score but found '--'"):
        build_game_plays(
            spark, [*ACTION_ROWS, {"score_away": "--"}], strict=True
        ).collect()


def test_plays_use_latest_valid_responses_for_selected_games(spark):
    mismatched = {
        **make_shots_response("b", 1),
        "request_key": made_up.make_game_request_key("c"),
    }
    truncated = make_response(
        ACTIONS,
        made_up.make_game_request_key("a"),
        '{"game": {"gameId": "a", "actions": [{}',
        hour=9,
    )
    responses = [
        make_shots_response("a", 3),
        make_shots_response("a", 1, hour=1),
        truncated,
        make_shooter_response("a", 5),
        mismatched,
    ]
    responses_df = table(spark, "responses", [*responses, make_shots_response("d", 0)])
    game_ids_df = spark.createDataFrame(
        [("a",), ("a",), ("b",), ("c",), (None,)], "game_id string"
    )
    plays_df = build_plays_from_responses(responses_df, game_ids_df)
    assert collect_tuples(plays_df, "game_id", "points", "shot.by") == [
        ("a", 0, None),
        ("a", 2, 5),
    ]


def test_recent_plays_takes_latest_rows_without_replacing_games_missing_feeds(
    spark, tmp_path
):
    game_dates = [
        ("undated", None),
        *[("twice", "2024-12-02")] * 2,
        ("bare", "2024-12-01"),
        ("old", "2024-12-01"),
    ]
    log_rows = [
        made_up.make_log_row(game_id, "A vs. B", "W", game_date=date)
        for game_id, date in game_dates
    ]
    season_response = make_response(
        SEASON_LISTS,
        "Season=2024-25",
        made_up.make_result_set_from_dicts(log_rows, list(GAME_LOG_COLUMNS)),
    )
    feed_responses = [
        make_shots_response(game_id, 0) for game_id in ("undated", "twice", "old")
    ]
    data_dir = made_up.write_tables(
        tmp_path, responses=[season_response, *feed_responses]
    )
    assert collect_tuples(jobs.recent_plays(spark, data_dir, count=4), "game_id") == [
        ("twice",),
        ("undated",),
    ]


def test_output_has_nested_schema_and_at_most_one_detail_per_play(
    spark, small_dir, tmp_path
):
    jobs.plays_clean(spark, small_dir, output=str(tmp_path / "plays"))
    output_df = spark.read.parquet(str(tmp_path / "plays"))
    assert (
        output_df.schema.simpleString()
        == StructType.fromDDL(PLAYS_SCHEMA).simpleString()
    )
    assert (
        output_df.agg(
            F.max(sum(col(name).isNotNull().cast("int") for name in DETAIL_COLUMNS))
        ).first()[0]
        == 1
    )


def test_exported_archive_yields_same_tables_as_source_responses(
    spark, messy_dir, tmp_path
):
    jobs.archive_export(spark, messy_dir, output=str(tmp_path))
    assert_same_rows(
        jobs.plays_clean(spark, str(tmp_path)), jobs.plays_build(spark, messy_dir)
    )
    expected_games_df = jobs.games_build(spark, messy_dir).dropna(subset=["game_id"])
    assert_same_rows(jobs.games_clean(spark, str(tmp_path)), expected_games_df)


def test_plays_are_independent_of_feed_row_order_and_partitioning(spark, small_dir):
    feed_dfs = read_feeds(spark, small_dir)
    shuffled_dfs = [
        df.repartition(5, "seq").sortWithinPartitions(F.hash("seq")) for df in feed_dfs
    ]
    assert_same_rows(
        flatten_plays(build_typed_plays(*shuffled_dfs)),
        flatten_plays(build_typed_plays(*feed_dfs)),
    )


def test_home_score_changes_sum_to_last_minus_first_score(spark, sample_dir):
    seq_with_score = when(col("home").isNotNull(), col("seq"))
    discrepancy = F.sum("home_change") - (
        max_by("home", seq_with_score) - min_by("home", seq_with_score)
    )
    games_df = (
        build_timeline(read_feeds(spark, sample_dir)[0])
        .groupBy("game_id")
        .agg(discrepancy.alias("gap"))
    )
    assert set(collect_tuples(games_df, "gap")) == {(0,)}
