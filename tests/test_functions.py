"""Tests for column functions, covering edge cases where the closest Spark built-in behaves differently."""

import math
from datetime import date

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from playframe.functions import dates, documents, games, numbers, players, plays, text
from playframe.sources import requests


def evaluate(spark, column_fn, types: str, inputs: list) -> list:
    data_types = types.split()
    rows = [value if len(data_types) > 1 else (value,) for value in inputs]
    df = spark.createDataFrame(
        rows,
        ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(data_types)
        ),
    )
    result = column_fn(*map(col, df.columns))
    return [
        row[0]
        for row in df.select(
            array(*result) if isinstance(result, tuple) else result
        ).collect()
    ]


LEAP_DAY = date(2000, 2, 29)

EXAMPLES = [
    (
        text.blank_to_null,
        "string",
        {"a b": "a b", "\ta\n": "a", "\N{NO-BREAK SPACE}é ": "é", " ": None, "": None},
    ),
    (
        text.parse_integer,
        "string",
        {"-7": -7, "+07": 7, " 7": None, "7\n": None, "7.0": None, "9" * 19: None},
    ),
    (
        text.parse_number,
        "string",
        {"1": 1.0, ".5": 0.5, "1E-2": 0.01, "NaN": None, "1d": None, None: None},
    ),
    (numbers.zero_id_to_null, "long", {0: None, 7: 7, None: None}),
    (numbers.horizontal_sum, "long long", {(1, 2): 3, (None, 2): 2, (None, None): 0}),
    (
        dates.parse_game_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
    ),
    (
        dates.parse_birthday,
        "string",
        {"1990-02-28T23:59:59": date(1990, 2, 28), "1990-02-28T24:00:00": None},
    ),
    (
        dates.age_on,
        "date date",
        {(date(2021, 2, 28), LEAP_DAY): 20, (date(2021, 3, 1), LEAP_DAY): 21},
    ),
    (
        games.split_matchup,
        "string",
        {
            "A vs. B x": ["A", "vs.", "B"],
            "A  @": ["A", "", "@"],
            "A": ["A", None, None],
        },
    ),
    (
        games.is_home_side,
        "string",
        {"A vs. B": True, "A @ B": False, "A VS. B": False, None: None},
    ),
    (games.game_complete, "string", {"W": True, "L": True, "w": False, None: None}),
    (
        games.game_winner,
        "string string string",
        {("W", "A", "B"): "A", ("L", "A", "B"): "B", ("", "A", "B"): None},
    ),
    (games.season_from_id, "string", {"22024": 2024, "96": 96, "2XXXX": None}),
    (games.has_play_by_play, "long", {1995: False, 1996: True}),
    (
        plays.action_key,
        "string long",
        {("01", 7): "01-0007", ("01", 12345): "01-12345", ("01", None): None},
    ),
    (
        plays.event_type_recode,
        "string",
        {"Missed Shot": "Shot", "Violation": "Foul", "MADE SHOT": "MADE SHOT"},
    ),
    (
        plays.event_type_fallback,
        "string string",
        {
            (None, "BLOCKED STEAL"): "Block",
            (None, "a STEAL"): "Steal",
            (None, "steal"): None,
            ("X", "STEAL"): "X",
        },
    ),
    (
        plays.parse_score,
        "string",
        {"12": 12, "\N{EM SPACE}12\n": 12, "12*": None, "1 2": None, "": None},
    ),
    (
        plays.clock_minutes,
        "string",
        {
            "PT11M30.00S": 11.5,
            " PT0M06S\n": 0.1,
            "PT5M3S": 0.0,
            "PT1M..S": 0.0,
            None: 0.0,
        },
    ),
    (plays.clock_seconds, "string", {"PT01M04.50S": 64.5, "5:30": None}),
    (
        plays.free_throw_sequence,
        "string",
        {"Free Throw 2 of 3": [2, 3], "Free Throw Technical": [None, None]},
    ),
    (
        plays.shot_location,
        "long long",
        {(30, -45): [3.0, -4.5], (None, 0): [None, 0.0]},
    ),
    (
        plays.shot_distance,
        "long long",
        {(30, 40): 5.0, (None, -40): 4.0, (None, None): 0.0},
    ),
    (
        plays.shot_angle,
        "long long",
        {
            (10, -10): -math.pi / 4,
            (-5, 0): -math.pi / 2,
            (None, 0): None,
            (1, None): None,
        },
    ),
    (plays.participant_array, "long long long", {(0, 5, None): [None, 5, None]}),
    (players.player_name, "string string", {(None, "Vale"): [None, "Vale"]}),
    (
        players.height_inches,
        "string",
        {"6-7": 79, "6": 78, "6-": None, "": None, "9" * 18 + "-0": None},
    ),
    (
        players.player_positions,
        "string",
        {"Guard-Forward": ["Guard", "Forward"], "": None, "-": ["", ""]},
    ),
    (
        players.years_active,
        "long long",
        {(2020, None): [2020, None], (None, None): None},
    ),
    (players.player_draft, "string string", {("Undrafted", None): ("Undrafted", None)}),
    (players.league_flag, "string", {"Y": True, "y": False, None: None}),
    (
        documents.json_kind,
        "string",
        {
            '{"a":1,"a":2}': "value",
            '"null"': "value",
            " null ": "null",
            **dict.fromkeys(["{} x", "1,2", "NaN", ""]),
        },
    ),
    (
        requests.requested_season,
        "string",
        {"P=2&Season=1999-00": 1999, "Season=1999-01": None, "XSeason=1999": None},
    ),
    (
        requests.requested_game,
        "string",
        {"EndPeriod=0&GameID=a&b&StartPeriod=0": "a&b", "GameID=1": None},
    ),
]


@pytest.mark.parametrize(
    ("formula", "types", "expected"),
    EXAMPLES,
    ids=[example[0].__name__ for example in EXAMPLES],
)
def test_column_function_returns_expected_values(spark, formula, types, expected):
    assert evaluate(spark, formula, types, list(expected)) == list(expected.values())


def test_array_sum_skips_nulls(spark):
    assert evaluate(
        spark, numbers.array_sum, "array<double>", [[1.5, None, 2.0], [], None]
    ) == [3.5, 0.0, None]


def test_snake_case_is_consistent_for_column_names_and_values(spark):
    expected = {
        "PLAYER1_ID": "player1_id",
        "xLegacy": "x_legacy",
        "HTTPCode-2X": "http_code_2_x",
        "FG3M": "fg3_m",
    }
    assert list(map(text.snake_case_name, expected)) == list(expected.values())
    assert evaluate(spark, text.snake_case, "string", list(expected)) == list(
        expected.values()
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(categories=["Z", "Cc", "Cf"]) | st.sampled_from("a~!é")),
        min_size=100,
    )
)
def test_blank_to_null_trims_exactly_unicode_whitespace(spark, texts):
    expected = [
        regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", value) or None
        for value in texts
    ]
    assert evaluate(spark, text.blank_to_null, "string", texts) == expected
    assert evaluate(spark, text.blank_to_null, "string", expected) == expected


@pytest.mark.parametrize(
    "parse",
    [
        text.parse_integer,
        dates.parse_game_date,
        dates.parse_birthday,
        plays.parse_score,
    ],
)
def test_strict_parsing_reports_invalid_value_and_allows_null(spark, parse):
    def parse_strict(value):
        return parse(value, strict=True)

    assert evaluate(spark, parse_strict, "string", [None]) == [None]
    with pytest.raises(Exception, match="but found 'n/a'"):
        evaluate(spark, parse_strict, "string", ["n/a"])
