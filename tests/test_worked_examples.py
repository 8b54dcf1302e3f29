"""Tests for report and audit jobs on small synthetic inputs with hand-computed expected results."""

from datetime import date

import pytest

from playframe.catalog import JOBS
from tests.made_up import make_log_row, make_rows, write_tables
from tests.support import collect_tuples


def game_day(day: int) -> date:
    return date(2024, 11, day)


def make_game_result(
    game_id: str, day: int, matchup: str, wl: str | None, **overrides
) -> dict:
    return make_log_row(game_id, matchup, wl, game_date=str(game_day(day)), **overrides)


def make_feed_rows(columns: str, *values: tuple, game_id: str = "g") -> list[dict]:
    """Build feed rows for one game in the given order, and append a duplicate of the first row."""
    rows = [
        {"game_id": game_id, "seq": seq, **row}
        for seq, row in enumerate(make_rows(columns, *values))
    ]
    return [
        {"action_number": row["seq"], "eventnum": row["seq"], **row}
        for row in [*rows, rows[0]]
    ]


# A beats B twice, the second time after a correction, and loses to C. Game 4 has an invalid date; game 5 has no result.
SEASON_GAME_LOG = [
    make_game_result("1", 1, "A vs. B", "W"),
    make_game_result("1", 1, "B @ A", "L"),
    make_game_result("2", 3, "B vs. A", "W"),
    make_game_result("2", 3, "B vs. A", "L", hour=1),
    make_game_result("3", 7, "C vs. A", "W"),
    make_log_row("4", "B vs. C", "W", game_date="2024-11-31"),
    make_game_result("5", 9, "A vs. C", None),
]
SCORING_COLUMNS = "action_type shot_value score_home score_away"

# Job name -> (input tables, columns to compare or "" for all, expected rows).
EXAMPLES = {
    "latest_games": (
        {"game_log": SEASON_GAME_LOG},
        "date winner",
        [(game_day(1), "A"), (game_day(3), "A"), (game_day(7), "C")],
    ),
    "team_standings": (
        {"game_log": SEASON_GAME_LOG},
        "",
        [
            (2024, "A", 2, 1, 1, 0, 2 / 3, 1),
            (2024, "B", 1, 2, 1, 1, 1 / 3, 3),
            (2024, "C", 1, 1, 1, 0, 0.5, 2),
        ],
    ),
    "head_to_head": (
        {"game_log": SEASON_GAME_LOG},
        "",
        [("A", "B", 2, 2, 0, game_day(3), "A"), ("A", "C", 1, 0, 1, game_day(7), "C")],
    ),
    "win_streaks": (
        {"game_log": SEASON_GAME_LOG},
        "",
        [
            ("A", 2024, 1, True, 2, game_day(1), game_day(3)),
            ("A", 2024, 2, False, 1, game_day(7), game_day(7)),
            ("B", 2024, 1, False, 2, game_day(1), game_day(3)),
            ("C", 2024, 1, True, 1, game_day(7), game_day(7)),
        ],
    ),
    "team_form": (
        {"game_log": SEASON_GAME_LOG},
        "team game_no won days_since_last prior_games prior_wins",
        [
            ("A", 1, True, None, 0, 0),
            ("A", 2, True, 2, 1, 1),
            ("A", 3, False, 4, 2, 2),
            ("B", 1, False, None, 0, 0),
            ("B", 2, False, 2, 1, 0),
            ("C", 1, True, None, 0, 0),
        ],
    ),
    "game_log_audit": (
        {
            "game_log": [
                *SEASON_GAME_LOG,
                SEASON_GAME_LOG[0],
                make_game_result("3", 7, "A @ C", "W"),
            ]
        },
        "",
        [
            ("1", 2, 1, 1, 1, 1, "ok"),
            ("2", 1, 1, 0, 0, 1, "bad_sides"),
            ("3", 2, 1, 1, 2, 0, "bad_result"),
            ("4", 1, 1, 0, 1, 0, "bad_sides"),
            ("5", 1, 1, 0, 0, 0, "unfinished"),
        ],
    ),
    "play_by_play_coverage": (
        {
            "game_log": [
                *SEASON_GAME_LOG,
                make_log_row("old", "A vs. B", "W", season_id="21995"),
            ],
            "play_actions": make_feed_rows("period", (1,), (1,), game_id="1")
            + make_feed_rows("period", (1,), game_id="2"),
            "play_participants": make_feed_rows("player1_id", (7,), game_id="1")
            + make_feed_rows("player1_id", (7,), game_id="3"),
        },
        "game_id actions participant_rows coverage",
        [
            ("1", 2, 1, "both"),
            ("2", 1, 0, "actions_only"),
            ("3", 0, 1, "participants_only"),
            ("4", 0, 0, "none"),
        ],
    ),
    "foul_trouble": (
        {
            "play_actions": make_feed_rows(
                "action_type sub_type period team_id",
                *[("Foul", "Personal", 1, 9)] * 4,
                ("Foul", "Technical", 1, 9),
                ("Violation", None, 1, 9),
                (" Foul", None, 2, 9),
                ("Foul", "Shooting", 2, 0),
                ("Foul", "Shooting", 2, 9),
            ),
            "play_participants": make_feed_rows("player1_id", *[(7,)] * 8, (0,)),
        },
        "seq player_fouls team_period_fouls fouled_out",
        [
            *((n, n + 1, n + 1, False) for n in range(4)),
            (6, 5, 1, False),
            (7, 6, None, True),
            (8, None, 2, False),
        ],
    ),
    "clutch_scoring": (
        {
            "play_actions": make_feed_rows(
                f"period clock {SCORING_COLUMNS}",
                (3, "PT01M00S", "Made Shot", 2, "80", "78"),
                (4, "PT05M01S", "Made Shot", 2, "82", "78"),
                (4, "PT05M00S", "Made Shot", 3, "85", "78"),
                (4, "PT04M00S", "Made Shot", 2, "85", "80"),
                (4, "PT03M00S", "Free Throw", 0, "85", "81"),
                (5, "PT02M00S", "Missed Shot", 2, "", ""),
            ),
            "play_participants": make_feed_rows(
                "player1_id", (1,), (1,), (1,), (2,), (2,), (1,)
            ),
        },
        "",
        [(1, 1, 3, 2, 1, 0, 0), (2, 1, 1, 0, 0, 1, 1)],
    ),
    "team_four_factors": (
        {
            "game_log": [make_log_row("g", "A vs. B", "W")],
            "play_actions": make_feed_rows(
                f"team_id period {SCORING_COLUMNS}",
                (1, 1, "Missed Shot", 2, "0", "0"),
                (1, 1, "Rebound", 0, "", ""),
                (1, 1, "Made Shot", 3, "3", "0"),
                (2, 1, "Turnover", 0, "", ""),
                (1, 1, "Missed Shot", 2, "", ""),
                (2, 1, "Rebound", 0, "", ""),
                (2, 1, "Made Shot", 2, "3", "2"),
                (2, 1, "Free Throw", 0, "3", "3"),
            ),
        },
        "team_id effective_fg_pct turnover_pct offensive_rebound_pct free_throw_rate",
        [(1, 1.5 / 3, 0.0, 0.5, 0.0), (2, 1.0, 1 / 2.44, None, 1.0)],
    ),
    "player_on_off": (
        {
            "game_log": [make_log_row("g", "A vs. B", "W")],
            "play_actions": make_feed_rows(
                f"team_id period clock {SCORING_COLUMNS}",
                (0, 1, "PT12M00S", "period", 0, "0", "0"),
                (1, 1, "PT11M00S", "Made Shot", 3, "3", "0"),
                (1, 1, "PT10M00S", "Substitution", 0, "", ""),
                (2, 1, "PT07M00S", "Made Shot", 2, "3", "2"),
            ),
            "play_participants": make_feed_rows(
                "player1_id player1_team_id player2_id player2_team_id",
                *[(0, 0, 0, 0), (11, 1, 0, 0), (11, 1, 12, 1), (21, 2, 0, 0)],
            ),
        },
        "player_id minutes margin_on margin_off",
        [(11, 2.0, 3, -2), (12, 3.0, -2, 3), (21, 5.0, -1, 0)],
    ),
    "shooting_over_expectation": (
        {
            "game_log": [make_log_row("g", "A vs. B", "W")],
            "play_actions": make_feed_rows(
                f"x_legacy y_legacy {SCORING_COLUMNS}",
                (0, 10, "Missed Shot", 2, "0", "0"),
                (10, 0, "Made Shot", 2, "2", "0"),
                (0, 250, "Made Shot", 3, "5", "0"),
            ),
            "play_participants": make_feed_rows("player1_id", (1,), (2,), (1,)),
        },
        "",
        [(2024, 1, 2, 3, 4.0, -50.0), (2024, 2, 1, 2, 1.0, 100.0)],
    ),
    "result_corrections": (
        {"game_log": SEASON_GAME_LOG},
        "game_id previous_winner winner",
        [("2", "B", "A")],
    ),
    "scoring_audit": (
        {
            "play_actions": make_feed_rows(
                SCORING_COLUMNS,
                ("Made Shot", 2, "2", "0"),
                ("Made Shot", 2, "4", "0"),
                ("Made Shot", 2, "4", "3"),
                ("Free Throw", 0, "6", "3"),
                ("Rebound", 0, "7", "3"),
                ("Instant Replay", 0, "7", "1"),
            )
        },
        "seq points issue",
        [
            (0, 0, "made_without_points"),
            (2, 3, "wrong_value"),
            (3, 2, "wrong_value"),
            (4, 1, "unexpected_points"),
            (5, -2, "negative"),
        ],
    ),
    "final_score_check": (
        {
            "game_log": [
                *(make_log_row(game_id, "A vs. B", "W", pts=9) for game_id in "abc"),
                make_log_row("a", "B @ A", "L", pts=4),
                make_log_row("b", "B @ A", "L", pts=4),
                make_log_row("b", "B @ A", "L", hour=1, pts=3),
            ],
            "play_actions": [
                row
                for game in "abc"
                for row in make_feed_rows(
                    "score_home score_away", ("11", "4"), (" 9", "x"), game_id=game
                )
            ],
        },
        "",
        [
            ("a", 9, 4, 9, 4, "match"),
            ("b", 9, 4, 9, 3, "differs"),
            ("c", 9, 4, 9, None, "unknown"),
        ],
    ),
    "play_order_audit": (
        {
            "play_actions": make_feed_rows(
                "action_number period clock",
                *[
                    (1, 1, "PT10M00S"),
                    (5, 1, "10:00"),
                    (None, 1, "PT10M00.5S"),
                    (4, 2, "PT12M00S"),
                    (4, 2, None),
                ],
            )
        },
        "",
        [("g", 5, 2, 1, 1)],
    ),
    "feed_reconciliation": (
        {
            "play_actions": make_feed_rows("action_number", (1,), (1,), (2,), (None,)),
            "play_participants": make_feed_rows("eventnum", (1,), (3,), (3,))
            + make_feed_rows("eventnum", (1,), game_id="h"),
        },
        "",
        [("g", 4, 3, 2, 2, 1), ("h", 0, 1, 0, 1, 0)],
    ),
    "unknown_players": (
        {
            "play_participants": make_feed_rows(
                "player1_id player2_id player3_id", (3, 3, 0), (1, 2, 4)
            ),
            "player_list": make_rows("id", (1,), (2,)),
            "player_records": make_rows("person_id", (1,), (4,), (4,)),
        },
        "",
        [(2, True, False, 1, 1), (3, False, False, 2, 1), (4, False, True, 1, 1)],
    ),
    "parse_failures": (
        {
            "game_log": [
                *SEASON_GAME_LOG,
                make_log_row("6", "A vs. B", "W", season_id="2x"),
            ],
            "play_actions": make_feed_rows(
                "score_home score_away", ("1*", " 2 "), ("", None)
            ),
            "player_records": make_rows(
                "person_id birthdate", (1, "1990-01-02"), (2, "1990-01-02T00:00:00")
            ),
        },
        "column_name raw_value row_count",
        [
            ("birthdate", "1990-01-02", 1),
            ("game_date", "2024-11-31", 1),
            ("score_home", "1*", 2),
            ("season_id", "2x", 1),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    tables, columns, expected = EXAMPLES[name]
    assert (
        collect_tuples(
            JOBS[name](spark, write_tables(tmp_path, **tables)), *columns.split()
        )
        == expected
    )
