"""Tests for game analytics on one short handwritten game with manually computed expected values."""

import pytest

from playframe.analytics import incidents, scoring
from playframe.analytics.box_scores import compute_box_scores
from playframe.analytics.lineups import compute_lineup_ratings
from playframe.analytics.possessions import split_into_possessions
from playframe.analytics.stints import compute_plus_minus
from playframe.analytics.team_scores import compute_team_box_scores
from playframe.plans.archive import Archive
from tests.made_up import write_tables
from tests.support import collect_tuples

HOME, AWAY = 1, 2

# Minutes remaining, team, action type, subtype, score, and player IDs by slot. A player ID's first digit is the team ID.
GAME_EVENTS = [
    (12, HOME, "Jump Ball", "", "0:0", 11, 21, 12),
    (11, HOME, "Made Shot", "Layup", "2:0", 13, 14),
    (10, AWAY, "Missed Shot", "Layup", ":", 22),
    (10, AWAY, "Rebound", "", ":", 23),
    (9, HOME, "Foul", "Shooting", ":", 15, 24),
    (9, AWAY, "Free Throw", "Free Throw 1 of 2", "2:1", 24),
    (9, HOME, "Substitution", "", ":", 15, 16),
    (9, AWAY, "Free Throw", "Free Throw 2 of 2", "2:2", 24),
    (8, HOME, "Missed Shot", "Layup", ":", 16),
    (8, AWAY, "Free Throw", "Free Throw Technical", "2:3", 24),
    (7, HOME, "Turnover", "Bad Pass", ":", 11, 25),
    (6, AWAY, "Made Shot", "Dunk", "2:5", 25),
]


@pytest.fixture(scope="module")
def game(spark, tmp_path_factory) -> Archive:
    actions, participants = [], []
    for seq, (minutes, team, action_type, sub_type, score, *players) in enumerate(
        GAME_EVENTS
    ):
        action = {
            "action_number": seq,
            "clock": f"PT{minutes}M00S",
            "period": 1,
            "team_id": team,
        }
        action |= {"action_type": action_type, "sub_type": sub_type}
        action["score_home"], action["score_away"] = score.split(":")
        participant = {"eventnum": seq}
        for slot, player in enumerate(players, start=1):
            participant |= {
                f"player{slot}_id": player,
                f"player{slot}_team_id": player // 10,
            }
        actions.append({"game_id": "g", "seq": seq, **action})
        participants.append({"game_id": "g", "seq": seq, **participant})
    data_dir = tmp_path_factory.mktemp("game")
    return Archive(
        spark,
        write_tables(data_dir, play_actions=actions, play_participants=participants),
    )


def test_technical_free_throw_does_not_split_possession(game):
    columns = "start_seq", "end_seq", "team_id", "points", "last_type"
    assert collect_tuples(split_into_possessions(game.timeline), *columns) == [
        (1, 1, HOME, 2, "Shot"),
        (2, 7, AWAY, 2, "Free Throw"),
        (8, 10, HOME, 0, "Turnover"),
        (11, 11, AWAY, 2, "Shot"),
    ]


def test_detects_away_team_comeback_and_scoring_run(game):
    assert collect_tuples(scoring.game_flow(game.timeline)) == [
        ("g", -3, 1, 1, 2, 3, 2)
    ]
    assert collect_tuples(scoring.find_scoring_runs(game.timeline, min_points=5)) == [
        ("g", 5, 11, AWAY, 5, 4)
    ]


def test_substitution_does_not_split_free_throw_trip(game):
    trips = incidents.group_free_throw_trips(game.timeline, game.participants)
    assert collect_tuples(trips) == [("g", 5, 24, 2, 2, 2), ("g", 9, 24, None, 1, 1)]


def test_computes_player_and_team_box_scores(game):
    player_box_scores = compute_box_scores(game.events)
    assert collect_tuples(
        player_box_scores.filter("points + assists > 0"),
        "player_id",
        "points",
        "assists",
    ) == [
        (13, 2, 0),
        (14, 0, 1),
        (24, 3, 0),
        (25, 2, 0),
    ]
    team_box_scores = compute_team_box_scores(game.timeline)
    assert collect_tuples(
        team_box_scores, "team_id", "points", "offensive_rebounds", "turnovers"
    ) == [(HOME, 2, 0, 1), (AWAY, 5, 1, 0)]


def test_substitution_splits_minutes_and_points_between_lineups(game):
    plus_minus = compute_plus_minus(game.timeline, game.participants).filter(
        "player_id IN (11, 15, 16, 25)"
    )
    assert collect_tuples(
        plus_minus, "player_id", "minutes", "points_for", "points_against"
    ) == [
        (11, 6.0, 2, 5),
        (15, 3.0, 2, 1),
        (16, 3.0, 0, 4),
        (25, 6.0, 5, 2),
    ]
    lineup_ratings = compute_lineup_ratings(game.timeline, game.participants)
    assert collect_tuples(
        lineup_ratings, "lineup", "plays", "points_for", "points_against"
    ) == [
        ("11-12-13-14-15", 6, 2, 1),
        ("11-12-13-14-16", 5, 0, 4),
        ("21-22-23-24-25", 11, 5, 2),
    ]
