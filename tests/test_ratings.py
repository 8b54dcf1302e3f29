"""Test the iterative jobs against brute-force implementations in plain Python and NumPy."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from playframe.analytics.jobs import assist_pagerank, teammate_distance
from playframe.models.jobs import adjusted_plus_minus, team_elo, team_margin_ratings
from playframe.operators.skew import MAX_GROUP_ROWS
from tests.support import get_reference_rows, settings


@pytest.fixture(params=["whole_groups", "split_groups"])
def either_way(request, spark):
    with settings(
        spark, {MAX_GROUP_ROWS: 2} if request.param == "split_groups" else {}
    ):
        yield


def group_rows(rows, *keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_pagerank(spark, messy_dir):
    edges = get_reference_rows(messy_dir, "assist_network")
    players = sorted(
        {edge[id_col] for edge in edges for id_col in ("passer_id", "scorer_id")}
    )
    weights = np.zeros((len(players), len(players)))
    for edge in edges:
        weights[players.index(edge["scorer_id"]), players.index(edge["passer_id"])] = (
            edge["assists"]
        )
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(players), 1 / len(players))
    for _ in range(20):
        scores = 0.15 / len(players) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    assert dict(assist_pagerank(spark, messy_dir).collect()) == pytest.approx(
        dict(zip(players, scores)), abs=1e-12
    )


def test_teammate_distance(spark, sample_dir):
    appearances = get_reference_rows(sample_dir, "appearances")
    game_counts = Counter(
        player for player, _ in group_rows(appearances, "player_id", "game_id")
    )
    rosters = [
        {row["player_id"] for row in rows}
        for rows in group_rows(appearances, "game_id", "team_id").values()
    ]
    distances, frontier, depth = (
        {},
        {min(game_counts, key=lambda player: (-game_counts[player], player))},
        0,
    )
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            player for roster in rosters if roster & frontier for player in roster
        } - distances.keys()
        depth += 1
    expected = [
        (player, count, distances.get(player))
        for player, count in sorted(game_counts.items())
    ]
    assert (
        teammate_distance(spark, sample_dir).orderBy("player_id").collect() == expected
    )
    assert depth > 2


def test_elo(spark, messy_dir, either_way):
    games = [
        game
        for game in get_reference_rows(messy_dir, "team_games")
        if game["date"] and game["season"] is not None
    ]
    ratings = defaultdict(lambda: 1500.0)
    expected = {}
    for (season, date), daily_games in sorted(
        group_rows(games, "season", "date").items()
    ):
        residuals_by_team = defaultdict(list)
        for game in daily_games:
            opponent = game["away"] if game["at_home"] else game["home"]
            rating_diff = ratings[season, opponent] - ratings[season, game["team"]]
            residuals_by_team[game["team"]].append(
                game["won"] - 1 / (1 + 10 ** (rating_diff / 400))
            )
        for team, residuals in residuals_by_team.items():
            ratings[season, team] += 20 * np.mean(residuals)
            expected[season, team, date, len(residuals)] = ratings[season, team]
    actual = team_elo(spark, messy_dir).collect()
    assert len(actual) == len(expected)
    assert {row[:4]: row.rating for row in actual} == pytest.approx(expected, abs=1e-9)


def test_margin_ratings(spark, messy_dir, either_way):
    games_by_season = defaultdict(list)
    for rows in group_rows(
        get_reference_rows(messy_dir, "last_fetch"), "game_id"
    ).values():
        valid_rows = {
            row["separator"]: row
            for row in rows
            if row["wl"] in ("W", "L") and row["pts"] and row["team_id"]
        }
        home, away = valid_rows.get("vs."), valid_rows.get("@")
        if (
            len(rows) == 2
            and home
            and away
            and home["team_id"] != away["team_id"]
            and home["season"] is not None
        ):
            games_by_season[home["season"]].append(
                (home["team_id"], away["team_id"], home["pts"] - away["pts"])
            )
    expected = []
    for season, games in sorted(games_by_season.items()):
        teams = sorted({team for game in games for team in game[:2]})
        design = np.array(
            [
                [(team == home) - (team == away) for team in teams] + [1]
                for home, away, _ in games
            ]
        )
        solution = np.linalg.solve(
            design.T @ design + np.eye(len(teams) + 1),
            design.T @ [game[2] for game in games],
        )
        for team, games_played, rating in zip(
            teams, np.abs(design).sum(axis=0), solution
        ):
            expected.append(
                pytest.approx(
                    (season, team, games_played, rating, solution[-1]), abs=1e-4
                )
            )
    assert (
        sorted(map(tuple, team_margin_ratings(spark, messy_dir).collect())) == expected
    )
    assert len(expected) > 5


@pytest.mark.parametrize("folder", ["messy_dir", "sample_dir"])
def test_adjusted_plus_minus(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    on_court_by_play = group_rows(
        get_reference_rows(data_dir, "players_on_court"), "game_id", "seq"
    )
    lineups, points = [], []
    for possession in get_reference_rows(data_dir, "possessions"):
        on_court_rows = on_court_by_play[possession["game_id"], possession["start_seq"]]
        lineup = [
            (row["player_id"], 1 if row["team_id"] == possession["team_id"] else -1)
            for row in on_court_rows
        ]
        if len(lineup) == 10 and sum(sign for _, sign in lineup) == 0:
            lineups.append(lineup)
            points.append(100 * possession["points"])
    possession_counts = Counter(player for lineup in lineups for player, _ in lineup)
    feature_index = {
        feature: i
        for i, feature in enumerate(
            (player, sign) for player in sorted(possession_counts) for sign in (1, -1)
        )
    }
    design = np.zeros((len(lineups), len(feature_index)))
    for row, lineup in zip(design, lineups):
        row[[feature_index[feature] for feature in lineup]] = [
            sign for _, sign in lineup
        ]
    expected = np.linalg.solve(
        design.T @ design + 2000 * np.eye(len(feature_index)),
        design.T @ (points - np.mean(points)),
    )

    actual = adjusted_plus_minus(spark, data_dir).orderBy("player_id").collect()
    assert [row[:2] for row in actual] == sorted(possession_counts.items())
    assert [
        effect for row in actual for effect in (row.offence, row.defence)
    ] == pytest.approx(expected, abs=0.005)
