"""Tests for lineup repair on handwritten games and on sample games with masked substitutions."""

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, size, when

from playframe.analytics.lineup_repair import repair_lineups
from playframe.operators.skew import MAX_GROUP_ROWS
from playframe.plans.archive import Archive
from playframe.plans.timeline import build_timeline
from tests.made_up import table
from tests.support import assert_same_rows, get_reference_rows, settings, collect_tuples

# Play sequences for one team: an int is a rebound by that player, a tuple is a substitution (out, in), "end" ends the period.
LINEUP_SCENARIOS = {
    "recorded": [1, 2, 3, 4, (5, 6), 6],
    "missing": [5, 1, 2, 3, 4, 1, 2, 3, 4, 6],
    "silent": [1, 2, 3, 4, 5, 5, (5, 6), "end", 1, 2, 3, 4],
    "contradicted": [1, 2, 3, (5, 6), 6, 4, 1, 2, 3, 5, 6, 1, 2, 3],
    "few": [1, 2],
}


def make_scenario_feeds(spark, scenarios=LINEUP_SCENARIOS, first_seq=0):
    actions, participants = [], []
    for game_id, plays in scenarios.items():
        for seq, play in enumerate(plays):
            play_key = {"game_id": game_id, "seq": first_seq + seq}
            action_type, players = {
                int: ("Rebound", [play]),
                tuple: ("Substitution", play),
                str: ("period", []),
            }[type(play)]
            period = 1 + plays[:seq].count("end")
            actions.append(
                {
                    **play_key,
                    "action_number": seq,
                    "period": period,
                    "action_type": action_type,
                }
            )
            slots = {
                f"player{slot}_id": player
                for slot, player in enumerate(players, start=1)
            }
            participants.append(
                {
                    **play_key,
                    "eventnum": seq,
                    "player1_team_id": 9,
                    "player2_team_id": 9,
                    **slots,
                }
            )
    return build_timeline(table(spark, "play_actions", actions)), table(
        spark, "play_participants", participants
    )


def test_repairs_each_type_of_lineup_gap(spark):
    repaired = repair_lineups(*make_scenario_feeds(spark)).collect()
    actual = {(row.game_id, row.seq): (row.players, row.repair) for row in repaired}
    assert len(actual) == sum(map(len, LINEUP_SCENARIOS.values()))
    assert actual["recorded", 4] == ([1, 2, 3, 4, 5], "none")
    assert actual["recorded", 5] == ([1, 2, 3, 4, 6], "none")
    assert actual["missing", 4] == ([1, 2, 3, 4, 5], "trimmed")
    assert actual["missing", 5] == ([1, 2, 3, 4, 6], "trimmed")
    assert actual["silent", 9] == ([1, 2, 3, 4, 5], "filled")
    assert actual["contradicted", 5] == ([1, 2, 3, 4, 6], "trimmed")
    assert actual["contradicted", 12] == ([1, 2, 3, 5, 6], "trimmed")
    assert actual["few", 0] == ([1, 2], "incomplete")


def brute_force_lineups(plays: list) -> list[list[int]]:
    """Compute the reference five-player lineup for each play of a single period, one play at a time."""
    stints_by_player = defaultdict(list)
    event_counts = Counter()
    for seq, play in enumerate(plays):
        for player, kind in (
            zip(play, ("out", "in")) if isinstance(play, tuple) else [(play, "plays")]
        ):
            event_counts[player] += 1
            if (
                kind == "in"
                or not stints_by_player[player]
                or stints_by_player[player][-1][-1][1] == "out"
            ):
                stints_by_player[player].append([])
            stints_by_player[player][-1].append((seq, kind))
    intervals = []
    for player, stints in stints_by_player.items():
        for prev_stint, stint, next_stint in zip(
            [[(-1, "")], *stints], stints, [*stints[1:], [(len(plays), "")]]
        ):
            (first, first_kind), (last, last_kind) = stint[0], stint[-1]
            bounds = first if first_kind == "in" else prev_stint[-1][0], (
                last if last_kind == "out" else next_stint[0][0]
            )
            intervals.append((*bounds, first, last, player))
    fallback_players = sorted(
        event_counts, key=lambda player: (-event_counts[player], player)
    )
    lineups = []
    for seq in range(len(plays)):
        candidates = [
            stint for lower, upper, *stint in intervals if lower < seq <= upper
        ]
        sort_keys = [
            (max(first - seq, seq - last, 0), last - first, player)
            for first, last, player in candidates
        ]
        lineups.append(
            sorted(
                list(
                    dict.fromkeys(
                        [
                            *(player for *_, player in sorted(sort_keys)),
                            *fallback_players,
                        ]
                    )
                )[:5]
            )
        )
    return lineups


@pytest.mark.parametrize("first_seq", [0, 1_880])
def test_long_period_matches_brute_force_regardless_of_seq_offset(spark, first_seq):
    rng = random.Random(1)
    on_court = [1, 2, 3, 4, 5]
    plays = [1]
    # Player 1 appears in one play but stays on court throughout. About 20% of substitutions are not recorded.
    while len(plays) < 5_000:
        slot = rng.randrange(1, 5)
        substitute = rng.randrange(2, 41)
        if rng.random() < 0.1 and substitute not in on_court:
            plays += [(on_court[slot], substitute)] * (rng.random() < 0.8)
            on_court[slot] = substitute
        plays.append(rng.choice(on_court[1:]))
    repaired = repair_lineups(
        *make_scenario_feeds(spark, {"long": plays}, first_seq)
    ).orderBy("seq")
    assert [row.players for row in repaired.collect()] == brute_force_lineups(plays)


def test_fills_lineup_with_least_active_player_when_all_others_are_subbed_out(spark):
    substitutions = [(player, player + 1) for player in range(5, 39)]
    plays = [*range(1, 41), "end", 1, 2, 3, 4, *substitutions, (39, 4), 1]
    last_row = (
        repair_lineups(*make_scenario_feeds(spark, {"deep bench": plays}))
        .orderBy(desc("seq"))
        .first()
    )
    assert (last_row.players, last_row.repair) == ([1, 2, 3, 4, 40], "filled")


def test_keeps_every_play_with_missing_roster_or_third_team(spark):
    teams = {"no roster": [7, 8], "no team": [None], "three": [7, 8, 9]}
    actions = [
        {"game_id": game, "seq": seq, "team_id": team}
        for game in teams
        for seq, team in enumerate(teams[game])
    ]
    participants = [
        {"game_id": "three", "seq": team, "player1_id": team, "player1_team_id": team}
        for team in teams["three"]
    ]
    timeline = build_timeline(table(spark, "play_actions", actions))
    repaired = repair_lineups(timeline, table(spark, "play_participants", participants))
    expected = {
        (row["game_id"], row["seq"], team, "incomplete")
        for row in actions
        for team in teams[row["game_id"]]
    }
    assert (
        set(collect_tuples(repaired, "game_id", "seq", "team_id", "repair")) == expected
    )


def test_recovers_lineups_when_20_percent_of_substitutions_are_masked(
    spark, sample_dir
):
    on_court = pd.DataFrame(get_reference_rows(sample_dir, "players_on_court"))
    true_lineups = (
        on_court.groupby(["game_id", "seq", "team_id"])
        .player_id.agg(sorted)
        .rename("truth")
        .reset_index()
    )
    archive = Archive(spark, sample_dir)
    is_masked = (col("type") == "Substitution") & (
        pmod(F.hash("game_id", "seq"), 5) == 0
    )
    masked_timeline = archive.timeline.withColumn("type", when(~is_masked, col("type")))

    repaired = repair_lineups(masked_timeline, archive.participants).toPandas()
    assert (repaired.groupby(["game_id", "seq"]).size() == 2).all()
    assert len(repaired) == 2 * archive.timeline.count()
    has_roster = repaired.game_id.isin(
        archive.participants.select("game_id").distinct().toPandas().game_id
    )
    assert (repaired.players.map(set).map(len) == 5 * has_roster).all()
    joined = repaired.merge(true_lineups[true_lineups.truth.map(len) == 5])
    is_correct = joined.players.map(list) == joined.truth
    assert (joined.repair != "none").mean() > 0.2
    assert is_correct[joined.repair != "none"].mean() > 0.7
    assert is_correct.mean() > 0.85


def test_splitting_skewed_games_does_not_change_lineups_on_messy_data(spark, messy_dir):
    def run_repair():
        archive = Archive(spark, messy_dir)
        return repair_lineups(archive.timeline, archive.participants)

    unsplit_df = run_repair()
    assert (
        unsplit_df.count()
        == unsplit_df.select("game_id", "seq", "team_id").distinct().count()
        > 0
    )
    assert unsplit_df.where(
        (size("players") == 5) == (col("repair") == "incomplete")
    ).isEmpty()
    with settings(spark, {MAX_GROUP_ROWS: 40}):
        assert_same_rows(run_repair(), unsplit_df)
