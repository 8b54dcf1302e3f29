"""Test participant recovery from play descriptions on a synthetic game and against the sample participant feed."""

from playframe.catalog import JOBS
from playframe.operators.per_game import PLAYS_PER_TASK
from playframe.operators.skew import MAX_GROUP_ROWS
from playframe.plans.archive import Archive
from tests.made_up import make_rows, write_tables
from tests.support import settings, collect_tuples

# Pairs of (action number, team ID, person ID, type, description) and expected player slots.
# Both teams have a player named Vale.
PLAYS = [
    (
        (1, 1, 11, "Jump Ball", "Vale jumps against Vale, ball to Van Dorn Jr."),
        (11, 21, 12),
    ),
    ((2, 2, 21, "Rebound", "Vale takes the rebound | note by Moss"), (21, None, None)),
    (
        (
            3,
            1,
            12,
            "Made Shot",
            " Van Dorn Jr. Step Back Jump Shot from 9 ft, fed by Vale\n",
        ),
        (12, 11, None),
    ),
    ((4, 2, 22, "Missed Shot", "MISS Éšk Layup from 2 ft"), (22, None, 11)),
    ((4, 1, 11, "", "Vale BLOCK"), (22, None, 11)),
    ((5, 1, None, "Turnover", "Van Dorn Jr. gives it away: Bad Pass"), (12, 22, None)),
    ((5, 2, 22, " ", "Éšk STEAL"), (12, 22, None)),
    ((6, 2, 22, "Substitution", "Moss replaces Éšk"), (22, 23, None)),
    ((7, 1, 11, "SUBSTITUTION", "Reed replaces Vale"), (11, 13, None)),
    ((8, 1, 13, "Foul", None), (13, None, None)),
    ((9, 1, 13, "Substitution", "Twin replaces Reed"), (13, None, None)),
    ((None, 2, 21, "Violation", "Kicked Ball by Vale"), (21, None, None)),
    ((None, 0, 0, "period", "Period 1 ends"), (None, None, None)),
]


def test_resolves_names_to_player_ids_with_and_without_game_splitting(spark, tmp_path):
    columns = "game_id seq action_number team_id person_id action_type description"
    actions = make_rows(
        columns, *(("g", seq, *action) for seq, (action, _) in enumerate(PLAYS))
    )
    player_list = make_rows(
        "id full_name",
        (23, "Ada Moss"),
        (31, "A Twin"),
        (32, "B Twin"),
        (33, "Other Reed"),
    )
    player_records = make_rows("person_id last_name", (13, " Reed\t"))
    data_dir = write_tables(
        tmp_path,
        play_actions=actions[::-1] * 2,
        player_list=player_list,
        player_records=player_records,
    )
    expected = [("g", seq, *slots) for seq, (_, slots) in enumerate(PLAYS)]
    assert collect_tuples(JOBS["participant_recovery"](spark, data_dir)) == expected
    with settings(spark, {MAX_GROUP_ROWS: 4}):
        assert collect_tuples(JOBS["participant_recovery"](spark, data_dir)) == expected


def test_name_lookup_is_shuffled_by_game_when_too_large_to_broadcast(
    spark, tmp_path, capsys
):
    columns = "game_id seq action_number team_id person_id action_type description"
    actions = make_rows(
        columns,
        *(
            (game_id, seq, *action)
            for game_id in "gh"
            for seq, (action, _) in enumerate(PLAYS)
        ),
    )
    player_list = make_rows(
        "id full_name",
        (13, "A Reed"),
        (23, "Ada Moss"),
        (31, "A Twin"),
        (32, "B Twin"),
        (33, "B Reed"),
    )
    player_list += make_rows("id full_name", (41, "A Fern"), (42, "A Rook"))
    data_dir = write_tables(
        tmp_path, play_actions=actions[::-1] * 2, player_list=player_list
    )
    with settings(
        spark,
        {
            MAX_GROUP_ROWS: 32,
            PLAYS_PER_TASK: 30,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        (recovered_df := JOBS["participant_recovery"](spark, data_dir)).explain()
        assert collect_tuples(recovered_df) == [
            (game_id, seq, *slots)
            for game_id in "gh"
            for seq, (_, slots) in enumerate(PLAYS)
        ]
    plan = capsys.readouterr().out
    assert "RLIKE" not in plan
    assert "first(listed_name" in plan and "first(sole_bearer" in plan


def test_recovered_slots_match_participant_feed(spark, sample_dir):
    events_df = Archive(spark, sample_dir).events
    true_slot_exprs = (f"players[{slot - 1}] AS true{slot}" for slot in (1, 2, 3))
    ground_truth_df = events_df.selectExpr(
        "game_id", "seq", "type", "candidates", *true_slot_exprs
    )
    merged_pdf = (
        JOBS["participant_recovery"](spark, sample_dir)
        .toPandas()
        .merge(ground_truth_df.toPandas(), validate="1:1")
    )
    assert len(merged_pdf) == events_df.count()
    for slot in (1, 2, 3):
        comparable_pdf = merged_pdf[
            (merged_pdf.candidates > 0) & ((merged_pdf.type != "Foul") | (slot != 2))
        ]
        actual = comparable_pdf[f"player{slot}_id"]
        expected = comparable_pdf[f"true{slot}"]
        assert (actual == expected).sum() > max(
            0.98 * actual.count(), 0.98 * expected.count()
        )
