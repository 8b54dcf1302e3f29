"""Tests for response decoding and validation. The malformed bodies are synthetic."""

import json
import os
from datetime import datetime

import pytest

from playframe.sources import feeds, inference
from playframe.sources.calls import resolve_calls
from playframe.sources.files import (
    import_response_files,
    read_response_files,
    response_file_path,
)
from playframe.sources.positional import union_result_sets_by_position
from playframe.sources.requests import ACTIONS, PARTICIPANTS, PROFILES, SEASON_LISTS
from playframe.sources.validation import quarantine_responses
from tests.made_up import (
    fetch_time,
    make_shooter_response,
    make_shots_response,
    make_response,
    make_result_set,
    table,
)
from tests.support import count_scanned_rows, settings, collect_tuples


def profiles(spark, *bodies: str):
    return table(
        spark,
        "responses",
        [
            make_response(PROFILES, f"PlayerID={n}", body)
            for n, body in enumerate(bodies)
        ],
    )


def test_maps_cells_to_columns_using_per_response_headers(spark):
    responses = profiles(
        spark,
        make_result_set(["PERSON_ID", "WEIGHT", "EXTRA"], [1, 215, "x"], ["2", " 215"]),
        make_result_set(["weight", "personId"], ["", 3.0]),
        make_result_set(["PERSON_ID"]),
    )
    records = feeds.raw_players(responses)
    assert collect_tuples(records, "seq", "person_id", "weight") == [
        (0, None, ""),
        (0, 1, "215"),
        (1, 2, " 215"),
    ]


def test_malformed_row_or_later_result_set_does_not_drop_valid_rows(spark):
    body = json.dumps(
        {
            "resultSets": [
                {"headers": ["PERSON_ID"], "rowSet": [[1], "junk", None, [4]]},
                7,
            ]
        }
    )
    records = feeds.raw_players(profiles(spark, body))
    assert collect_tuples(records, "seq", "person_id") == [
        (0, 1),
        (1, None),
        (2, None),
        (3, 4),
    ]


def test_malformed_action_does_not_drop_valid_actions(spark):
    body = json.dumps(
        {
            "game": {
                "gameId": 12,
                "actions": [{"period": "2", "scoreHome": 3}, [], {"period": {}}],
            }
        }
    )
    actions = feeds.decode_raw_plays(
        table(spark, "responses", [make_response(ACTIONS, "k", body)])
    )
    assert collect_tuples(actions, "seq", "period", "score_home") == [
        (0, 2, "3"),
        (1, None, None),
        (2, None, None),
    ]
    assert collect_tuples(actions, "game_id") == [("12",)] * 3


def test_all_columns_unions_by_name_and_widens_types(spark):
    responses = profiles(
        spark,
        make_result_set(["onRoster", "SHARE", "JERSEY", "a.b"], [True, 1, 23, None]),
        make_result_set(
            ["SHARE", "JERSEY", "ON_ROSTER", "CAPS"], [0.5, "00", False, 3]
        ),
    )
    extra_columns_df = feeds.raw_players(responses, all_columns=True).drop(
        *feeds.raw_players(responses).columns
    )
    assert extra_columns_df.columns == ["a.b", "caps", "jersey", "on_roster", "share"]
    assert collect_tuples(extra_columns_df) == [
        (None, None, "23", True, 1.0),
        (None, 3, "00", False, 0.5),
    ]


def test_all_columns_unions_action_fields_by_name(spark):
    body = json.dumps(
        {
            "game": {
                "actions": [
                    {"clipReady": 1, "xLegacy": 5},
                    {"clip_ready": 0.5, "XLegacy": 6},
                ]
            }
        }
    )
    actions = feeds.decode_raw_plays(
        table(spark, "responses", [make_response(ACTIONS, "k", body)]), all_columns=True
    )
    assert collect_tuples(actions, "x_legacy", "clip_ready") == [(5, 1.0), (6, 0.5)]


def test_enforces_configurable_payload_column_limit(spark):
    responses = profiles(spark, make_result_set(["A", "B", "C"]))
    with settings(spark, {inference.MAX_PAYLOAD_COLUMNS: 2}), pytest.raises(
        ValueError, match="more than 2 columns"
    ):
        feeds.raw_players(responses, all_columns=True)
    with settings(spark, {inference.MAX_PAYLOAD_COLUMNS: 3}):
        assert feeds.raw_players(responses, all_columns=True).columns[-3:] == [
            "a",
            "b",
            "c",
        ]


def make_raw_result_set(headers: str, *rows: str) -> str:
    return f'{{"resultSets": [{{"headers": {json.dumps(headers.split())}, "rowSet": [{", ".join(rows)}]}}]}}'


def test_infers_types_from_json_literals(spark):
    rows = (
        '[99999999999999999999, 1e2, {"a":1,"a":2}, "true", false, "7 \\" 8"]',
        "[-0, 1, null, true, true]",
    )
    responses = profiles(
        spark, make_raw_result_set("HUGE POWER OBJECT MIXED FLAG QUOTED", *rows)
    )
    assert collect_tuples(
        inference.infer_header_types(responses),
        "header",
        "inferred_type",
        "cells",
        "null_cells",
    ) == [
        ("FLAG", "boolean", 2, 0),
        ("HUGE", "bigint", 2, 0),
        ("MIXED", "string", 2, 0),
        ("OBJECT", "string", 2, 1),
        ("POWER", "double", 2, 0),
        ("QUOTED", "string", 2, 1),
    ]
    assert collect_tuples(feeds.raw_players(responses, all_columns=True), "huge") == [
        (0.0,),
        (1e20,),
    ]


def test_duplicate_json_key_with_malformed_row_drops_no_rows(spark):
    responses = profiles(
        spark,
        make_raw_result_set(
            "PERSON_ID SCHOOL", '[1, {"a":1,"a":2}]', '"[2]"', '[3, "[x]"]'
        ),
    )
    assert collect_tuples(quarantine_responses(responses), "status", "row_count") == [
        ("ok", 3)
    ]
    actual = collect_tuples(feeds.raw_players(responses), "seq", "person_id", "school")
    assert actual == [(0, 1, '{"a":1,"a":2}'), (1, None, None), (2, 3, "[x]")]


def test_positional_union_preserves_number_formatting(spark):
    result = union_result_sets_by_position(
        profiles(
            spark,
            make_raw_result_set(
                "A B C D E", '[12345678.5, 1.50, 1e2, "1.50 \\"t", null]'
            ),
        )
    )
    assert collect_tuples(result.stacked, "cells") == [
        (["12345678.5", "1.50", "1e2", '1.50 "t', None],)
    ]


@pytest.mark.parametrize(("endpoint", "version"), [(PARTICIPANTS, 2), (ACTIONS, 3)])
def test_strict_mode_raises_on_missing_envelope_but_skips_invalid_json(
    spark, endpoint, version
):
    invalid_responses = table(
        spark,
        "responses",
        [make_response(endpoint, "a", "<html>"), make_response(endpoint, "b", "null")],
    )
    assert (
        feeds.decode_raw_plays(
            invalid_responses, version=version, strict=True
        ).collect()
        == []
    )
    error_responses = table(
        spark, "responses", [make_response(endpoint, "GameID=7", '{"message": "busy"}')]
    )
    assert feeds.decode_raw_plays(error_responses, version=version).collect() == []
    with pytest.raises(Exception, match="lacks its envelope: GameID=7"):
        feeds.decode_raw_plays(error_responses, version=version, strict=True).collect()


def test_rejects_unknown_feed_version(spark):
    with pytest.raises(ValueError, match="versions 2 and 3"):
        feeds.decode_raw_plays(table(spark, "responses", []), version=4)


@pytest.mark.parametrize("wanted", [2, 1000])
def test_game_id_filter_is_consistent_for_small_and_large_id_sets(spark, wanted):
    responses = table(
        spark,
        "responses",
        [
            make_shots_response("1", 0),
            make_shots_response("x", 0),
            make_shooter_response("1", 9),
        ],
    )
    game_ids = spark.createDataFrame(
        [(str(n),) for n in range(wanted)] * 2, "game_id string"
    )
    for version in (2, 3):
        assert collect_tuples(
            feeds.decode_raw_plays(responses, game_ids, version=version), "game_id"
        ) == [("1",)]


def test_filters_season_lists_by_year_range(spark):
    keys = ["Season=1998-99", "Page=3&Season=1999-00", "Season=1999", "Season=2000"]
    responses = table(
        spark,
        "responses",
        [
            make_response(SEASON_LISTS, key, make_result_set(["PTS"], [1]))
            for key in keys
        ],
    )
    assert collect_tuples(feeds.raw_games(responses, 1999, 1999), "request_key") == [
        (keys[1],),
        (keys[2],),
    ]


def test_resolves_call_to_latest_valid_body_regardless_of_parameter_order(spark):
    cached_responses = [
        make_response("e", "A=2&A1=1", body, hour)
        for hour, body in enumerate(["1", "2", "{"])
    ]
    params = [{"name": "A1", "value": "1"}, {"name": "B"}, {"name": "A", "value": "2"}]
    calls = [
        {"request_id": 1, "endpoint": "e", "params": params},
        {"request_id": 2, "endpoint": "e"},
    ]
    resolved_df = resolve_calls(
        table(spark, "api_requests", calls),
        table(spark, "responses", cached_responses * 2),
    )
    assert collect_tuples(resolved_df, "request_id", "body") == [(1, "2")]


def test_quarantines_invalid_responses_with_body_and_reason(spark, tmp_path):
    bodies = [
        make_result_set(["A"], [1]),
        make_result_set(["A"]),
        '{"resultSets": [{"rowSet": []}]}',
        "null",
        "<html>",
    ]
    quarantine_responses(profiles(spark, *bodies), str(tmp_path / "checked"))
    accepted_df = spark.read.parquet(f"{tmp_path}/checked/disposition=accepted")
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/checked/disposition=quarantined"
    ).select("status", "body")
    assert collect_tuples(accepted_df, "status", "row_count") == [
        ("empty", 0),
        ("ok", 1),
    ]
    assert collect_tuples(quarantined_df) == [
        ("json_null", "null"),
        ("no_envelope", bodies[2]),
        ("not_json", "<html>"),
    ]


def test_positional_union_flags_header_mismatch_and_rejects_column_count_mismatch(
    spark,
):
    bodies = (
        "[]",
        make_result_set(["ID", "NAME"], [1, "a"], [2]),
        make_result_set(["NAME", "ID"], [True, 3]),
    )
    result = union_result_sets_by_position(profiles(spark, *bodies))
    columns = result.cell("ID"), result.cell("AGE"), "same_header"
    assert collect_tuples(result.stacked, *columns) == [
        ("1", None, True),
        ("true", None, False),
    ]
    assert collect_tuples(result.set_aside, "cells") == [(["2"],)]


def test_imports_files_into_response_table_and_tolerates_corrupt_files(spark, tmp_path):
    multiline_json = json.dumps(
        json.loads(make_result_set(["A"], ["é"], [2])), indent=2, ensure_ascii=False
    )
    files = {
        "2025-03-09T02-30-00.000000_Page%3D2%26Season%3D2024.json": multiline_json.encode(),
        "Season=1999.json": b"{}",
        "cut.json": b'{"resultSets": [',
        "binary.json": b'"\xff\xfe"',
    }
    endpoint_dir = tmp_path / "loose" / SEASON_LISTS
    endpoint_dir.mkdir(parents=True)
    for name, content in files.items():
        (endpoint_dir / name).write_bytes(content)
        os.utime(endpoint_dir / name, (0, 86_400))
    totals = import_response_files(
        spark, str(endpoint_dir.parent), output=str(tmp_path / "packed")
    )
    assert collect_tuples(totals) == [
        (SEASON_LISTS, 4, sum(map(len, files.values())), 2, 2)
    ]
    imported_df = spark.read.parquet(f"{tmp_path}/packed/valid=true")
    assert collect_tuples(
        imported_df, "endpoint", "request_key", "fetched_at", "body"
    ) == [
        (SEASON_LISTS, "Page=2&Season=2024", fetch_time(2.5), multiline_json),
        (SEASON_LISTS, "Season=1999", datetime(1970, 1, 2), "{}"),
    ]


@pytest.mark.parametrize(
    ("endpoints", "read_back"),
    [
        ({}, 0),
        ({"a": "a", "b%2Fc": "b/c", "d+e": "d e", "100%": "100%"}, 0),
        ({"a": "a", "2024/b": "b"}, 1),
        ({f"e{number}": f"e{number}" for number in range(34)}, 2),
    ],
    ids=["empty", "encoded", "nested", "many"],
)
def test_file_import_computes_totals_during_write(
    spark, tmp_path, endpoints, read_back
):
    bodies = [make_result_set(["A"], [1], [2]).encode()] * 2 + [
        b"{}",
        b"null",
        b'{"cut": [',
        b'"\xff"',
    ]
    (input_dir := tmp_path / "loose").mkdir()
    for endpoint_dir in endpoints:
        (input_dir / endpoint_dir).mkdir(parents=True)
        for index, body in enumerate(bodies):
            (input_dir / endpoint_dir / f"{index}.json").write_bytes(body)
    totals = import_response_files(spark, str(input_dir), output=f"{tmp_path}/packed")
    assert collect_tuples(totals) == [
        (name, 6, sum(map(len, bodies)), 3, 4) for name in sorted(endpoints.values())
    ]
    assert count_scanned_rows(totals) == read_back * len(bodies)


def test_request_key_of_any_length_round_trips_through_file_path(spark, tmp_path):
    keys = ["", "A=1 +/+ é", "Ids=" + "_.é" * 150]
    for key in keys:
        file = tmp_path / response_file_path("a/b", key, fetch_time(1))
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("{}")
    actual = collect_tuples(
        read_response_files(spark, str(tmp_path)),
        "endpoint",
        "request_key",
        "fetched_at",
    )
    assert actual == [("a/b", key, fetch_time(1)) for key in keys]
