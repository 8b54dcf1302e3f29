"""Tests comparing JSON validation with Python's strict parser. The malformed bodies are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playframe.catalog import JOBS
from playframe.functions.documents import json_kind
from playframe.sources.requests import PROFILES
from tests.made_up import fetch_time, make_response, make_result_set, write_tables
from tests.support import collect_tuples

TRAILING_CONTENT_CASES = [
    '1,"x":2',
    '{"m":"busy"},"code":503',
    '1,"~complete":true} junk',
    "{},{}",
    "{}]",
    '1},{"a":2',
    "1],[2",
]
JSON_FRAGMENTS = [
    *'{}[],:"\\ \t\n\x0c\xa0﻿',
    "",
    "1",
    "-",
    "e",
    "null",
    '"k":',
    ',"k":1',
    ",{}",
    "'",
    "/**/",
    "NaN",
    "0",
]

values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=3),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children, max_size=3),
    max_leaves=5,
)
json_fragments = st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=2).map("".join)


def classify_strict_json(body: str) -> str | None:
    try:
        return "null" if json.loads(body, parse_constant=int) is None else "value"
    except ValueError:
        return None


def test_json_kind_matches_strict_parser_on_mutated_json(spark):
    bodies = set(TRAILING_CONTENT_CASES)

    @settings(max_examples=600, derandomize=True, deadline=None, database=None)
    @given(
        values.map(lambda value: json.dumps(value, ensure_ascii=False)),
        json_fragments,
        json_fragments,
    )
    def collect_mutations(text: str, prefix: str, suffix: str) -> None:
        bodies.update(
            [
                text,
                prefix + text,
                text + suffix,
                prefix + text + suffix,
                text + prefix + text,
            ]
        )
        for offset in range(len(text)):
            bodies.update(
                [text[:offset], text[offset:], text[:offset] + suffix + text[offset:]]
            )

    collect_mutations()
    actual_df = spark.createDataFrame(
        [(body,) for body in bodies], "body string"
    ).select("body", json_kind(col("body")))
    assert dict(actual_df.collect()) == {
        body: classify_strict_json(body) for body in bodies
    }


@pytest.mark.parametrize(
    ("name", "column", "expected"),
    [
        ("raw_players", "person_id", 7),
        ("response_compaction", "kept_at", fetch_time(0)),
        ("stream_response_ingest", "fetched_at", fetch_time(0)),
    ],
)
def test_malformed_refetch_does_not_replace_valid_response(
    spark, tmp_path, name, column, expected
):
    bodies = make_result_set(["PERSON_ID"], [7]), *TRAILING_CONTENT_CASES
    responses = [
        make_response(PROFILES, "PlayerID=7", body, hour)
        for hour, body in enumerate(bodies)
    ]
    assert collect_tuples(
        JOBS[name](spark, write_tables(tmp_path, responses=responses)), column
    ) == [(expected,)]
