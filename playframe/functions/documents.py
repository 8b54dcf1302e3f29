"""Parsers for the two JSON response formats of the stats API.

    result set        {"resultSets": [{"headers": [...], "rowSet": [[...], ...]}, ...]}
    action document   {"game": {"gameId": ..., "actions": [{...}, ...]}}

Values are parsed as strings because the API may return the same column as either a number or a string.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
)

# Random sentinel that does not occur in any response body, used to mark parts of a body before parsing.
STRING_MARKER = f"~{secrets.token_hex(6)}"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
# Both patterns are anchored to the end of the previous match (\G), so they never lose track of string boundaries.
_NEXT_LITERAL_PATTERN = (
    rf'\G((?:[^"0-9tf-]++|"{_STRING_TAIL_PATTERN})*+)([0-9-][0-9.eE+-]*+|true|false)'
)
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}(?=\s*+:))*+")({_STRING_TAIL_PATTERN})'
)


def json_kind(body: Column) -> Column:
    """Return 'value' or 'null' if the body is exactly one JSON value, and SQL null otherwise.

    Spark's parsers ignore trailing content after the first value. To detect it, the body is wrapped in an array with a
    sentinel as the second element, and is skipped without being materialized. Only objects can be skipped, so any other
    body is embedded in an object twice, as a field and in an array: no trailing content is valid in both positions.
    """
    in_object = concat(lit('{"field":'), body, lit(',"list":['), body, lit("]}"))
    first_element = when(body.startswith("{"), body).otherwise(in_object)
    wrapped = concat(lit("["), first_element, lit(f',{{"{STRING_MARKER}":true}}]'))
    is_well_formed = get(
        from_json(
            wrapped, f"array<struct<`{STRING_MARKER}`: boolean>>", _STRICT_JSON_OPTIONS
        ),
        1,
    )[STRING_MARKER]
    return when(
        is_well_formed, when(body.rlike(r"\A\s*null"), "null").otherwise("value")
    )


def is_valid_body(body: Column) -> Column:
    """Return whether a response body is valid JSON other than `null`."""
    return json_kind(body).eqNullSafe("value")


def body_bytes(body: Column) -> Column:
    """Return the size of a body in UTF-8 bytes."""
    return octet_length(body).cast("long")


def quote_json_literals(body: Column, prefix: str = "") -> Column:
    """Quote every number and boolean in a valid body, prepending `prefix` and preserving formatting such as `1.50`."""
    return regexp_replace(body, _NEXT_LITERAL_PATTERN, f'$1"{prefix}$2"')


def _extract_marked_json(body: Column, path: str) -> Column:
    """Extract the JSON at `path`, marking string values so that none is mistaken for an array or object it encodes."""
    return get_json_object(
        regexp_replace(body, _NEXT_STRING_VALUE_PATTERN, f"$1{STRING_MARKER}$2"), path
    )


def _parse_marked_json(marked_json: Column, schema: str) -> Column:
    unmarked = replace(marked_json, lit(f'"{STRING_MARKER}'), lit('"'))
    return when(
        marked_json.startswith("[" if schema.startswith("array") else "{"),
        from_json(unmarked, schema),
    )


def _parse_list_leniently(body: Column, path: str, element_schema: str) -> Column:
    """Parse the array at `path`, setting malformed elements to null where `from_json` would reject the whole array.

    This is several times slower, so it is only used as a fallback when `from_json` returns no array.
    """
    elements = from_json(_extract_marked_json(body, path), "array<string>")
    return transform(
        elements, lambda element: _parse_marked_json(element, element_schema)
    )


def _fallback_if_missing(
    parsed: Column, required_field: str, **fallback: Column
) -> Column:
    """Return `parsed` if `required_field` is non-null, else a struct of `fallback`. The array ensures `parsed` is evaluated once."""
    valid = F.filter(array(parsed), lambda x: x[required_field].isNotNull())
    return coalesce(
        get(valid, 0), struct(*(value.alias(name) for name, value in fallback.items()))
    )


def _parse_first_result_set_as(
    body: Column, schema: str, required_field: str, **fallback: Column
) -> Column:
    parsed = get(
        from_json(body, f"resultSets array<{schema}>", _STRICT_JSON_OPTIONS)[
            "resultSets"
        ],
        0,
    )
    headers = _parse_marked_json(
        _extract_marked_json(body, "$.resultSets[0].headers"), "array<string>"
    )
    return _fallback_if_missing(parsed, required_field, headers=headers, **fallback)


def parse_first_result_set(body: Column) -> Column:
    """Parse the `headers` and `rowSet` of the first result set. Each is null unless it is an array."""
    rows = _parse_list_leniently(body, "$.resultSets[0].rowSet", "array<string>")
    return _parse_first_result_set_as(
        body,
        "struct<headers: array<string>, rowSet: array<array<string>>>",
        "rowSet",
        rowSet=rows,
    )


def parse_first_headers(body: Column) -> Column:
    """Return the same `headers` as `parse_first_result_set`, without materializing any rows."""
    return _parse_first_result_set_as(
        body, "struct<headers: array<string>>", "headers"
    )["headers"]


def may_contain_result_set(body: Column) -> Column:
    """Return a cheap pre-filter that avoids parsing action documents, which make up most of the stored bytes."""
    return body.contains("resultSets")


def build_action_schema(field_names: Iterable[str]) -> str:
    """Build the DDL schema for an action, reading only the given fields as strings."""
    return "struct<{}>".format(", ".join(f"{name}: string" for name in field_names))


def parse_action_document(body: Column, action_schema: str) -> Column:
    """Parse the `gameId` and `actions` of an action document. `actions` is null unless it is an array."""
    parsed = from_json(
        body,
        f"game struct<gameId: string, actions: array<{action_schema}>>",
        _STRICT_JSON_OPTIONS,
    )["game"]
    actions = _parse_list_leniently(body, "$.game.actions", action_schema)
    return _fallback_if_missing(
        parsed,
        "actions",
        gameId=get_json_object(body, "$.game.gameId"),
        actions=actions,
    )
