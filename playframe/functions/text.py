"""Column expressions for cleaning and parsing strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_replace,
    substring,
    when,
)

# The lookbehind keeps matching linear-time on strings with long runs of internal whitespace.
_PADDING_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WORD_BOUNDARY_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|-"


def blank_to_null(text: Column) -> Column:
    """Trim Unicode whitespace and return null if the result is empty."""
    # The regex scans the whole string, so skip it for values that start and end with visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = (text == "") | (
        text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    )
    return nullif(
        when(is_trimmed, text).otherwise(regexp_replace(text, _PADDING_PATTERN, "")),
        lit(""),
    )


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"(?U)\S")


def validate_parsed(parsed: Column, raw: Column, expected: str, strict: bool) -> Column:
    """Return `parsed`. If `strict`, fail the job when a non-null `raw` value could not be parsed."""
    if not strict:
        return parsed
    message = concat(lit(f"Expected {expected} but found '"), raw, lit("'"))
    return when(raw.isNotNull(), coalesce(parsed, raise_error(message)))


def parse_integer(text: Column, *, strict: bool = False) -> Column:
    """Parse an optionally signed 64-bit integer. Unlike a cast, this rejects surrounding whitespace."""
    return validate_parsed(
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")),
        text,
        "an integer",
        strict,
    )


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for invalid values."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def snake_case(name: Column) -> Column:
    """Convert column values to snake case: `xLegacy` becomes `x_legacy`, `GAME_ID` becomes `game_id`."""
    return lower(regexp_replace(name, _WORD_BOUNDARY_PATTERN, "_"))


def snake_case_name(name: str) -> str:
    """Convert a column name to snake case, using the same rules as `snake_case`."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name).lower()
