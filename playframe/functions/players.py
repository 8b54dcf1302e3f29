"""Column expressions for raw player records. Values are not trimmed, so a blank school stays blank."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    split,
    struct,
    substring_index,
    try_add,
    try_multiply,
    when,
)

from playframe.functions.text import parse_integer

INCHES_PER_FOOT = 12


def player_name(first_name: Column, last_name: Column) -> Column:
    """Return the name as a `[first, last]` array, with null in place of a missing part."""
    return array(first_name, last_name)


def height_inches(height: Column) -> Column:
    """Convert feet (before the first hyphen) and inches (after the last) to inches: `6-7` gives 79, and `6` alone gives 78."""
    feet = parse_integer(substring_index(height, "-", 1))
    inches = parse_integer(substring_index(height, "-", -1))
    return try_add(try_multiply(feet, lit(INCHES_PER_FOOT)), inches)


def player_positions(position: Column) -> Column:
    """`Guard-Forward` as a list; null if no position is given."""
    return when(position != "", split(position, "-"))


def years_active(from_year: Column, to_year: Column) -> Column:
    """Return a `[first season, last season]` array, or null if both are null."""
    return when(coalesce(from_year, to_year).isNotNull(), array(from_year, to_year))


def player_draft(draft_year: Column, draft_number: Column) -> Column:
    """Return a struct of draft year and pick, kept as strings because either can be `Undrafted`."""
    return struct(draft_year.alias("year"), draft_number.alias("position"))


def league_flag(flag: Column) -> Column:
    """Return whether the player appeared in the top league, or null if the flag is missing."""
    return flag == "Y"
