"""Column expressions for play-by-play actions. Scores and clocks may be raw; other strings must be trimmed first."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    atan,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_substr,
    signum,
    sqrt,
    substring,
    substring_index,
    try_divide,
    when,
)

from playframe.functions.numbers import horizontal_sum, or_zero, zero_id_to_null
from playframe.functions.text import validate_parsed, is_blank

SHOT_LABELS = ("Made Shot", "Missed Shot")

# Court coordinates are tenths of a foot from the basket.
UNITS_PER_FOOT = 10

_ACTION_NUMBER_DIGITS = 4
# Time remaining in the period, such as PT11M30.00S. The seconds field must be at least two characters long.
_CLOCK_PATTERN = r"(?U)\A\s*PT[0-9]+M(?=[0-9.]{2})[0-9]*+\.?[0-9]*S\s*\z"
_SCORE_PATTERN = r"[+-]?[0-9]+"
_FREE_THROW_NUMBER_PATTERN = r"[0-9] of [0-9]"


def action_key(game_id: Column, action_number: Column) -> Column:
    """Build a `<game id>-<action number>` key. The number is zero-padded but never truncated; null if it is null."""
    digits = action_number.cast("string")
    width = greatest(length(digits), lit(_ACTION_NUMBER_DIGITS))
    return concat(game_id, lit("-"), lpad(digits, width, "0"))


def is_shot(action_type: Column) -> Column:
    """Return whether the feed labels the action as a field goal attempt."""
    return action_type.isin(*SHOT_LABELS)


def event_type_recode(action_type: Column) -> Column:
    """Map made and missed shots to Shot and violations to Foul, leaving other labels unchanged."""
    return (
        when(is_shot(action_type), "Shot")
        .when(action_type == "Violation", "Foul")
        .otherwise(action_type)
    )


def event_type_fallback(event_type: Column, description: Column) -> Column:
    """Fill a null event type from the first STEAL or BLOCK in the description, as the feed leaves these unlabelled."""
    keyword = regexp_extract(description, "STEAL|BLOCK", 0)
    return coalesce(
        event_type, when(keyword == "STEAL", "Steal").when(keyword == "BLOCK", "Block")
    )


def parse_score(text: Column, *, strict: bool = False) -> Column:
    """Parse a running score, ignoring padding. Blanks give null; invalid values give null, or raise if `strict`."""
    # Most rows have empty scores, so short-circuit before the regex.
    is_valid = (text != "") & text.rlike(rf"(?U)\A\s*{_SCORE_PATTERN}\s*\z")
    score = when(is_valid, regexp_extract(text, _SCORE_PATTERN, 0).try_cast("long"))
    return validate_parsed(score, when(~is_blank(text), text), "a score", strict)


def _parse_clock_parts(clock: Column) -> tuple[Column, Column]:
    minutes = substring_index(substring_index(clock, "M", 1), "T", -1)
    seconds = substring_index(substring_index(clock, "M", -1), "S", 1)
    return minutes.try_cast("double"), seconds.try_cast("double")


def clock_seconds(clock: Column) -> Column:
    """Return the seconds remaining in the period, or null if the clock cannot be parsed."""
    minutes, seconds = _parse_clock_parts(clock)
    return when(clock.rlike(_CLOCK_PATTERN), minutes * 60 + seconds)


def clock_minutes(clock: Column) -> Column:
    """Return the minutes remaining in the period, or 0 if the clock cannot be parsed."""
    minutes, seconds = _parse_clock_parts(clock)
    return or_zero(when(clock.rlike(_CLOCK_PATTERN), minutes + seconds / 60))


def free_throw_sequence(sub_type: Column) -> tuple[Column, Column]:
    """Extract N and M from "Free Throw N of M". Both are null for an unnumbered free throw, such as a technical."""
    sequence = regexp_substr(sub_type, lit(_FREE_THROW_NUMBER_PATTERN))
    return substring(sequence, 1, 1).cast("long"), substring(sequence, -1, 1).cast(
        "long"
    )


def shot_location(x_legacy: Column, y_legacy: Column) -> Column:
    """Return `[x, y]` in feet, with the basket at the origin."""
    return array(x_legacy / UNITS_PER_FOOT, y_legacy / UNITS_PER_FOOT)


def shot_distance(x_legacy: Column, y_legacy: Column) -> Column:
    """Return the distance from the basket in feet, treating a null coordinate as 0."""
    x = x_legacy / UNITS_PER_FOOT
    y = y_legacy / UNITS_PER_FOOT
    return sqrt(horizontal_sum(x * x, y * y))


def shot_angle(x_legacy: Column, y_legacy: Column) -> Column:
    """Return the angle from the y-axis in radians: +/- pi/2 when y is 0, and NaN at the basket itself."""
    x = x_legacy / UNITS_PER_FOOT
    y = y_legacy / UNITS_PER_FOOT
    angle_on_x_axis = when(x == 0, math.nan).otherwise(signum(x) * (math.pi / 2))
    return when(y == 0, angle_on_x_axis).otherwise(atan(try_divide(x, y)))


def participant_array(*player_ids: Column) -> Column:
    """Build an array of an event's player IDs indexed by slot, with null for empty slots."""
    return array(*map(zero_id_to_null, player_ids))


def get_participant_at_slot(players: Column | str, slot: int) -> Column:
    """Return the player at a zero-based slot, or null if the action has no participants."""
    return get(players, slot)
