"""Date and time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import day, hour, lit, make_timestamp_ntz, month, when, year

from playframe.functions.text import validate_parsed

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_game_date(text: Column, *, strict: bool = False) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    date = when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))
    return validate_parsed(date, text, "a yyyy-MM-dd date", strict)


def parse_birthday(text: Column, *, strict: bool = False) -> Column:
    """Parse the date from a valid timestamp in `yyyy-MM-ddTHH:mm:ss` format."""
    date = when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"), text.try_cast("date")
    )
    return validate_parsed(date, text, "a yyyy-MM-ddTHH:mm:ss time", strict)


def _at_minute(timestamp: Column, minute: Column) -> Column:
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        minute,
        lit(0),
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` value to the hour."""
    return _at_minute(timestamp, lit(0))


def truncate_to_minute(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` value to the minute."""
    return _at_minute(timestamp, F.minute(timestamp))


def age_on(date: Column, birthday: Column) -> Column:
    """Return the age in whole years on `date`. In non-leap years, a 29 February birthday falls on 1 March."""

    def month_day_key(date_col: Column) -> Column:
        return month(date_col) * 100 + day(date_col)

    return (
        year(date)
        - year(birthday)
        - (month_day_key(date) < month_day_key(birthday)).cast("int")
    )
