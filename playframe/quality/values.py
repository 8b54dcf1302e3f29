"""Find archived values that would fail a strict load."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from playframe.functions.dates import parse_birthday, parse_game_date
from playframe.functions.games import season_from_id
from playframe.functions.plays import parse_score
from playframe.functions.text import is_blank
from playframe.operators.columns import alias_columns

# The parser used to validate each column, keyed by table and column name.
STRICT_COLUMNS = {
    "game_log": {"game_date": parse_game_date, "season_id": season_from_id},
    "play_actions": {"score_home": parse_score, "score_away": parse_score},
    "player_records": {"birthdate": parse_birthday},
}
_BLANK_ALLOWED_COLUMNS = ("score_home", "score_away")


def _find_parse_failures(table_name: str, df: DataFrame) -> DataFrame:
    failure_conditions, failure_details = [], []
    for name, parse in STRICT_COLUMNS[table_name].items():
        has_value = (
            ~is_blank(col(name))
            if name in _BLANK_ALLOWED_COLUMNS
            else col(name).isNotNull()
        )
        failure_conditions.append(has_value & parse(col(name)).isNull())
        failure_details.append(
            when(
                failure_conditions[-1],
                struct(*alias_columns(column_name=lit(name), raw_value=name)),
            )
        )
    return df.filter(reduce(or_, failure_conditions)).select(
        lit(table_name).alias("table_name"),
        inline(array_compact(array(*failure_details))),
        to_json(struct(*df.columns)).alias("record"),
    )


def find_unparsable_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per unparsable value, with its table, column, `raw_value` and the full `record` as JSON."""
    return reduce(
        DataFrame.union, (_find_parse_failures(name, df) for name, df in tables.items())
    )
