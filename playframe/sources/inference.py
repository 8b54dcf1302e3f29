"""Schema inference for stored payloads, based on all values rather than a sample."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    collect_set,
    count,
    every,
    explode,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from playframe.functions.documents import (
    STRING_MARKER,
    parse_action_document,
    parse_first_result_set,
    may_contain_result_set,
    quote_json_literals,
)
from playframe.functions.numbers import sum_if
from playframe.functions.text import snake_case
from playframe.operators.ranking import get_latest_per_key
from playframe.sources.requests import REQUEST_KEY_COLUMNS
from playframe.sources.responses import filter_valid_responses

# Exceeding this column limit usually means the payload uses data values as keys and is not tabular.
MAX_PAYLOAD_COLUMNS = "spark.playframe.maxPayloadColumns"
_DEFAULT_MAX_PAYLOAD_COLUMNS = 2_000


class PayloadColumn(NamedTuple):
    name: str
    type: str
    spellings: list[str]


def _body_with_marked_literals() -> Column:
    return quote_json_literals(col("body"), STRING_MARKER)


def _count_value_types(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per header and `kind`, the type of the marked `cell` value (null for null or missing values)."""
    cell = col("cell")
    literal = substr("cell", lit(len(STRING_MARKER) + 1))
    value_type = (
        when(~cell.startswith(STRING_MARKER), "text")
        .when(literal.isin("true", "false"), "boolean")
        .when(literal.rlike("[.eE]"), "fraction")
        .when(literal.try_cast("long").isNotNull(), "integer")
        .when(cell.isNotNull(), "huge integer")
    )
    return cells.groupBy(*group_cols, "header", value_type.alias("kind")).agg(
        count("seq").alias("cells")
    )


def _count_result_set_value_types(documents: DataFrame, *group_cols: str) -> DataFrame:
    result_sets = documents.withColumn("body", _body_with_marked_literals()).select(
        *group_cols, parse_first_result_set(col("body")).alias("set")
    )
    headers = col("set.headers")
    first_positions = transform(
        array_distinct(array_compact(headers)),
        lambda name: struct(
            name.alias("header"), (array_position(headers, name) - 1).alias("place")
        ),
    )
    result_sets = result_sets.select(
        *group_cols, first_positions.alias("places"), "set.rowSet"
    )
    # The outer explode preserves the headers of empty result sets.
    rows = result_sets.select(
        *group_cols, "places", posexplode_outer("rowSet").alias("seq", "row")
    )
    cells = rows.select(*group_cols, "seq", "row", inline_outer("places")).filter(
        col("header").isNotNull()
    )
    return _count_value_types(
        cells.withColumn("cell", get("row", col("place").cast("int"))), *group_cols
    )


def _count_action_value_types(documents: DataFrame) -> DataFrame:
    actions = parse_action_document(col("body"), "map<string, string>")["actions"]
    rows = documents.withColumn("body", _body_with_marked_literals()).select(
        posexplode_outer(actions).alias("seq", "action")
    )
    return _count_value_types(
        rows.select("seq", explode("action").alias("header", "cell"))
    )


def _widened_type(*integer_types: str) -> Column:
    """Aggregate a group's `kind` values to their narrowest common type, treating `integer_types` as bigint."""
    value_type = col("kind")
    return (
        when(every(value_type.isin(*integer_types)), "bigint")
        .when(every(value_type.isin("integer", "huge integer", "fraction")), "double")
        .when(every(value_type == "boolean"), "boolean")
        .otherwise("string")
    )


def infer_header_types(responses: DataFrame) -> DataFrame:
    """Return the column name, type and cell counts per header in the latest valid responses' first result sets."""
    # Null out bodies that cannot contain a result set: they still supersede older ones, but need not be shuffled.
    body = when(may_contain_result_set(col("body")), col("body"))
    latest_responses = get_latest_per_key(
        filter_valid_responses(responses).withColumn("body", body), REQUEST_KEY_COLUMNS
    )
    return (
        _count_result_set_value_types(latest_responses, "endpoint")
        .groupBy("endpoint", "header")
        .agg(
            snake_case(col("header")).alias("column_name"),
            _widened_type("integer", "huge integer").alias("inferred_type"),
            F.sum("cells").alias("cells"),
            sum_if(col("kind").isNull(), "cells").alias("null_cells"),
        )
    )


def _collect_payload_columns(type_counts: DataFrame) -> list[PayloadColumn]:
    """Collect the schema used for loading. Integers beyond 64 bits widen a column to double to avoid overflow."""
    max_columns = int(
        type_counts.sparkSession.conf.get(
            MAX_PAYLOAD_COLUMNS, str(_DEFAULT_MAX_PAYLOAD_COLUMNS)
        )
    )
    spellings = sort_array(collect_set("header"))
    rows = (
        type_counts.groupBy(snake_case(col("header")))
        .agg(_widened_type("integer"), spellings)
        .take(max_columns + 1)
    )
    if len(rows) > max_columns:
        raise ValueError(
            f"The payloads have more than {max_columns} columns; raise {MAX_PAYLOAD_COLUMNS} to load them"
        )
    return sorted(PayloadColumn(*row) for row in rows)


def infer_result_set_columns(documents: DataFrame) -> list[PayloadColumn]:
    """Infer all columns in the documents' first result sets, sorted by snake_case name."""
    return _collect_payload_columns(_count_result_set_value_types(documents))


def infer_action_columns(documents: DataFrame) -> list[PayloadColumn]:
    """Infer all fields in the documents' actions, sorted by snake_case name."""
    return _collect_payload_columns(_count_action_value_types(documents))
