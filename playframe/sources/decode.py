"""Decode JSON documents into rows.

Both decoders take a DataFrame with a JSON `body`. They pass its other columns through and add `seq`,
the row's position in its document, which is the only reliable ordering of a feed. A single query plan
handles any number of documents, even if their schemas differ.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    posexplode_outer,
    raise_error,
    transform,
    when,
)

from playframe.functions.documents import (
    parse_action_document,
    parse_first_result_set,
    build_action_schema,
)
from playframe.functions.text import parse_integer, parse_number, snake_case
from playframe.sources.schemas import ACTION_FIELDS

_CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    "string": lambda value: value,
    "bigint": parse_integer,
    "double": parse_number,
    "boolean": lambda value: value.try_cast("boolean"),
}


def explode_entries(
    documents: DataFrame, entries: Column, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode the `entries` array into one row per element, with `passthrough_cols`, `seq` and `entry`."""
    # For an inner explode, Spark infers a non-empty filter that would parse every body two more times.
    exploded = documents.select(
        *passthrough_cols, posexplode_outer(entries).alias("seq", "entry")
    )
    return exploded.filter(col("seq").isNotNull())


def _require_envelope(
    entries: Column, context_cols: Sequence[str], strict: bool
) -> Column:
    if not strict:
        return entries
    error_context = concat_ws(" ", *(col(name).cast("string") for name in context_cols))
    return coalesce(
        entries,
        raise_error(concat(lit("A response lacks its envelope: "), error_context)),
    )


def result_set_decode(
    documents: DataFrame,
    columns: Mapping[str, str],
    *,
    strict: bool = False,
    name_of: Callable[[Column], Column] = snake_case,
) -> DataFrame:
    """Decode each document's first result set into rows with the given `columns` (name to type).

    Columns are matched against each document's own headers, normalized by `name_of`. Missing columns
    and values that cannot be cast become null. A document without a result set produces no rows, or
    fails the job if `strict` is set.
    """
    passthrough_cols = [name for name in documents.columns if name != "body"]
    result_sets = documents.select(
        *passthrough_cols, parse_first_result_set(col("body")).alias("_set")
    )
    headers = col("_set.headers")
    result_sets = result_sets.withColumn(
        "_names", transform(headers, lambda header: name_of(header))
    )
    positions = array(
        *(array_position("_names", name).cast("int") - 1 for name in columns)
    )
    entries = _require_envelope(
        when(headers.isNotNull(), col("_set.rowSet")), passthrough_cols, strict
    )
    rows = explode_entries(
        result_sets.withColumn("_places", positions),
        entries,
        *passthrough_cols,
        "_places",
    )
    typed_cols = [
        _CONVERSIONS[dtype](get("entry", col("_places")[index])).alias(name)
        for index, (name, dtype) in enumerate(columns.items())
    ]
    return rows.select(*passthrough_cols, "seq", *typed_cols)


def actions_decode(
    documents: DataFrame,
    columns: Mapping[str, str],
    *,
    strict: bool = False,
    spellings: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Decode each document's actions into rows with its `game_id` and the given `columns` (name to type).

    Each column is read from its declared field, or from the first non-null field in its `spellings`. A
    document without an action list produces no rows, or fails the job if `strict` is set.
    """
    passthrough_cols = [name for name in documents.columns if name != "body"]
    source_fields = {
        name: (spellings or {}).get(name) or [ACTION_FIELDS[name]] for name in columns
    }
    # A struct is faster to read than a map, but cannot hold field names that differ only in case.
    action_schema = (
        "map<string, string>"
        if spellings
        else build_action_schema(ACTION_FIELDS[name] for name in columns)
    )
    games = documents.select(
        *passthrough_cols,
        parse_action_document(col("body"), action_schema).alias("_game"),
    )
    games = games.select(
        *passthrough_cols, col("_game.gameId").alias("game_id"), "_game.actions"
    )
    rows = explode_entries(
        games,
        _require_envelope(col("actions"), passthrough_cols, strict),
        *passthrough_cols,
        "game_id",
    )
    typed_cols = [
        _CONVERSIONS[dtype](
            coalesce(*(col("entry")[field] for field in source_fields[name]))
        ).alias(name)
        for name, dtype in columns.items()
    ]
    return rows.select(*passthrough_cols, "seq", "game_id", *typed_cols)
