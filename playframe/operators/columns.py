"""Helpers for renaming columns, selecting them by name or type, and transforming them in bulk."""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from playframe.functions.text import snake_case_name


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that payload fields may contain."""
    return col(f"`{name.replace('`', '``')}`")


def alias_columns(**exprs: Column | str) -> list[Column]:
    """Alias each expression or column name to its keyword, for use in `select` or `agg`."""
    return [
        (col(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in exprs.items()
    ]


def rename_project(rows: DataFrame, *kept: str, **exprs: Column | str) -> DataFrame:
    """Select the `kept` columns, followed by one aliased column per keyword argument."""
    return rows.select(*kept, *alias_columns(**exprs))


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Rename all columns to snake_case."""
    return rows.toDF(*map(snake_case_name, rows.columns))


def select_columns(
    rows: DataFrame, pattern: str = ".*", of_type: type[DataType] = DataType
) -> list[str]:
    """Return the names of columns of type `of_type` that fully match the regex `pattern`, in schema order."""
    fields = (field for field in rows.schema if isinstance(field.dataType, of_type))
    return [field.name for field in fields if re.fullmatch(pattern, field.name)]


def map_columns(
    rows: DataFrame, names: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Replace each named column with the result of applying `transform` to it."""
    return rows.withColumns({name: transform(quoted_col(name)) for name in names})
