"""Helpers that summarize the effect of a column transformation on a DataFrame."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from playframe.operators.columns import map_columns, rename_project


def build_value_mapping(
    rows: DataFrame, *input_cols: str, **output_exprs: Column
) -> DataFrame:
    """Return each distinct combination of `input_cols`, with the evaluated `output_exprs` and its `row_count`."""
    return rename_project(
        rows.groupBy(*input_cols).count(),
        *input_cols,
        **output_exprs,
        row_count="count"
    )


def count_value_changes(
    rows: DataFrame, column_names: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Count the values per column that were already null, and those that `transform` keeps, changes or sets to null."""

    def classify_effect(value: Column) -> Column:
        is_unchanged = transform(value) == value
        return (
            when(value.isNull(), "missing")
            .when(is_unchanged, "kept")
            .when(~is_unchanged, "changed")
            .otherwise("nulled")
        )

    # Pre-aggregate by combination of effects so that only a few rows need to be unpivoted.
    combination_counts = (
        map_columns(rows, column_names, classify_effect).groupBy(*column_names).count()
    )
    unpivoted = combination_counts.unpivot(
        "count", list(column_names), "column_name", "effect"
    )
    return unpivoted.groupBy("column_name", "effect").agg(
        F.sum("count").alias("row_count")
    )
