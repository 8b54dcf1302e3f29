"""Null-safe arithmetic following box score conventions."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, sqrt, transform, when


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def zero_id_to_null(identifier: Column) -> Column:
    """Replace 0, which the feeds use for a missing ID, with null."""
    return when(identifier != 0, identifier)


def horizontal_sum(*values: Column | str) -> Column:
    """Sum across columns, ignoring nulls. The result is 0 if all are null."""
    return reduce(add, map(or_zero, values))


def array_sum(values: Column) -> Column:
    """Sum an array's elements as a double, ignoring nulls."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + or_zero(x))


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean norm of an array."""
    return sqrt(array_sum(transform(vector, lambda x: x * x)))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: Column | str) -> Column:
    """Return an aggregate that sums `value` over rows matching `condition`, or 0 if none match."""
    return or_zero(F.sum(when(condition, or_zero(value))))
