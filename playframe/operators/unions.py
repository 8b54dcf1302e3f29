"""Union DataFrames with different schemas. Duplicate rows are preserved and no shuffle is needed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from playframe.operators.columns import quoted_col


def find_common_type(left: DataType, right: DataType) -> DataType:
    """Return a common type for both inputs, widening to long, then double, then string.

    Spark's own type coercion casts strings to numbers, which fails on a draft year of `Undrafted`.
    """

    def both_are(type_class: type) -> bool:
        return isinstance(left, type_class) and isinstance(right, type_class)

    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if both_are(IntegralType):
        return LongType()
    if both_are(NumericType):
        return DoubleType()
    if both_are(AtomicType):
        return StringType()
    if both_are(ArrayType):
        return ArrayType(find_common_type(left.elementType, right.elementType))
    if both_are(StructType) and left.names == right.names:
        field_pairs = zip(left, right)
        return StructType(
            [
                StructField(a.name, find_common_type(a.dataType, b.dataType))
                for a, b in field_pairs
            ]
        )
    raise TypeError(
        f"No type holds both {left.simpleString()} and {right.simpleString()}"
    )


def union_relaxed(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by lowercased column name, widening types and filling missing columns with null."""
    if not dfs:
        raise ValueError("At least one table is needed")
    dfs = [df.toDF(*map(str.lower, df.columns)) for df in dfs]
    types: dict[str, DataType] = {}
    for field in (field for df in dfs for field in df.schema):
        types[field.name] = find_common_type(
            types.get(field.name, NullType()), field.dataType
        )

    def align_schema(df: DataFrame) -> DataFrame:
        columns = {name: quoted_col(name) for name in df.columns}
        return df.select(
            *(
                columns.get(name, lit(None)).cast(types[name]).alias(name)
                for name in types
            )
        )

    return reduce(DataFrame.union, map(align_schema, dfs))


def union_positional(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same number of columns by position, using the column names of the first."""
    if len({len(df.columns) for df in dfs}) > 1:
        raise ValueError(
            "Tables stacked by position must have the same number of columns"
        )
    return union_relaxed([df.toDF(*dfs[0].columns) for df in dfs])
