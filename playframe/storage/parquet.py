"""Helpers for writing plain Parquet tables, filtering them by key and materializing intermediate results."""

import secrets
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from playframe.storage.folders import list_names, new_scratch_path

# Push down up to this many keys as an IN filter, so an old outlier key adds only its own Parquet pages to the scan.
_MAX_LISTED_KEYS = 1_000


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    rows: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new or empty directory and read them back. Uses a scratch path if `path` is not given."""
    spark = rows.sparkSession
    if path and set(list_names(spark, path)) - {"_temporary"}:
        raise FileExistsError(f"{path} already exists and is not empty")
    path = path or new_scratch_path(spark, "table")
    append_files(rows, path, partition_by)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .select(*(f"`{name}`" for name in rows.columns))
    )


def append_files(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append `rows` to a directory as Parquet files."""
    # Hadoop commits every finished task it finds under the job's attempt ID, which is 0 for all Spark
    # jobs. Without a unique ID, this write would also commit task output left behind by a killed job.
    attempt_options = {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}
    rows.write.options(**attempt_options).mode("append").partitionBy(
        *partition_by
    ).parquet(path)


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits oversized partitions."""
    return rows.hint("rebalance", *partition_by)


def _min_max_aggregates(keys_df: DataFrame) -> dict[str, Column]:
    """Build a [min, max] aggregate for each column, cast to strings to avoid time zone conversion."""
    return {
        name: array(F.min(name), F.max(name)).cast("array<string>")
        for name in keys_df.columns
    }


def _filter_by_bounds(df: DataFrame, bounds: Mapping[str, Sequence[str]]) -> DataFrame:
    """Filter on literal bounds, so predicate pushdown can skip most of a table sorted by those columns."""
    for name, min_max in bounds.items():
        df = df.filter(
            col(name).between(
                *(lit(bound).cast(df.schema[name].dataType) for bound in min_max)
            )
        )
    return df


def filter_by_key_range(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that fall within the min/max range of every column in `keys_df`."""
    aggregates = _min_max_aggregates(keys_df)
    return _filter_by_bounds(
        df, dict(zip(aggregates, keys_df.agg(*aggregates.values()).first()))
    )


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a stored table with `keys_df` on all columns of `keys_df`.

    The keys are materialized first, so Spark can broadcast a small key set instead of shuffling the table.
    """
    distinct_keys, stats = materialize_measured(
        keys_df.distinct(), _count=count("*"), **_min_max_aggregates(keys_df)
    )
    collected_keys = []
    if stats.pop("_count") <= _MAX_LISTED_KEYS:
        collected_keys = distinct_keys.select(
            *(col(name).cast("string") for name in distinct_keys.columns)
        ).collect()

    def filter_by_keys(df: DataFrame) -> DataFrame:
        pruned_df = _filter_by_bounds(df, stats)
        for name, values in zip(distinct_keys.columns, zip(*collected_keys)):
            data_type = df.schema[name].dataType
            pruned_df = pruned_df.filter(
                col(name).isin([lit(value).cast(data_type) for value in set(values)])
            )
        return pruned_df.join(distinct_keys, distinct_keys.columns, "left_semi").select(
            *df.columns
        )

    return filter_by_keys


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate their lineage. The result survives executor loss.

    It is stored as Parquet on shared storage, so reads benefit from column pruning and Spark has an
    accurate size when choosing between a broadcast and a shuffle.
    """
    return write_table(rows, None)


def materialize_measured(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute global aggregates in the same pass, returning both.

    The aggregates are observed in the write tasks, whose results Spark counts once even if they are retried.
    """
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get
