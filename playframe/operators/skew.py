"""Group size checks and salted joins for skewed keys."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from playframe.storage.parquet import materialize, materialize_measured

MAX_GROUP_ROWS = "spark.playframe.maxGroupRows"
# Roughly the number of plays in a typical shuffle partition.
_DEFAULT_MAX_GROUP_ROWS = 2_000_000
_SPLITS_PER_TASK = 16

# Only the most frequent keys are salted, which keeps the broadcast list of hot keys under a megabyte.
# Any other key holds less than 1 / _MAX_SALTED_KEYS of the rows and is joined unsalted.
_MAX_SALTED_KEYS = 10_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that one task may process. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def get_rows_per_split(spark: SparkSession) -> int:
    """Return the split size for oversized groups, small enough to distribute evenly across tasks."""
    return math.ceil(get_max_group_rows(spark) / _SPLITS_PER_TASK)


def groups_fit_in_task(
    rows: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> bool:
    """Return whether every group fits in one task. Triggers a count that reads only the key columns.

    `row_weight` is the cost of a row relative to a play, such as 500 for a whole document.
    """
    group_sizes_df = rows.groupBy(*keys).count()
    return group_sizes_df.filter(
        col("count") * row_weight > get_max_group_rows(rows.sparkSession)
    ).isEmpty()


def repartition_by_keys(
    rows: DataFrame, partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition `rows` by `keys`, or return them unchanged if `partitions` is 0."""
    return rows.repartition(partitions, *keys) if partitions else rows


class _SaltCounts:
    """The number of salt buckets for each hot key in `counted`."""

    def __init__(self, counted: DataFrame, on: Sequence[str], counts: str = ""):
        row_count = F.sum(counts) if counts else count("*")
        self._on = on
        self._key_hash = xxhash64(*on)
        self._shares = coalesce("_shares", lit(1))
        self.hot_keys = (
            counted.groupBy(self._key_hash.alias("_hot_key"))
            .agg(
                ceil(row_count / get_rows_per_split(counted.sparkSession)).alias(
                    "_shares"
                )
            )
            .filter(col("_shares") > 1)
            .orderBy(desc("_shares"), "_hot_key")
            .limit(_MAX_SALTED_KEYS)
        )

    def deal(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        return self._salted(rows, pmod(xxhash64(*spread_by), self._shares))

    def copy(self, lookup: DataFrame) -> DataFrame:
        return self._salted(lookup, explode(sequence(lit(0), self._shares - 1)))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str,
        spread_by: Sequence[str],
        partitions: int = 0,
    ) -> DataFrame:
        if how not in ("inner", "left"):
            raise ValueError(f"A salted join is inner or left, not {how}")
        keys = [*self._on, "_salt"]
        # Repartition only the lookup: `rows` is shuffled to match it, or not at all if Spark broadcasts the lookup.
        replicated_df = repartition_by_keys(self.copy(lookup), partitions, keys)
        return self.deal(rows, spread_by).join(replicated_df, keys, how).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_buckets_df = df.join(
            broadcast(self.hot_keys), self._key_hash == col("_hot_key"), "left"
        )
        return with_buckets_df.withColumn("_salt", salt).drop("_hot_key", "_shares")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    key_counts_from: DataFrame | None = None,
    counts: str = "",
    partitions: int = 0,
) -> DataFrame:
    """Run an inner or left join, salting each hot key across as many tasks as it needs.

    Rows with a hot key are salted by the hash of `spread_by`, and only the `lookup` rows for hot keys are
    replicated. Key frequencies come from `rows`, or from `key_counts_from`, a cheaper DataFrame with a similar
    key distribution. If given, `counts` names a column of pre-aggregated row counts in that DataFrame.
    The key columns must have the same types in all inputs. A shuffle join uses at least `partitions` partitions.
    """
    salt_counts = _SaltCounts(
        rows if key_counts_from is None else key_counts_from, on, counts
    )
    return salt_counts.join(rows, lookup, how, spread_by, partitions)


@dataclass(frozen=True)
class Lookup:
    """A narrow, materialized lookup table with a known row count, for joining with large tables."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        table, metrics = materialize_measured(rows, size=count("*"))
        return cls(table, metrics["size"])

    @property
    def is_small(self) -> bool:
        """Whether the table fits in a single split, and so is small enough to broadcast."""
        return self.size <= get_rows_per_split(self.table.sparkSession)

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[str],
        counts: str = "",
    ) -> DataFrame:
        """Run an inner or left join, using a broadcast join if the table is small and a salted join otherwise.

        `counts` may name a lookup column holding each key's frequency in `rows`, which avoids counting them.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        salt_counts = (
            _SaltCounts(self.table, on, counts) if counts else _SaltCounts(rows, on)
        )
        return salt_counts.join(rows, self.table, how, spread_by)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run `Lookup.join` with a lookup table that is used only once."""
    return Lookup.of(lookup).join(rows, on, how, spread_by=spread_by)


@contextmanager
def cached_by(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache a materialized table, partitioned and sorted by `keys`, for the duration of the `with` block."""
    # Spark does not coalesce small cached partitions, so a loop would launch a task for each one in every iteration.
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = min(
        rows.count() // get_rows_per_split(rows.sparkSession) + 1, max_partitions
    )
    cached_df = (
        rows.repartition(partitions, *keys).sortWithinPartitions(*keys).persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str], how: str = "inner", *, spread_by: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins `rows` with any lookup, as a reusable `salted_join` for loops.

    `rows` is salted, partitioned and cached once, so each join shuffles only the lookup. It should be
    materialized, so that lost cache partitions are cheap to recompute.
    """
    salt_counts, keys = None, list(on)
    if not groups_fit_in_task(rows, on):
        salt_counts, keys = _SaltCounts(rows, on), [*on, "_salt"]
        salt_counts.hot_keys = materialize(salt_counts.hot_keys)
        rows = salt_counts.deal(rows, spread_by)
    with cached_by(rows, keys) as cached_df:
        yield lambda lookup: cached_df.join(
            salt_counts.copy(lookup) if salt_counts else lookup, keys, how
        ).drop("_salt")
