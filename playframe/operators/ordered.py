"""Running aggregates over ordered groups of any size.

A window function processes a whole group in one task, so oversized groups are split into consecutive
blocks. Each block is reduced to one summary row, a scan over the summaries gives the carry-in value for
each block, and the window then runs within each block. The result is the same with or without blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lag,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from playframe.functions.numbers import horizontal_sum, or_zero
from playframe.operators.columns import alias_columns
from playframe.operators.ranking import get_first_per_key
from playframe.operators.skew import (
    groups_fit_in_task,
    repartition_by_keys,
    get_rows_per_split,
)
from playframe.storage.parquet import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate from the start of a group: either a sum or the last non-null value."""

    value: Column
    is_sum: bool
    includes_row: bool

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_row else -1
        )
        if self.is_sum:
            return or_zero(F.sum(self.value).over(frame))
        return last(self.value, ignorenulls=True).over(frame)

    def summary(self, sort_key: Column, descending: bool) -> Column:
        """Return the aggregate expression that reduces a block to its partial result."""
        if self.is_sum:
            return F.sum(self.value)
        last_by = min_by if descending else max_by
        return last_by(self.value, when(self.value.isNotNull(), sort_key))

    def continued(self, within_block: Column, carry_in: Column) -> Column:
        return (
            horizontal_sum(within_block, carry_in)
            if self.is_sum
            else coalesce(within_block, carry_in)
        )


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def last_non_null(value: Column | str) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(_as_column(value), is_sum=False, includes_row=True)


def previous_non_null(value: Column | str) -> RunningAggregate:
    """Return the last non-null value before the current row. A struct is never null, so it acts as `lag`."""
    return RunningAggregate(_as_column(value), is_sum=False, includes_row=False)


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(_as_column(value), is_sum=True, includes_row=True)


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Count the rows, or those matching `condition`, up to and including the current row."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


@dataclass(frozen=True)
class Ordering:
    """A window specification that groups rows by `keys` and sorts them by the non-null columns in `order`.

    `block` splits each group into blocks that fit in a task, and must be non-decreasing along `order`. It is
    None when whole groups are known to fit. `only` is a predicate on the keys that selects the groups to split,
    so the others are neither summarised nor read twice. `partitions` is the partition count for the blocks;
    0 lets Spark decide.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None
    descending: bool = False
    only: Column | None = None
    partitions: int = 0

    def fitted(self, rows: DataFrame, row_weight: int = 1) -> "Ordering":
        """Check the group sizes in `rows` and disable block splitting if every group fits in a task."""
        return (
            replace(self, block=None)
            if groups_fit_in_task(rows, self.keys, row_weight)
            else self
        )

    def backwards(self) -> "Ordering":
        """Reverse the sort direction, so that `previous_non_null` returns the next value."""
        return replace(self, descending=not self.descending)

    def thin_piles(self, rows: DataFrame) -> DataFrame:
        """Deduplicate before the shuffle if groups are oversized, since duplicates of a row all land in one block."""
        return (
            rows
            if self.block is None
            else get_first_per_key(rows, [*self.keys, *self.order], *self.order)
        )

    def gather_blocks(self, rows: DataFrame) -> DataFrame:
        """Add the `_block` column, and repartition by group and block if `partitions` is set."""
        return repartition_by_keys(
            rows.withColumn("_block", self._block()),
            self.partitions,
            [*self.keys, "_block"],
        )

    def drop_copies(self, rows: DataFrame) -> DataFrame:
        """Deduplicate on `keys` and `order`. Each block must fit in a task, duplicates included.

        Duplicates are adjacent once sorted, so this shares its shuffle and sort with subsequent scans.
        """
        keys = self.keys
        if self.block is not None:
            rows = self.gather_blocks(rows)
            keys = [*keys, "_block"]
        window = self._window(keys, self.order)
        is_duplicate = reduce(
            and_, (lag(name).over(window).eqNullSafe(col(name)) for name in self.order)
        )
        return (
            rows.withColumn("_copy", is_duplicate)
            .filter(~col("_copy"))
            .drop("_copy", "_block")
        )

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""
        if self.block is not None:
            return self._scan_in_blocks(
                rows.withColumn("_block", self._block()), aggregates
            ).drop("_block")
        window = self._window(self.keys, self.order)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def number_runs(
        self, rows: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Number each group's runs of consecutive rows with equal `columns`, from 1. The comparison is null-safe."""
        current = struct(*columns)
        with_previous_df = self.scan(rows, _previous=previous_non_null(current))
        numbered_df = self.scan(
            with_previous_df, _run=running_count(~current.eqNullSafe(col("_previous")))
        )
        return numbered_df.withColumn(output_col, col("_run").cast("int")).drop(
            "_previous", "_run"
        )

    def trailing_sum(
        self,
        rows: DataFrame,
        value: Column,
        window_size: int,
        row_number_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add the sum of `value` over up to `window_size` preceding rows; `row_number_col` numbers each group's rows."""

        def sum_preceding(keys: Sequence[str]) -> Column:
            return or_zero(
                F.sum(value).over(
                    self._window(keys, self.order).rowsBetween(-window_size, -1)
                )
            )

        if self.block is None:
            return rows.withColumn(output_col, sum_preceding(self.keys))
        # Replicate the last rows of each block into the next, so windows can span the block boundary.
        block_size = max(get_rows_per_split(rows.sparkSession), window_size)
        own_block, overlap_block = (
            floor((col(row_number_col) + offset) / block_size)
            for offset in (0, window_size)
        )
        overlapping_df = rows.withColumn(
            "_block", explode(sequence(own_block, overlap_block))
        )
        summed_df = overlapping_df.withColumn(
            output_col, sum_preceding([*self.keys, "_block"])
        )
        return summed_df.filter(col("_block") == own_block).drop("_block")

    def overall(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add one column per aggregate, computed over the row's whole group."""
        if self.block is None:
            group_window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: agg.over(group_window) for name, agg in aggregates.items()}
            )
        # An unsplit group is a single block, so a window is enough. Split groups are aggregated and joined back.
        per_group_df = (
            self._rows_to_cut(rows)
            .groupBy(*self.keys)
            .agg(*alias_columns(**aggregates))
        )
        block_window = Window.partitionBy(*self.keys, "_block")
        result_columns = {
            name: coalesce(col("_found")[name], agg.over(block_window))
            for name, agg in aggregates.items()
        }
        blocked_df = self.gather_blocks(_join_summaries(rows, per_group_df, self.keys))
        return blocked_df.withColumns(result_columns).drop("_found", "_block")

    def _block(self) -> Column:
        return self.block if self.only is None else when(self.only, self.block)

    def _rows_to_cut(self, rows: DataFrame) -> DataFrame:
        return rows if self.only is None else rows.filter(self.only)

    def _window(self, keys: Sequence[Column | str], order: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(desc if self.descending else asc, order)
        )

    def _scan_in_blocks(
        self, rows: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        block_keys = [*self.keys, "_block"]
        sort_key = struct(*self.order)
        partial_aggs = {
            name: agg.summary(sort_key, self.descending)
            for name, agg in aggregates.items()
        }
        summaries_df = (
            self._rows_to_cut(rows)
            .groupBy(*block_keys)
            .agg(*alias_columns(**partial_aggs))
        )
        cross_block_window = self._window(self.keys, ["_block"])
        carry_in_columns = [
            replace(agg, value=col(name), includes_row=False)
            .over(cross_block_window)
            .alias(name)
            for name, agg in aggregates.items()
        ]
        block_window = self._window(block_keys, self.order)
        result_columns = {
            name: agg.continued(agg.over(block_window), col("_found")[name])
            for name, agg in aggregates.items()
        }
        carry_in_df = summaries_df.select(*block_keys, *carry_in_columns)
        blocked_df = repartition_by_keys(
            _join_summaries(rows, carry_in_df, block_keys), self.partitions, block_keys
        )
        return blocked_df.withColumns(result_columns).drop("_found")


def _join_summaries(
    rows: DataFrame, summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each row to its summary, added as the struct `_found`, using null-safe key equality.

    The summaries are materialized first, so Spark broadcasts them if the file is small. Otherwise that side
    of the join is a plain shuffle, which lets Spark split skewed partitions.
    """
    materialized_df = materialize(summaries_df.select(struct("*").alias("_found")))
    return rows.join(
        materialized_df,
        [col(key).eqNullSafe(col("_found")[key]) for key in keys],
        "left",
    )
