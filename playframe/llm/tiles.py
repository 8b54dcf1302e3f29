"""Pairwise comparison within groups of any size, in tasks of bounded size and without materializing the pairs.

Each group is hash-partitioned into blocks, and a tile holds one or two blocks. Pairs within a group's core need no
comparison, so core blocks are only paired with non-core (`loose`) blocks. A huge group of duplicates with a few
outliers therefore takes linear time.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from playframe.llm.components import Components
from playframe.operators.columns import alias_columns
from playframe.operators.ranking import get_first_per_key
from playframe.operators.skew import Lookup, lookup_join
from playframe.storage.parquet import materialize


def _assign_hash_block(block_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_column))


def _with_tile_columns(members: DataFrame, block: Column, partner: Column) -> DataFrame:
    """Add the `tile` and `side` columns. `side` is 0 in a single-block tile, and -1 or 1 otherwise."""
    tile = struct(
        "group",
        *alias_columns(first=least(block, partner), second=greatest(block, partner))
    )
    return members.withColumns(
        {"tile": tile, "side": signum(block - partner).cast("byte")}
    )


def get_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return row masks for the two sides of a tile's comparison. In a single-block tile, all rows are on both sides."""
    side = tile["side"].to_numpy()
    return side <= 0, side >= 0


def apply_per_tile(
    members: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    *columns: str
) -> DataFrame:
    """Apply `compare` to each tile, passing the `node`, `side` and additional `columns` of its members."""
    return (
        members.select("tile", "node", "side", *columns)
        .groupBy("tile")
        .applyInArrow(compare, schema)
    )


def partition_into_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate rows to tiles so that each pair in a `group` is compared once, unless both members are `in_core`.

    Members have a `node` id and a `weight`, and each block has a total weight of about `block_weight`. A group
    within that limit becomes a single tile, including its core.
    """
    total_weight = F.sum("weight")
    core_weight = F.sum(col("weight") * col("in_core").cast("int"))
    n_core_blocks = when(
        total_weight > block_weight, ceil(core_weight / block_weight)
    ).otherwise(0)
    block_counts = members.groupBy("group").agg(
        *alias_columns(
            loose=ceil((total_weight - core_weight) / block_weight), core=n_core_blocks
        )
    )
    with_counts = lookup_join(
        members, block_counts.filter(col("loose") > 0), ["group"], spread_by=["node"]
    )
    in_core_block = col("in_core") & (col("core") > 0)
    block = when(in_core_block, col("loose") + _assign_hash_block("core")).otherwise(
        _assign_hash_block("loose")
    )
    n_partners = col("loose") + when(in_core_block, 0).otherwise(col("core"))
    replicated = with_counts.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    return _with_tile_columns(replicated, block, col("partner"))


def build_pivot_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that each hold one block of members and their pivot, the node whose id is their `group`."""
    block_counts = Lookup.of(
        members.groupBy("group").agg(
            ceil(F.sum("weight") / block_weight).alias("blocks")
        )
    )
    with_counts = block_counts.join(members, ["group"], spread_by=["node"])
    assigned = with_counts.select(
        "group", "node", _assign_hash_block("blocks").alias("block")
    )
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    pivots = block_counts.table.select(
        "group", *alias_columns(node="group", block=all_blocks)
    )
    return _with_tile_columns(assigned.union(pivots), col("block"), col("block"))


def unsettled_tiles(
    members: DataFrame, components: Components, block_weight: int
) -> DataFrame:
    """Build tiles that cover every pair of members in a `group` that are not yet in the same `component`.

    A group's core is its largest component. Groups with identical members are deduplicated before tiling.
    """
    labeled = components.label(members, spread_by="group")
    component_stats = labeled.groupBy("group", "component").agg(
        *alias_columns(size=count("*"), roll=bit_xor(xxhash64("node")))
    )
    largest_component = F.max(struct("size", "component"))["component"]
    group_stats = component_stats.groupBy("group").agg(
        *alias_columns(
            parts=count("*"), largest=largest_component, roll=bit_xor("roll")
        )
    )
    unresolved_groups = get_first_per_key(
        group_stats.filter(col("parts") > 1), ["largest", "roll"], "group"
    )
    unresolved_members = lookup_join(
        labeled,
        unresolved_groups.select("group", "largest"),
        ["group"],
        spread_by=["node"],
    )
    flagged = unresolved_members.withColumn(
        "in_core", col("component") == col("largest")
    ).drop("largest")
    return partition_into_tiles(materialize(flagged), block_weight)
