"""Connected components of a graph with long node IDs. Each component is labelled with its minimum node ID.

Each iteration reduces the edges within a partition to star graphs, then relinks both endpoints of each edge to their
minimum neighbours (Liu and Tarjan, 2019). Duplicate clusters usually converge in one iteration; a chain needs a number
of iterations logarithmic in its length. The state of each iteration is materialized as a table.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    stack,
    when,
)

from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.skew import Lookup
from playframe.storage.parquet import materialize, materialize_measured

EDGE_SCHEMA = "node long, peer long"
_BATCHES_PER_STEP = 100


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find `roots` (minimum index per component) after adding edges from `left` to `right`."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_root_edges(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return an edge from each non-root ID to its root, a minimal edge set that preserves the components."""
    is_non_root = ids != ids[roots]
    return pa.table({"node": ids[is_non_root], "peer": ids[roots[is_non_root]]})


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_STEP)):
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("node", "peer") for batch in chunk]
        )
        ids, indices = np.unique(endpoints, return_inverse=True)
        yield from build_root_edges(
            ids, union_components(np.arange(len(ids)), *np.split(indices, 2))
        ).to_batches()


@dataclass(frozen=True)
class Components:
    """Mapping from each non-root `node` to its `component`. Any other node uses its own ID as its component."""

    members: Lookup

    @classmethod
    def of(cls, edges: DataFrame) -> "Components":
        """Compute components from undirected (`node`, `peer`) edges, which may contain duplicates."""
        while True:
            colocated_edges = edges.select("node", "peer").hint("rebalance", "peer")
            star_edges = materialize(
                colocated_edges.mapInArrow(_reduce_to_stars, EDGE_SCHEMA)
            )
            endpoints = star_edges.select(
                stack(lit(2), "node", "peer", "peer", lit(None)).alias("node", "peer")
            )
            min_peers = endpoints.groupBy("node").agg(
                *alias_columns(component=F.min("peer"), degree=count("*"))
            )
            min_peers, metrics = materialize_measured(
                min_peers.dropna(),
                size=count("*"),
                unsettled=count_if(col("degree") > 1),
            )
            components = cls(Lookup(min_peers.drop("degree"), metrics["size"]))
            if not metrics["unsettled"]:
                return components
            edges = components._lowered(star_edges)

    def _lowered(self, edges: DataFrame) -> DataFrame:
        """Shortcut each node's edge to its parent (minimum neighbour), and move its other edges to that parent."""
        labelled = self.label(edges, "node", "own", spread_by="peer")
        labelled = self.label(labelled, "peer", "peers", spread_by="node")
        node = when(col("peer") == col("own"), col("node")).otherwise(col("own"))
        return rename_project(
            labelled, node=greatest(node, "peers"), peer=least(node, "peers")
        )

    def label(
        self,
        df: DataFrame,
        node_col: str = "node",
        output_col: str = "component",
        *,
        spread_by: str,
    ) -> DataFrame:
        """Add `output_col` with the component ID of the node in `node_col`."""
        lookup = replace(
            self.members, table=self.members.table.toDF(node_col, output_col)
        )
        return lookup.join(df, [node_col], "left", spread_by=[spread_by]).withColumn(
            output_col, coalesce(output_col, node_col)
        )

    def joined_by(self, edges: DataFrame) -> "Components":
        """Return the components after adding `edges` to the graph."""
        new_edges = Lookup.of(edges)
        return (
            Components.of(new_edges.table.union(self.members.table))
            if new_edges.size
            else self
        )
