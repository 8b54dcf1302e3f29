"""Near-duplicate vector detection by random-projection LSH (Charikar, 2002; Ravichandran, Pantel and Hovy, 2005).

In each pass, a vector's key is the sign bits of its projections onto random hyperplane normals. Vectors are sorted by
key and compared by cosine similarity within a sliding window, and the verified pairs from all passes are unioned.

The key prefix length is chosen so that each prefix bucket holds about half a window of vectors. Vectors in the same
bucket then fall within one window, and the pass count follows from the probability of missing a pair at the threshold.

Two exact steps handle groups that exceed the window. In oversized buckets, vectors that are not yet connected are
compared in tiles. Each vector's degree is then computed over its whole connected component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from playframe.functions.numbers import or_zero
from playframe.llm.arrays import matrix_to_list_array
from playframe.llm.components import (
    EDGE_SCHEMA,
    Components,
    build_root_edges,
    union_components,
)
from playframe.llm.tiles import (
    partition_into_tiles,
    apply_per_tile,
    get_tile_sides,
    unsettled_tiles,
)
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ranking import get_first_per_key
from playframe.operators.skew import Lookup, lookup_join, salted_join
from playframe.storage.parquet import materialize

_MIN_PREFIX_BITS = 4
_SUFFIX_BITS = 24
# A task sorts a segment of this many adjacent prefixes. Oversized buckets are split into shards of this many windows.
_PREFIXES_PER_SEGMENT = 8
_WINDOWS_PER_SHARD = 4
_ROWS_PER_MATMUL = 128


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64. Scaling each by a power of two avoids overflow and preserves cosines."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class _VectorComparator:
    """Compares the vectors of a segment or tile by cosine similarity."""

    def __init__(self, rows: pa.Table, threshold: float):
        self.ids = rows["node"].to_numpy()
        self._vectors = _to_scaled_matrix(rows["vector"].combine_chunks())
        self._threshold = threshold
        self._norms = np.linalg.norm(self._vectors, axis=1)

    def similar_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = self._vectors[left] @ self._vectors[right].T
        cosines /= np.outer(self._norms[left], self._norms[right])
        row, column = np.divmod(
            np.flatnonzero(cosines >= self._threshold), max(len(right), 1)
        )
        return left[row], right[column]

    def similar_pairs_of(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each similar pair in a tile exactly once, processing the rows in blocks."""
        on_left, on_right = get_tile_sides(tile)
        left = np.flatnonzero(on_left)
        right = np.flatnonzero(on_right)
        for start in range(0, len(left), _ROWS_PER_MATMUL):
            src, dst = self.similar_pairs(left[start : start + _ROWS_PER_MATMUL], right)
            is_canonical = (src < dst) | ~on_left[dst]
            yield src[is_canonical], dst[is_canonical]

    def links(self, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
        roots = np.arange(len(self.ids))
        for src, dst in pairs:
            roots = union_components(roots, src, dst)
        return build_root_edges(self.ids, roots)


@dataclass(frozen=True)
class ProjectionPasses:
    """An LSH search plan, defining the key prefix length and the number of passes."""

    threshold: float
    window: int
    prefix_bits: int
    passes: int

    @classmethod
    def planned(
        cls, num_vectors: int, threshold: float, window: int, miss_probability: float
    ) -> "ProjectionPasses":
        if not 0 < threshold < 1:
            raise ValueError("The threshold must lie between 0 and 1")
        prefix_bits = max((2 * num_vectors // window).bit_length(), _MIN_PREFIX_BITS)
        p_collision = (1 - math.acos(threshold) / math.pi) ** prefix_bits
        return cls(
            threshold,
            window,
            prefix_bits,
            math.ceil(math.log(miss_probability) / math.log1p(-p_collision)),
        )

    def add_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's LSH key for every pass, encoded as an integer that sorts like its bit string."""
        bit_weights = 1 << np.arange(self.prefix_bits + _SUFFIX_BITS)
        for batch in batches:
            keys = np.empty((len(batch), self.passes), np.int64)
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                vectors = _to_scaled_matrix(batch["vector"].filter(lengths == length))
                for pass_index in range(self.passes):
                    hyperplanes = np.random.RandomState(pass_index).standard_normal(
                        (length, len(bit_weights))
                    )
                    keys[lengths == length, pass_index] = (
                        vectors @ hyperplanes > 0
                    ) @ bit_weights
            yield batch.append_column("keys", matrix_to_list_array(keys))

    def link_neighbours(self, segment: pa.Table) -> pa.Table:
        """Sort a segment by key and return edges that connect the similar pairs within a sliding window."""
        sorted_segment = segment.sort_by([("key", "ascending"), ("node", "ascending")])
        comparator = _VectorComparator(sorted_segment, self.threshold)
        indices = np.arange(len(segment))
        step = _ROWS_PER_MATMUL
        span = _ROWS_PER_MATMUL + self.window
        pairs = (
            comparator.similar_pairs(indices[i : i + step], indices[i : i + span])
            for i in indices[::step]
        )
        return comparator.links(pairs)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        comparator = _VectorComparator(tile, self.threshold)
        return comparator.links(comparator.similar_pairs_of(tile))

    def count_tile(self, tile: pa.Table) -> pa.Table:
        """Count each node's edges within a tile, excluding edges between two core nodes."""
        comparator = _VectorComparator(tile, self.threshold)
        in_core = tile["in_core"].to_numpy()
        degrees = np.zeros(len(tile), np.int64)
        for src, dst in comparator.similar_pairs_of(tile):
            is_non_core = ~(in_core[src] & in_core[dst])
            degrees += np.bincount(
                np.concatenate([src[is_non_core], dst[is_non_core]]),
                minlength=len(tile),
            )
        return pa.table({"node": comparator.ids, "n_links": degrees}).filter(
            degrees > 0
        )


def _find_components(keyed_vectors: DataFrame, plan: ProjectionPasses) -> Components:
    entries = keyed_vectors.select(
        "node", "vector", "length", posexplode("keys").alias("pass", "key")
    )
    prefix = shiftright("key", _SUFFIX_BITS)
    entries = entries.withColumn(
        "group", struct("length", "pass", prefix.alias("prefix"))
    )
    oversized_buckets = Lookup.of(
        entries.groupBy("group").count().filter(col("count") > plan.window)
    )
    entries = oversized_buckets.join(
        entries, ["group"], "left", spread_by=["node"], counts="count"
    )

    num_shards = coalesce(
        ceil(col("count") / (_WINDOWS_PER_SHARD * plan.window)), lit(1)
    )
    segment_cols = alias_columns(
        start=floor(prefix / _PREFIXES_PER_SEGMENT),
        shard=pmod(xxhash64("node", "pass"), num_shards),
    )
    segments = entries.select(
        struct("length", "pass", *segment_cols).alias("segment"),
        "key",
        "node",
        "vector",
    )
    edges = segments.groupBy("segment").applyInArrow(
        lambda segment: plan.link_neighbours(segment), EDGE_SCHEMA
    )
    components = Components.of(edges)
    if not oversized_buckets.size:
        return components
    members = rename_project(
        entries.filter(col("count").isNotNull()), "group", "node", weight=lit(1)
    )
    assignments = unsettled_tiles(
        members, components, _WINDOWS_PER_SHARD * plan.window
    ).select("tile", "node", "side")
    tiles = lookup_join(keyed_vectors, assignments, ["node"], spread_by=["node"])
    return components.joined_by(
        apply_per_tile(tiles, lambda tile: plan.link_tile(tile), EDGE_SCHEMA, "vector")
    )


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _compute_partial_degrees(members: DataFrame, plan: ProjectionPasses) -> DataFrame:
    """Return partial counts that sum to each node's degree within its component (`group`).

    By the triangle inequality, vectors within half the threshold angle of the component's centroid form a clique.
    Edges within this core are counted without comparisons; non-core vectors are compared with every member.
    """
    max_abs = greatest(array_max("vector"), -array_min("vector")).cast("double")
    scaled = members.withColumn(
        "scaled",
        zip_with("vector", array_repeat(max_abs, "length"), lambda x, y: x / y),
    )
    coordinates = scaled.select("group", posexplode("scaled").alias("axis", "value"))
    axis_sums = coordinates.groupBy("group", "axis").agg(F.sum("value").alias("value"))
    centroid = sort_array(collect_list(struct("axis", "value")))["value"]
    centroids = axis_sums.groupBy("group").agg(centroid.alias("centre"))
    with_centroid = salted_join(scaled, centroids, ["group"], spread_by=["node"])
    cosine = try_divide(
        _dot("scaled", "centre"),
        sqrt(_dot("scaled", "scaled") * _dot("centre", "centre")),
    )
    in_core = or_zero(cosine) > math.sqrt((1 + plan.threshold) / 2) + 1e-9
    flagged = materialize(
        rename_project(
            with_centroid, "group", "node", "vector", weight=lit(1), in_core=in_core
        )
    )

    core_nodes = flagged.filter("in_core").select("group", "node")
    degree_by_group = core_nodes.groupBy("group").agg((count("*") - 1).alias("n_links"))
    core_degrees = lookup_join(
        core_nodes, degree_by_group, ["group"], spread_by=["node"]
    ).select("node", "n_links")
    tiles = partition_into_tiles(flagged, _WINDOWS_PER_SHARD * plan.window)
    tile_degrees = apply_per_tile(
        tiles,
        lambda tile: plan.count_tile(tile),
        "node long, n_links long",
        "vector",
        "in_core",
    )
    return core_degrees.union(tile_degrees)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    window: int = 1_024,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return each `vec_id` with its degree (`n_links`), minimum connected ID (`component_id`) and `kept` flag.

    An edge is a pair whose double-precision cosine similarity is at least `threshold`. There are no false positives.
    `miss_probability` bounds the false negative rate at the threshold; more similar pairs are missed far less often.

    An `embedding` that is null, empty or all zeros, or contains a null or non-finite value, has no edges. Vectors of
    different lengths never match. For duplicate `vec_id`s, the first valid vector in sort order is used. Rows with a
    null `vec_id` and any extra columns are ignored. Empty input produces empty output.
    """
    rows = rename_project(
        embeddings, node=col("vec_id").cast("long"), vector="embedding"
    ).dropna(subset="node")
    plan = ProjectionPasses.planned(rows.count(), threshold, window, miss_probability)
    valid_vectors = get_first_per_key(
        rows.filter(_is_finite_nonzero(col("vector"))), ["node"], "vector"
    )
    valid_vectors = valid_vectors.withColumn("length", size("vector"))
    keyed_vectors = materialize(
        valid_vectors.mapInArrow(
            plan.add_keys, f"{valid_vectors.schema.toDDL()}, keys array<long>"
        )
    )
    components = _find_components(keyed_vectors, plan)

    endpoints = components.members.table.select(
        explode(array("node", "component")).alias("node"), "component"
    )
    connected_nodes = endpoints.distinct().withColumnRenamed("component", "group")
    members = materialize(
        lookup_join(
            keyed_vectors.drop("keys"), connected_nodes, ["node"], spread_by=["node"]
        )
    )
    partial_degrees = rename_project(rows, "node", n_links=lit(0)).union(
        _compute_partial_degrees(members, plan)
    )
    degrees = components.label(
        partial_degrees.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        spread_by="node",
    )
    return rename_project(
        degrees,
        vec_id="node",
        n_links="n_links",
        component_id="component",
        kept=col("node") == col("component"),
    )
