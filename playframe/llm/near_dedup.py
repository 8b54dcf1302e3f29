"""Near-duplicate document detection using min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation of the shingles yields two signature values, the minimum and the maximum. Each matches between two
documents with probability equal to their Jaccard similarity, so the method needs half as many permutations as MinHash
and has slightly lower variance. Documents whose signatures match in a band share an LSH bucket.

1. Documents with identical shingle sets are linked and replaced by one representative.
2. Each document is compared with a single pivot: the most common minimum ID across its buckets. This connects a
   cluster of near duplicates in time linear in its size.
3. In buckets that still contain multiple components, all cross-component pairs are compared, tile by tile.
   Signatures are compared first, so texts are only shuffled for plausible matches. Large buckets of texts that only
   share a passage are pruned beforehand, since a text with too many unique shingles cannot match any other.

The result is the connected components of all similar pairs that share a bucket. Every edge is verified against the
full shingle sets.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    mode,
    nullif,
    pmod,
    when,
    xxhash64,
)

from playframe.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    factorize,
    packed,
    generate_random_bits,
    concat_ranges,
    rebatch_by_size,
    matrix_to_list_array,
    sum_segments,
    unpack_binary,
)
from playframe.llm.components import EDGE_SCHEMA, Components, build_root_edges
from playframe.llm.tables import (
    wrap_rows_in_struct,
    document_id,
    text_or_empty,
    drop_duplicate_rows,
)
from playframe.llm.tiles import (
    apply_per_tile,
    get_tile_sides,
    build_pivot_tiles,
    unsettled_tiles,
)
from playframe.llm.words import CHUNK_BYTES, hash_shingles
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ranking import get_first_per_key
from playframe.operators.skew import Lookup, lookup_join
from playframe.storage.parquet import materialize

_SIGNATURE_SCHEMA = "node long, n_shingles long, weight long, digest binary, sketch binary, buckets array<long>"
# Approximate bytes of text per block. Each text counts as at least `_MIN_WEIGHT` bytes, which also bounds row count.
_BLOCK_BYTES = 4 * 1024**2
_MIN_WEIGHT = 8 * 1024
# A bucket is hot, and spread across tasks, if it has at least `_CROWD` documents in a 1-in-`_ONE_IN` sample.
_CROWD, _ONE_IN = 8, 64
# Above this many components per bucket, counting shingles is cheaper than pairwise comparison.
_SCATTERED = 1_000
# Reject a pair by signature only if its match count is this many standard deviations below the threshold.
_NUM_STDDEVS = 5


@dataclass(frozen=True)
class MinMaxHashing:
    """Min-max hashing parameters and operations.

    Documents are similar if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`%. With the default banding, the false negative rate at exactly 80% is 7 in a million. Shingles are
    compared as 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows_per_band: int = 6

    def __post_init__(self):
        if self.bands % 2 or not 0 < self.percent <= 100:
            raise ValueError(
                "The number of bands must be even, and the percentage from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        sets = []
        for chunk in iter_chunk_slices(texts, CHUNK_BYTES):
            hashes, counts = hash_shingles(texts[chunk], self.shingle_words)
            for shingles in map(
                np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1])
            ):
                sets.append(
                    np.concatenate(
                        [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                    )
                )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's signature: the minima under all permutations, then the maxima. Empty sets get zeros.

        A permutation's minimum and maximum fall into different bands, so the values within a band are independent.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        # Multiplying by an odd number permutes the 32-bit values, which are already well mixed.
        multipliers = (
            generate_random_bits(self.bands * self.rows_per_band // 2, seed=4).astype(
                np.uint32
            )
            | 1
        )
        extrema = np.zeros((2, len(multipliers), len(sets)), np.uint32)
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            extrema[0, i, sizes > 0] = np.minimum.reduceat(permuted, starts)
            extrema[1, i, sizes > 0] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(-1, len(sets)).T

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's shingle set size and digest, weight, sketch (signature low bytes) and per-band buckets."""
        multipliers = generate_random_bits(self.bands * self.rows_per_band, seed=5) | 1
        for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
            sets = self.shingle_sets(batch["text"])
            signatures = self.signatures(sets)
            buckets = (
                (signatures * multipliers)
                .reshape(len(sets), self.bands, -1)
                .sum(axis=2)
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "weight": np.maximum(
                        pc.binary_length(batch["text"]), np.int64(_MIN_WEIGHT)
                    ),
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16] for shingles in sets
                    ],
                    "sketch": packed(
                        signatures.astype(np.uint8).ravel(),
                        np.full(len(sets), len(multipliers)),
                    ),
                    "buckets": matrix_to_list_array(buckets.astype(np.int64)),
                }
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
            sets = self.shingle_sets(batch["text"])
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(shingles) for shingles in sets]
            )
            yield pa.record_batch(
                {"node": nodes, "shingle": np.concatenate(sets).view(np.int64)}
            )

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows whose sketch is close enough to that of a row in another component."""
        sketches = unpack_binary(tile["sketch"].combine_chunks())[0].reshape(
            len(tile), -1
        )
        expected_matches = sketches.shape[1] * self.percent / 100
        min_matches = expected_matches - _NUM_STDDEVS * math.sqrt(
            expected_matches * (1 - self.percent / 100)
        )
        (left, right), component, is_candidate = (
            get_tile_sides(tile),
            tile["component"].to_numpy(),
            np.zeros(len(tile), bool),
        )
        for row in np.flatnonzero(left):
            right[row] = False
            others = np.flatnonzero(right & (component != component[row]))
            neighbors = others[
                (sketches[others] == sketches[row]).sum(axis=1) >= min_matches
            ]
            is_candidate[neighbors] = True
            is_candidate[row] |= len(neighbors) > 0
        return tile.drop_columns("sketch").filter(is_candidate)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges that connect all similar pairs in a tile, skipping pairs that are already connected."""
        sets = self.shingle_sets(tile["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in sets])
        uniques, codes = factorize(np.concatenate(sets))
        # Only shingles that occur more than once in the tile can be in an intersection. Skip texts with too few.
        is_shared = np.bincount(codes)[codes] > 1
        codes = codes[is_shared]
        n_shared = sum_segments(is_shared, sizes)
        left, right = (
            side & (100 * n_shared >= self.percent * sizes)
            for side in get_tile_sides(tile)
        )
        starts = lengths_to_offsets(n_shared)
        in_row = np.zeros(len(uniques), bool)
        components, component_idx = np.unique(tile["component"], return_inverse=True)
        roots = np.arange(len(components))

        for row in np.flatnonzero(left):
            right[row] = False
            can_match = 100 * np.minimum(
                n_shared, n_shared[row]
            ) >= self.percent * np.maximum(sizes, sizes[row])
            others = np.flatnonzero(
                right & can_match & (roots[component_idx] != roots[component_idx[row]])
            )
            if len(others):
                row_codes = codes[starts[row] : starts[row + 1]]
                in_row[row_codes] = True
                overlap = sum_segments(
                    in_row[codes[concat_ranges(starts[others], n_shared[others])]],
                    n_shared[others],
                )
                in_row[row_codes] = False
                similar = others[
                    100 * overlap
                    >= self.percent * (sizes[row] + sizes[others] - overlap)
                ]
                roots[np.isin(roots, roots[component_idx[similar]])] = roots[
                    component_idx[row]
                ]
        return build_root_edges(components, roots)


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of each bucket (`group`) with more than one entry, with a low-ID member as its `pivot`.

    All entries are shuffled once. Hot buckets are detected up front from a sample. They are already known to have
    multiple members, so their rows do not need to be co-located.
    """
    entry_cols = "node", "weight", explode("buckets").alias("group")
    sampled = (
        representatives.filter(pmod(F.hash("node"), _ONE_IN) == 0)
        .select(*entry_cols)
        .groupBy("group")
    )
    estimates = sampled.agg(
        *alias_columns(pivot=F.min("node"), size=_ONE_IN * count("*"))
    )
    hot_buckets = estimates.filter(col("size") >= _CROWD * _ONE_IN)
    entries = Lookup.of(hot_buckets).join(
        representatives.select(*entry_cols),
        ["group"],
        "left",
        spread_by=["node"],
        counts="size",
    )
    window = Window.partitionBy("group", "apart")
    aggs = {"pivot": F.min("node"), "size": count("*")}
    members = entries.withColumn("apart", when(col("size").isNotNull(), col("node")))
    members = members.withColumns(
        {name: coalesce(name, agg.over(window)) for name, agg in aggs.items()}
    )
    return materialize(
        members.filter(col("size") > 1).select(
            "group", "node", "weight", "pivot", "size"
        )
    )


def _prune_isolated_candidates(
    members: DataFrame,
    components: Components,
    signatures: DataFrame,
    texts: DataFrame,
    method: MinMaxHashing,
) -> DataFrame:
    """In buckets with many components, drop the texts that share too few shingles with the rest to match any."""
    labeled = components.label(
        members.filter(col("size") > _SCATTERED), spread_by="group"
    )
    component_counts = labeled.groupBy("group").agg(
        count_distinct("component").alias("parts")
    )
    fragmented_buckets = Lookup.of(component_counts.filter(col("parts") > _SCATTERED))
    if not fragmented_buckets.size:
        return members
    flagged = fragmented_buckets.join(members, ["group"], "left", spread_by=["node"])
    flagged_nodes = flagged.filter(col("parts").isNotNull()).select("node").distinct()
    flagged_texts = lookup_join(texts, flagged_nodes, ["node"], spread_by=["node"])
    shingles = flagged_texts.mapInArrow(method.list_shingles, "node long, shingle long")
    shingle_counts = shingles.groupBy("shingle").agg(
        *alias_columns(holders=count("*"), node=F.min("node"))
    )
    unique_counts = (
        shingle_counts.filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    # An ID may have several texts. It is isolated only if the bound holds for all of them.
    sizes = signatures.groupBy("node").agg(
        *alias_columns(all=F.sum("n_shingles"), least=F.min("n_shingles"))
    )
    is_isolated = 100 * (col("all") - col("own")) < method.percent * col("least")
    isolated = (
        unique_counts.join(sizes, "node").filter(is_isolated).select("node", "own")
    )
    joined = lookup_join(flagged, isolated, ["node"], "left", spread_by=["group"])
    return materialize(joined.filter(col("parts").isNull() | col("own").isNull()))


def find_near_duplicates(
    documents: DataFrame, method: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Cluster near duplicates and return `n_shingles`, `component_id` and `kept` for each `doc_id`.

    `component_id` is the smallest ID in the document's connected component, and `kept` is true for that document.

    The full text is compared, with A-Z lowercased. Text with fewer words than a shingle forms a single shingle. Null
    or blank text has no shingles and never matches. Rows with the same `doc_id` form one document, with the edges of
    all its texts and the largest shingle count. Rows without a `doc_id` and all other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    texts = documents.select(document_id().alias("node"), text_or_empty()).dropna()
    signatures = materialize(texts.mapInArrow(method.sign, _SIGNATURE_SCHEMA))
    non_empty = signatures.filter(col("n_shingles") > 0)
    exact_groups = (
        non_empty.groupBy("digest")
        .agg(*alias_columns(peer=F.min("node"), size=count("*")))
        .filter(col("size") > 1)
    )
    with_peers = Lookup.of(exact_groups).join(
        non_empty, ["digest"], "left", spread_by=["node"], counts="size"
    )
    first_per_digest = get_first_per_key(
        with_peers.filter(col("peer") == col("node")), ["digest"], "weight"
    )
    representatives = with_peers.filter(col("peer").isNull()).unionByName(
        first_per_digest
    )
    members = _find_candidate_buckets(representatives)

    modal_pivot = mode(nullif("pivot", "node"), deterministic=True)
    candidates = Lookup.of(
        members.groupBy("node").agg(
            *alias_columns(group=modal_pivot, weight=F.max("weight"))
        )
    )
    candidate_texts = materialize(
        candidates.join(texts, ["node"], spread_by=["node"]).select("node", "text")
    )
    candidate_texts = drop_duplicate_rows(candidate_texts, "node")

    def join_tiles(df: DataFrame, tiles: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            tiles.select("tile", "node", "side", "component"),
            ["node"],
            spread_by=["node"],
        )

    def find_edges(tiles: DataFrame) -> DataFrame:
        return apply_per_tile(
            join_tiles(candidate_texts, tiles),
            lambda tile: method.link(tile),
            EDGE_SCHEMA,
            "component",
            "text",
        )

    pivot_tiles = build_pivot_tiles(candidates.table.dropna(), _BLOCK_BYTES // 4)
    pivot_tiles = pivot_tiles.withColumn("component", col("node"))
    exact_edges = with_peers.filter(col("peer") != col("node")).select("node", "peer")
    components = Components.of(find_edges(pivot_tiles).union(exact_edges))

    pruned = _prune_isolated_candidates(
        members, components, non_empty, candidate_texts, method
    ).select("group", "node", "weight")
    unresolved = join_tiles(
        representatives, unsettled_tiles(pruned, components, _BLOCK_BYTES)
    )
    schema = unresolved.select("tile", "node", "side", "component").schema.toDDL()
    shortlisted = apply_per_tile(
        unresolved, lambda tile: method.shortlist(tile), schema, "component", "sketch"
    )
    components = components.joined_by(find_edges(shortlisted))

    sizes = signatures.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    return rename_project(
        components.label(sizes, spread_by="node"),
        doc_id="node",
        n_shingles="n_shingles",
        component_id="component",
        kept=col("node") == col("component"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Keep one unchanged row per near-duplicate cluster, the one with the smallest `doc_id`. Null IDs are dropped."""
    retained_ids = materialize(
        find_near_duplicates(documents, method).filter("kept").select("doc_id")
    )
    deduped = get_first_per_key(
        wrap_rows_in_struct(documents, document_id()), ["doc_id"], xxhash64("row.text")
    )
    return deduped.join(retained_ids, "doc_id", "left_semi").select("row.*")
