"""Test embedding deduplication by sorted projection passes against an all-pairs comparison."""

import math

import numpy as np
import pytest

from playframe.llm.embedding_dedup import ProjectionPasses, find_near_duplicate_vectors
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import collect_tuples

SCHEMA = "vec_id long, embedding array<double>"


def make_vector_with_similarity(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_edge_case_vectors() -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(900, 32)))
    vectors += [
        make_vector_with_similarity(vectors[n], 0.9001 if n % 2 else 0.8999, rng)
        for n in range(200)
    ]
    # A dense cluster much larger than a window, plus outlying vectors that match only some of its members.
    vectors += [
        make_vector_with_similarity(vectors[200], cosine, rng)
        for cosine in [0.995] * 300 + [0.93] * 60 + [0.88] * 60
    ]
    vectors += [vectors[201] * scale for scale in [1.0, 1e-3, 7.0] * 30]
    for _ in range(15):
        vectors.append(make_vector_with_similarity(vectors[-1], 0.92, rng))
    return rng.permutation(np.array(vectors))


@pytest.mark.parametrize("window", [32, 1_024])
def test_neighbor_counts_and_clusters_match_brute_force(spark, window):
    vectors = make_edge_case_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), window=window
    )
    assert collect_tuples(result_df) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_invalid_vectors_have_no_matches_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (21, [1e300, 1e300]),
    ]
    rows += [(22, [1e-300, 1e-300]), (23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0])]
    actual = collect_tuples(
        find_near_duplicate_vectors(
            with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        )
    )
    singletons = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 23, 24)]
    assert actual == sorted(
        [*singletons, (20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    )


def test_plan_bounds_bucket_size_and_false_negative_rate_at_any_scale():
    for num_vectors in (0, 10**5, 10**9):
        plan = ProjectionPasses.planned(num_vectors, 0.9, 1_024, 1e-4)
        assert num_vectors / 2**plan.prefix_bits <= 512
        assert (
            1 - (1 - math.acos(0.9) / math.pi) ** plan.prefix_bits
        ) ** plan.passes <= 1e-4
