"""Test one-permutation MinHash against exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from playframe.llm.fingerprints import OnePermutationMinHash, fingerprint_to_hex
from playframe.llm.words import hash_shingles
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_text, get_shingles


def compute_similarities(
    spark, hasher: OnePermutationMinHash, pairs: list[tuple]
) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "first string, second string")
    similarity_df = pairs_df.select(
        hasher.likeness(*(hasher.fingerprint(col(name)) for name in pairs_df.columns))
    )
    return np.array([row[0] for row in similarity_df.collect()])


@pytest.mark.parametrize(
    ("bits", "largest_error"), [(1, 0.075), (4, 0.045), (16, 0.04)]
)
@pytest.mark.parametrize("length", [8, 60, 1_000])
def test_jaccard_estimate_is_unbiased(spark, bits, largest_error, length):
    pairs = [
        (
            generate_random_text(seed, length),
            generate_random_text(seed, length * 3 // 2),
        )
        for seed in range(300)
    ]
    exact_jaccard = [
        len(get_shingles(shorter, 5)) / len(get_shingles(longer, 5))
        for shorter, longer in pairs
    ]
    errors = (
        compute_similarities(spark, OnePermutationMinHash(bits=bits), pairs)
        - exact_jaccard
    )
    assert abs(errors.mean()) < 0.012
    assert errors.std() < largest_error


def test_distinct_single_shingle_texts_have_low_similarity(spark):
    assert (
        compute_similarities(
            spark, OnePermutationMinHash(), [(f"a{n}", f"b{n}") for n in range(500)]
        ).max()
        < 0.1
    )


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = generate_random_text(1, 200_000)
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        (None, " "),
        ("One  two", "one\ntwo"),
        (None, "a"),
        (long_text, generate_random_text(1, 100_000)),
    ]
    *identical_scores, null_vs_text_score, half_overlap_score = compute_similarities(
        spark, OnePermutationMinHash(), pairs
    )
    assert set(identical_scores) == {1.0} and null_vs_text_score == 0.0
    assert half_overlap_score == pytest.approx(0.5, abs=0.1)


def test_fingerprint_is_independent_of_other_texts_in_batch(spark):
    hasher = OnePermutationMinHash()
    texts = [*EDGE_CASE_TEXTS, generate_random_text(1, 3), generate_random_text(2, 500)]
    batch_fingerprints = hasher.packed(pa.array(texts))
    assert (
        batch_fingerprints
        == np.concatenate(
            [hasher.packed(pa.array([text], pa.string())) for text in texts]
        )
    ).all()
    hex_fingerprint = (
        spark.range(1)
        .select(fingerprint_to_hex(hasher.fingerprint(lit(texts[-1]))))
        .first()[0]
    )
    assert hex_fingerprint == batch_fingerprints[-1].astype(">i8").tobytes().hex()


def test_non_empty_bins_keep_min_hash_and_empty_bins_are_densified_evenly():
    texts = pa.array([generate_random_text(1, 12)])
    hashes = hash_shingles(texts, 5)[0].tolist()
    minima = OnePermutationMinHash().minima(texts)[0].tolist()
    min_hash_by_bin = {value >> 56: value for value in sorted(hashes, reverse=True)}
    assert all(
        minima[bin_index] == value for bin_index, value in min_hash_by_bin.items()
    )
    assert set(minima) == set(min_hash_by_bin.values())
    assert max(map(minima.count, minima)) < 2 * 256 / len(min_hash_by_bin)
