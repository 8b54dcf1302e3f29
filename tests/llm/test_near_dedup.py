"""Test min-max hashing and near-duplicate clustering against an all-pairs comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playframe.llm import near_dedup
from playframe.llm.near_dedup import (
    MinMaxHashing,
    drop_near_duplicates,
    find_near_duplicates,
)
from playframe.operators.skew import MAX_GROUP_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_random_text,
    get_shingles,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import settings, collect_tuples


def brute_force_dedup(texts: list[str | None], width: int) -> list[tuple]:
    shingles = [get_shingles(text, width) for text in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = find_connected_components(range(len(shingles)), edges)
    return [
        (node, len(shingles[node]), component_ids[node], component_ids[node] == node)
        for node in range(len(shingles))
    ]


def make_edge_case_corpus() -> list[str | None]:
    chain = [generate_random_text(1, 120)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2, seed=step))
    # Near the similarity threshold, so pivot comparisons fail and only some pairs in a bucket match.
    borderline = [
        replace_random_words(generate_random_text(2, 100), 1 + seed % 6, seed)
        for seed in range(90)
    ]
    shared_passage = [
        f"{generate_random_text(3, 60)} {generate_random_text(100 + seed, 4 + seed % 12)}"
        for seed in range(60)
    ]
    at_and_below_threshold = ["a b c d e f", "a b c d e", "p q r s t", "p q r s"]
    long_texts = [
        generate_random_text(4, 100_000),
        generate_random_text(4, 95_000),
        f"{generate_random_text(4, 50_000)} {generate_random_text(5, 50_000)}",
    ]
    duplicates = [
        generate_random_text(6, 30),
        generate_random_text(6, 30).upper().replace(" ", "\n "),
    ] * 40
    return [
        *chain[::-1],
        *borderline,
        *shared_passage,
        *at_and_below_threshold,
        *EDGE_CASE_TEXTS * 2,
        *duplicates,
        *long_texts,
    ]


@pytest.mark.parametrize(("width", "is_split"), [(2, True), (5, False)])
def test_clusters_match_brute_force(spark, monkeypatch, width, is_split):
    texts = make_edge_case_corpus()
    if is_split:
        monkeypatch.setattr(near_dedup, "_BLOCK_BYTES", 100_000)
        monkeypatch.setattr(near_dedup, "_ONE_IN", 2)
        monkeypatch.setattr(near_dedup, "_SCATTERED", 5)
    with settings(spark, {MAX_GROUP_ROWS: 200} if is_split else {}):
        result_df = find_near_duplicates(
            documents(spark, enumerate(texts)), MinMaxHashing(shingle_words=width)
        )
        assert collect_tuples(result_df) == brute_force_dedup(texts, width)


def test_skips_pairwise_comparison_for_texts_sharing_only_a_long_passage(
    spark, monkeypatch
):
    texts = [
        f"{generate_random_text(1, 150)} {generate_random_text(100 + seed, 45)}"
        for seed in range(600)
    ]
    texts += [replace_random_words(text, 2, seed=1) for text in texts[:5]]
    original_unsettled_tiles = near_dedup.unsettled_tiles
    compared_nodes = set()

    def spy_unsettled_tiles(members_df, *args):
        compared_nodes.update(row.node for row in members_df.collect())
        return original_unsettled_tiles(members_df, *args)

    monkeypatch.setattr(near_dedup, "unsettled_tiles", spy_unsettled_tiles)
    monkeypatch.setattr(near_dedup, "_SCATTERED", 5)
    assert collect_tuples(
        find_near_duplicates(documents(spark, enumerate(texts)))
    ) == brute_force_dedup(texts, 5)
    assert len(compared_nodes) < 30


def test_min_and_max_hashes_give_unbiased_jaccard_estimates():
    hasher = MinMaxHashing(shingle_words=1)
    texts = [
        " ".join(f"{pair}w{n}" for n in range(start, start + 3))
        for pair in range(3_000)
        for start in (0, 1)
    ]
    signatures = hasher.signatures(hasher.shingle_sets(pa.array(texts)))
    matches = signatures[0::2] == signatures[1::2]
    min_matches, max_matches = np.split(matches, 2, axis=1)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.5, 0.5), abs=0.01
    )
    assert matches.mean(axis=1).var() < 0.8 * 0.25 / matches.shape[1]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_random_text(1, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (None, text),
        (8, None),
        (9, None),
        (9, "x"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "kept") == [
        (3, "kept"),
        (8, "kept"),
        (9, "kept"),
    ]


def test_rejects_odd_number_of_bands():
    with pytest.raises(ValueError, match="must be even"):
        MinMaxHashing(bands=3)
