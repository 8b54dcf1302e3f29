"""Test source mixing: targets against iterative quota redistribution, block packing, and even interleaving."""

import math
from collections import Counter

import numpy as np
import pytest

from playframe.llm.mixing import mix_sources, weights_by_name, round_robin_weights
from playframe.operators.skew import MAX_GROUP_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import settings, collect_tuples

# Document count per source, with sources in code point order.
SOURCE_SIZES = {
    "": 3,
    "Z": 400,
    "a": 60,
    "b": 2,
    "blank": 0,
    "é": 90,
    "～": 30,
    "😀": 8,
    None: 40,
}


def make_corpus() -> list[tuple]:
    texts = [
        (generate_random_text(n, 1 + n * 7 % 50), source)
        for source, count in SOURCE_SIZES.items()
        for n in range(count)
    ]
    texts += [
        (None, "blank"),
        (generate_random_text(0, 3_000), "a"),
        *((text, "a") for text in EDGE_CASE_TEXTS),
    ]
    return [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]


def redistribute_quotas(sizes: dict, weights: dict, total: float) -> dict:
    quota_per_weight = total / sum(weights.values())
    if capped_quotas := {
        source: 2 * sizes[source]
        for source in weights
        if quota_per_weight * weights[source] > 2 * sizes[source]
    }:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_quotas
        }
        return capped_quotas | redistribute_quotas(
            sizes, uncapped_weights, total - sum(capped_quotas.values())
        )
    return {source: quota_per_weight * weight for source, weight in weights.items()}


@pytest.fixture(scope="module")
def mix(spark):
    input_df = with_conflicting_columns(
        documents(
            spark, [*make_corpus(), *make_corpus()[:9], (None, "no id", None, "a")]
        )
    )
    return mix_sources(
        input_df, round_robin_weights(5, 2, 1), volume=1.5, block_size=16
    )


def test_sources_meet_targets_and_documents_are_sampled_at_most_twice(mix):
    sizes = Counter()
    for _, text, _, source in make_corpus():
        sizes[source] += len(tokenize(text))
    targets = redistribute_quotas(
        sizes, dict(zip(SOURCE_SIZES, [5, 2, 1] * 3)), 1.5 * sizes.total()
    )
    totals = sorted(mix.totals().collect())
    sampled_words = Counter()
    assert [(row.doc_id, row.size) for row in totals] == [
        (row[0], len(tokenize(row[1]))) for row in make_corpus()
    ]
    for row in totals:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=1)
    assert (
        0
        < sum(targets[source] == 2 * size for source, size in sizes.items())
        < len(sizes)
    )


def test_blocks_are_full_and_sources_are_interleaved_proportionally(mix):
    spans = (
        mix.spans.fillna({"source": "none"}).toPandas().sort_values(["slot", "offset"])
    )
    by_slot = spans.groupby("slot")
    assert (by_slot.length.cumsum() - spans.length == spans.offset).all() and (
        by_slot.source.nunique() == 1
    ).all()
    assert (
        spans.groupby(["doc_id", "epoch"]).length.cumsum() - spans.length == spans.start
    ).all()
    blocks = by_slot.agg(source=("source", "first"), words=("length", "sum"))
    for source, source_blocks in blocks.groupby("source"):
        assert (source_blocks.words.iloc[:-1] == 16).all()
        expected_counts = (
            np.arange(1, len(blocks) + 1) * len(source_blocks) / len(blocks)
        )
        assert (
            np.abs((blocks.source == source).cumsum() - expected_counts).max()
            < math.log2(len(blocks)) / 2
        )
    assert not spans[spans.source == "Z"].doc_id.is_monotonic_increasing


def test_mix_is_independent_of_partitioning_and_join_strategy(spark, mix):
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        input_df = documents(spark, make_corpus()[::-1]).repartition(5)
        repartitioned_mix = mix_sources(
            input_df, round_robin_weights(5, 2, 1), volume=1.5, block_size=16
        )
        assert collect_tuples(repartitioned_mix.spans) == collect_tuples(mix.spans)


def test_resample_upsamples_and_downsamples_whole_rows(spark):
    rows = [
        (n, "four words of text", None, ("rare", "common", "common", "unwanted")[n % 4])
        for n in range(40)
    ]
    input_df = with_conflicting_columns(documents(spark, rows + rows[:4]))
    resampled_df = mix_sources(
        input_df, weights_by_name({"rare": 2, "common": 1}), volume=0.75
    ).resample(input_df)
    assert resampled_df.columns == input_df.columns
    row_counts = Counter(collect_tuples(resampled_df, "source", "doc_id"))
    assert Counter((source, count) for (source, _), count in row_counts.items()) == {
        ("rare", 2): 10,
        ("common", 1): 10,
    }
