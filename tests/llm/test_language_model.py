"""Test the attention layer against reference loops and finite differences, and both language models on small corpora."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from playframe.llm.arrays import packed
from playframe.llm.attention import ModelConfig, Forward, Weights
from playframe.llm.language_model import (
    AttentionModel,
    Tokenized,
    cluster_tokens,
    split_into_windows,
)
from playframe.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import collect_tuples

ARCHITECTURE = ModelConfig(width=4, window=5, stride=3, classes=3)
BOUNDARY_TOKEN_ID = 6


def random_weights() -> Weights:
    initial_weights = Weights.initial(
        ARCHITECTURE, BOUNDARY_TOKEN_ID + 1, np.full(3, 1 / 3), seed=0
    )
    return initial_weights.viewing(
        np.random.default_rng(1).normal(0, 0.7, initial_weights.flat().size)
    )


def pack_sequences(*sequences: list[int]):
    return packed(
        np.concatenate(sequences).astype(np.uint8),
        np.array([len(ids) for ids in sequences]),
    )


def next_class_probabilities(weights: Weights, context: list[int]) -> np.ndarray:
    embeddings = weights.embedding[context]
    query = embeddings[-1] @ weights.query_key / ARCHITECTURE.width
    scores = [
        query @ key + weights.distance_bias[distance]
        for distance, key in enumerate(embeddings[::-1])
    ]
    attended = np.exp(scores) / np.exp(scores).sum() @ embeddings[::-1]
    exp_logits = np.exp(
        weights.output @ np.maximum(embeddings[-1] + attended @ weights.value, 0)
        + weights.class_bias
    )
    return exp_logits / exp_logits.sum()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = random_weights()
    inputs = rng.integers(0, 7, (6, 5))
    targets = rng.integers(0, 3, (6, 3))
    loss_mask = rng.random((6, 3)) < 0.8

    def compute_loss(params: np.ndarray) -> float:
        return (
            -Forward(weights.viewing(params), inputs, targets)
            .log_probabilities()[loss_mask]
            .mean()
        )

    params = weights.flat()
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert Forward(weights, inputs, targets).gradient(
        loss_mask
    ).flat() == pytest.approx(numerical_gradient, abs=1e-6)


def test_float32_probabilities_are_normalized_and_close_to_float64():
    float64_weights = random_weights()
    inputs = np.random.default_rng(3).integers(0, 7, (50, 5))
    probabilities = [
        np.exp(
            [
                Forward(weights, inputs, np.full((50, 3), target)).log_probabilities()
                for target in range(3)
            ]
        )
        for weights in (
            float64_weights.viewing(float64_weights.flat().astype(np.float32)),
            float64_weights,
        )
    ]
    assert probabilities[0].sum(axis=0) == pytest.approx(1, abs=1e-5)
    assert probabilities[0] == pytest.approx(probabilities[1], abs=0.03)


def test_overlapping_windows_predict_every_token_once():
    sequences = [
        [*(n % 6 for n in range(length)), BOUNDARY_TOKEN_ID] for length in range(12)
    ]
    windows, n_windows = split_into_windows(
        pack_sequences(*sequences), BOUNDARY_TOKEN_ID, ARCHITECTURE
    )
    assert windows.targets[windows.counted].tolist() == sum(sequences, [])
    assert n_windows.tolist() == [math.ceil(len(ids) / 3) for ids in sequences]
    assert (windows.inputs[-1, :2] == windows.inputs[-2, -2:]).all()


def test_batched_scores_match_causal_reference_loop():
    token_class = np.array([0, 0, 1, 1, 1, 2, 2])
    within_class_probs = np.array([0.5, 0.5, 0.2, 0.3, 0.5, 0.9, 0.1])
    model = AttentionModel(
        ARCHITECTURE,
        np.arange(7),
        token_class,
        np.log(within_class_probs),
        random_weights(),
    )
    sequences = [
        [*random.Random(length).choices(range(6), k=length), BOUNDARY_TOKEN_ID]
        for length in (0, 1, 2, 3, 10, 7_000)
    ]

    def compute_log_probability(ids: list[int]) -> float:
        padded = [BOUNDARY_TOKEN_ID] * 3 + ids
        contexts = (padded[i - i % 3 : i + 3] for i in range(len(ids)))
        distributions = (
            next_class_probabilities(model.weights, context)[token_class]
            * within_class_probs
            for context in contexts
        )
        return sum(
            math.log(token_probs[token])
            for token_probs, token in zip(distributions, ids)
        )

    assert model.log_probabilities(pack_sequences(*sequences)) == pytest.approx(
        list(map(compute_log_probability, sequences))
    )


def test_clusters_tokens_with_similar_contexts():
    classes = cluster_tokens(
        np.array(
            [[90, 0, 1], [0, 50, 0], [40, 1, 0], [0, 0, 70], [1, 99, 0], [0, 0, 9.0]]
        ),
        3,
    )
    assert len(set(classes)) == 3 and (classes[[0, 1, 3]] == classes[[2, 4, 5]]).all()


def test_attention_learns_dependency_beyond_previous_token(spark):
    def generate_text(seed: int, follows_rule: bool = True) -> str:
        """Generate "<color> and <color> ." phrases, repeating the first color if `follows_rule` is set."""
        rng = random.Random(seed)
        colors = ["red", "green", "blue", "black"]
        first_colors = rng.choices(colors, k=30)
        return " ".join(
            f"{color} and {color if follows_rule else rng.choice(colors)} ."
            for color in first_colors
        )

    rows = [(n, generate_text(n)) for n in range(200)] + [
        (n, generate_text(n, follows_rule=False)) for n in range(200, 250)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=300),
        (None, generate_text(1)),
        (400, generate_text(1)),
        (400, generate_text(1)),
    ]
    corpus = Tokenized.of(with_conflicting_columns(documents(spark, rows)))
    model = AttentionModel.train(
        replace(corpus, rows=corpus.rows.filter("document.doc_id < 150"))
    )
    scored_rows = collect_tuples(model.score(corpus), "document.doc_id", "score")
    scores = dict(scored_rows)

    assert len(scored_rows) == len(set(rows)) and all(
        -math.inf < score < 0 for score in scores.values()
    )
    # Without learning the rule, each of the two colors in a phrase would add log10(4) to the loss.
    assert np.mean([scores[n] for n in range(150, 200)]) > -30 * 1.4 * math.log10(4)
    assert min(scores[n] for n in range(150, 200)) > max(
        scores[n] for n in range(200, 250)
    )
    assert scores[300] == pytest.approx(scores[301]) and scores[None] == pytest.approx(
        scores[400]
    )
    assert np.bincount(model.token_class, np.exp(model.log_share)) == pytest.approx(1)

    train_only_model = AttentionModel.train(
        Tokenized.of(documents(spark, rows[149::-1]).repartition(2))
    )
    assert train_only_model.weights.flat() == pytest.approx(model.weights.flat())


@pytest.mark.parametrize("broadcast_words", [0, 30, 10_000])
def test_unigram_scores_are_exact_for_any_broadcast_size(spark, broadcast_words):
    texts = [
        *(generate_random_text(seed, 40, "abB") for seed in range(30)),
        *EDGE_CASE_TEXTS,
        "x" * 100,
        generate_random_text(99, 100_000, "abc"),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, "another text"), (None, texts[3])]
    training_rows = rows[:-4:2] + rows[:1] + rows[-5:-4]
    counts = Counter(
        token for _, text in training_rows for token in [*tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    model = UnigramModel.learn(documents(spark, training_rows))
    scored_df = model.score(
        with_conflicting_columns(documents(spark, rows)), broadcast_words
    )
    actual = {
        (row.document.doc_id, row.n_tokens, row.n_known): row.base_score
        for row in scored_df.collect()
    }
    expected = {}
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        expected[doc_id, len(token_counts), np.count_nonzero(token_counts)] = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    assert actual == pytest.approx(expected, rel=1e-10)
