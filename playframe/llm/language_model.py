"""Text scoring with a small causal self-attention model over subword ids, trained on the full corpus.

The model uses a class-factored softmax (Goodman, 2001): attention predicts the class of the next token, and the
token's probability within that class is estimated from counts. Tokens are clustered by their preceding context, so the
class captures nearly all contextual information, and probabilities still sum to 1 over the vocabulary.

Training uses local SGD with iterative parameter mixing (McDonald, Hall and Mann, 2010). Documents are split into
phases of increasing size, and each phase is hash-partitioned into shards. Each shard trains from the current weights,
and Spark averages the results. Every training token is used, and only the averaged weights are collected to the
driver. The model depends only on the training documents, not on their order or partitioning.

Texts are processed in overlapping sliding windows. Each token is predicted in exactly one window, with at least the
overlap as context, and windows from many texts are batched through the masked attention.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from playframe.llm import subwords
from playframe.llm.arrays import (
    lengths_to_offsets,
    packed,
    concat_ranges,
    rebatch_by_size,
    sum_segments,
    unpack_binary,
)
from playframe.llm.attention import Adam, ModelConfig, Forward, Weights
from playframe.llm.tables import DOCUMENT_KEY_SCHEMA, drop_duplicate_rows
from playframe.llm.words import WordFeatureExtractor, extract_word_features
from playframe.operators.columns import rename_project
from playframe.storage.parquet import write_table

# Cumulative fraction of the documents trained on by the end of each phase.
PHASE_END_FRACTIONS = (1 / 32, 1 / 8, 1 / 2, 1)
# Target and minimum optimizer steps per shard. A small phase is split into up to `_FEW_SHARDS` shorter shards,
# and a shard repeats its data if needed to reach the minimum.
_USUAL_STEPS = 500
_LEAST_STEPS = 100
_FEW_SHARDS = 4
_TOKENS_PER_STEP = 6_144
_CHUNK_BYTES = 2 * 1024**2
# For clustering, the preceding token is hashed into this many buckets to bound the counts collected to the driver.
_NUM_CONTEXTS = 251
_CLUSTERING_ITERATIONS = 20


@dataclass(frozen=True)
class Tokenized:
    """A tokenized corpus, materialized as `rows` with columns `document`, `phase` and packed `ids`.

    `boundary` is the first id past the vocabulary and marks both the start and the end of a text.
    """

    rows: DataFrame
    boundary: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        *extra_extractors: WordFeatureExtractor,
        tokenizer: str | None = None,
    ) -> "Tokenized":
        """Tokenize each text in full, lowercasing A-Z and dropping whitespace.

        A null text is treated as empty and yields only the end token. Rows are deduplicated on `doc_id` (nullable)
        and text. Other input columns are ignored; the output columns of `extra_extractors` are computed in the
        same pass.
        """
        vocabulary = documents.sparkSession.sparkContext.broadcast(
            subwords.read_vocabulary(tokenizer)
        )
        boundary = subwords.encoder_for(vocabulary.value).size

        def tokenize(words: pa.DictionaryArray, n_words: np.ndarray) -> dict:
            ids, counts = subwords.encoder_for(vocabulary.value).encode_words(
                words, n_words, boundary
            )
            return {"ids": packed(ids.astype(np.min_scalar_type(boundary)), counts)}

        hash_fraction = pmod(xxhash64("document"), 2**20) / 2**20
        phase = sum((hash_fraction >= end).cast("int") for end in PHASE_END_FRACTIONS)
        tokenized_df = extract_word_features(
            documents, WordFeatureExtractor("ids binary", tokenize), *extra_extractors
        ).withColumn("phase", phase)
        return cls(
            drop_duplicate_rows(
                write_table(tokenized_df, None, partition_by=["phase"]), "document"
            ),
            boundary,
        )


class Windows(NamedTuple):
    """Per window: the input ids, next-token targets for the trailing positions, and a mask of non-padding targets."""

    inputs: np.ndarray
    targets: np.ndarray
    counted: np.ndarray

    def take(self, indices: np.ndarray) -> "Windows":
        return Windows(*(array.take(indices, axis=0) for array in self))


def split_into_windows(
    texts: pa.Array, boundary: int, config: ModelConfig
) -> tuple[Windows, np.ndarray]:
    """Return the sliding windows of tokenized texts and the count per text, padding both ends with `boundary`."""
    ids, counts = unpack_binary(texts, np.min_scalar_type(boundary))
    n_windows = -(-counts // config.stride)
    left_pad = config.window - config.stride + 1
    starts = lengths_to_offsets(left_pad + n_windows * config.stride)
    padded_ids = np.full(starts[-1], boundary, ids.dtype)
    for start, token_ids in zip(
        starts + left_pad, np.split(ids, lengths_to_offsets(counts)[1:-1])
    ):
        padded_ids[start : start + len(token_ids)] = token_ids
    window_offsets = concat_ranges(0, n_windows) * config.stride
    window_view = np.lib.stride_tricks.sliding_window_view(
        padded_ids, config.window + 1
    )
    windows = window_view[np.repeat(starts[:-1], n_windows) + window_offsets]
    target_mask = (
        np.arange(config.stride)
        < (np.repeat(counts, n_windows) - window_offsets)[:, None]
    )
    # Copy once up front: `take` on a non-contiguous view would copy the whole array on every call.
    return (
        Windows(windows[:, :-1].copy(), windows[:, left_pad:].copy(), target_mask),
        n_windows,
    )


def _count_token_contexts(corpus: Tokenized) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids in the corpus and a matrix of their counts per preceding-context bucket."""
    boundary = corpus.boundary

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "ids", 4 * _CHUNK_BYTES):
            ids = unpack_binary(batch["ids"], np.min_scalar_type(boundary))[0].astype(
                np.int32
            )
            pair_keys, counts = np.unique(
                ids * _NUM_CONTEXTS + np.roll(ids, 1) % _NUM_CONTEXTS,
                return_counts=True,
            )
            yield pa.record_batch({"cell": pair_keys, "count": counts})

    partial_counts_df = corpus.rows.select("ids").mapInArrow(
        count_pairs, "cell int, count long"
    )
    pair_counts = (
        partial_counts_df.repartition("cell").groupBy("cell").sum("count").toArrow()
    )
    ids, contexts = np.divmod(pair_counts[0].to_numpy(), _NUM_CONTEXTS)
    seen_ids, row_indices = np.unique(ids, return_inverse=True)
    counts = np.zeros((len(seen_ids), _NUM_CONTEXTS))
    counts[row_indices, contexts] = pair_counts[1].to_numpy()
    return seen_ids, counts


def cluster_tokens(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign each row of context counts to a class using k-means with Kullback-Leibler divergence.

    Classes are initialized one at a time, each seeded with the token that the existing classes fit worst.
    """

    def smoothed_log_probs(totals: np.ndarray) -> np.ndarray:
        return np.log((totals + 0.1) / (totals + 0.1).sum(axis=1, keepdims=True))

    if len(counts) <= n_classes:
        return np.arange(len(counts))
    classes = np.zeros(len(counts), np.int64)
    best_log_likelihood = (counts * smoothed_log_probs(counts)).sum(axis=1)
    for iteration in range(1, n_classes + _CLUSTERING_ITERATIONS):
        log_likelihoods = (
            counts
            @ smoothed_log_probs(
                (classes == np.arange(min(iteration, n_classes))[:, None]) @ counts
            ).T
        )
        classes = log_likelihoods.argmax(axis=1)
        if iteration < n_classes:
            classes[np.argmax(best_log_likelihood - log_likelihoods.max(axis=1))] = (
                iteration
            )
    return classes


@dataclass(frozen=True)
class AttentionModel:
    """A class-factored attention language model.

    `row`, `token_class` and `log_share` map each token id to its embedding row, class and within-class log
    probability. Ids seen at most once in training share row 0 and class 0, so singletons act as training data
    for unseen tokens.
    """

    shape: ModelConfig
    row: np.ndarray
    token_class: np.ndarray
    log_share: np.ndarray
    weights: Weights

    @classmethod
    def train(
        cls,
        corpus: Tokenized,
        config: ModelConfig = ModelConfig(),
        learning_rate: float = 0.05,
        seed: int = 0,
    ) -> "AttentionModel":
        """Train on all rows, halving `learning_rate` after each phase. An empty corpus gives a near-uniform model."""
        seen_ids, context_counts = _count_token_contexts(corpus)
        model = cls._from_counts(
            seen_ids, context_counts, corpus.boundary + 1, config, seed
        )
        for phase, fraction in enumerate(np.diff(PHASE_END_FRACTIONS, prepend=0)):
            n_steps = int(fraction * context_counts.sum()) // _TOKENS_PER_STEP
            # Limit the shard count: shards that each overfit a few documents would diverge and average poorly.
            n_shards = 1 + max(
                min(n_steps // _LEAST_STEPS, _FEW_SHARDS - 1), n_steps // _USUAL_STEPS
            )
            model = model._after_phase(
                corpus.rows.filter(col("phase") == phase),
                n_shards,
                learning_rate / 2**phase,
            )
        return model

    @classmethod
    def _from_counts(
        cls,
        seen_ids: np.ndarray,
        context_counts: np.ndarray,
        vocab_size: int,
        config: ModelConfig,
        seed: int,
    ) -> "AttentionModel":
        embedding_row = np.zeros(vocab_size, np.intp)
        token_class = np.zeros(vocab_size, np.intp)
        counts = np.full(vocab_size, 0.5)
        counts[seen_ids] += context_counts.sum(axis=1)
        is_repeated = context_counts.sum(axis=1) > 1
        embedding_row[seen_ids[is_repeated]] = 1 + np.arange(is_repeated.sum())
        token_class[seen_ids[is_repeated]] = 1 + cluster_tokens(
            context_counts[is_repeated], config.classes - 1
        )
        _, token_class = np.unique(token_class, return_inverse=True)
        class_totals = np.bincount(token_class, counts)
        prior_counts = np.bincount(token_class, counts - 0.5) + 1
        config = replace(config, classes=len(class_totals))
        weights = Weights.initial(
            config, 1 + is_repeated.sum(), prior_counts / prior_counts.sum(), seed
        )
        return cls(
            config,
            embedding_row,
            token_class,
            np.log(counts / class_totals[token_class], dtype=np.float32),
            weights,
        )

    def _after_phase(
        self, phase_df: DataFrame, n_shards: int, learning_rate: float
    ) -> "AttentionModel":
        """Train on each shard of `phase_df` and return a model with the token-weighted average of their weights."""
        broadcast_model = phase_df.sparkSession.sparkContext.broadcast(self)
        shuffle_key = xxhash64("document", "phase")
        sharded_df = rename_project(
            phase_df, "ids", lot=shuffle_key, shard=pmod(shuffle_key, n_shards)
        ).repartition(4 * n_shards, "shard")
        schema = "place long, value float, tokens long"
        shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
            lambda shard: broadcast_model.value.learn(shard, learning_rate), schema
        )
        weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum(
            "tokens"
        )
        averaged_weights = (
            shard_weights_df.groupBy("place").agg(weighted_mean).toArrow()
        )
        flat_weights = self.weights.flat()
        flat_weights[averaged_weights[0].to_numpy()] = averaged_weights[1].to_numpy()
        return replace(self, weights=self.weights.viewing(flat_weights))

    def learn(self, shard: pa.Table, learning_rate: float) -> pa.Table:
        """Train on the shuffled windows of one shard within a task and return all weights, one per row."""
        flat_weights = self.weights.flat()
        model = replace(self, weights=self.weights.viewing(flat_weights))
        optimizer = Adam(flat_weights, learning_rate)
        windows, _ = split_into_windows(
            shard.sort_by("lot")["ids"].combine_chunks(), len(self.row) - 1, self.shape
        )
        minibatch_indices = self._in_steps(
            np.random.default_rng(0).permutation(len(windows.inputs))
        )
        for minibatch in map(
            windows.take,
            islice(cycle(minibatch_indices), max(len(minibatch_indices), _LEAST_STEPS)),
        ):
            optimizer.step(model._forward(minibatch).gradient(minibatch.counted).flat())
        weight_indices = np.arange(len(flat_weights))
        return pa.table(
            {
                "place": weight_indices,
                "value": flat_weights,
                "tokens": np.full_like(weight_indices, windows.counted.sum()),
            }
        )

    def _in_steps(self, window_indices: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            window_indices,
            -(-len(window_indices) * self.shape.stride // _TOKENS_PER_STEP),
        )

    def _forward(self, windows: Windows) -> Forward:
        return Forward(
            self.weights,
            self.row.take(windows.inputs),
            self.token_class.take(windows.targets),
        )

    def log_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the natural log probability of each tokenized text in a small batch."""
        windows, n_windows = split_into_windows(texts, len(self.row) - 1, self.shape)
        window_log_probs = []
        for minibatch in map(
            windows.take, self._in_steps(np.arange(len(windows.inputs)))
        ):
            token_log_probs = self._forward(
                minibatch
            ).log_probabilities() + self.log_share.take(minibatch.targets)
            window_log_probs.append(
                (token_log_probs * minibatch.counted)
                @ np.ones(self.shape.stride, token_log_probs.dtype)
            )
        return sum_segments(np.concatenate(window_log_probs), n_windows, np.float64)

    def score(self, corpus: Tokenized) -> DataFrame:
        """Return `n_subwords` (including the end token) and `score` (log10 probability of the text) per `document`.

        A null or empty text is scored on its end token alone. Identical texts get the same score, and empty input
        gives empty output.
        """
        broadcast_model = corpus.rows.sparkSession.sparkContext.broadcast(self)
        bytes_per_id = np.min_scalar_type(corpus.boundary).itemsize

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "ids", _CHUNK_BYTES):
                lengths = (
                    pc.binary_length(batch["ids"]).to_numpy().astype(np.int64)
                    // bytes_per_id
                )
                scores = broadcast_model.value.log_probabilities(batch["ids"]) / np.log(
                    10
                )
                yield pa.record_batch(
                    {
                        "document": batch["document"],
                        "n_subwords": lengths,
                        "score": scores,
                    }
                )

        schema = f"{DOCUMENT_KEY_SCHEMA}, n_subwords long, score double"
        return corpus.rows.select("document", "ids").mapInArrow(score_texts, schema)
