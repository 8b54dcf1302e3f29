"""A smoothed word unigram model, used as the baseline for a learned model's scores.

Tokens are the words of a text with A-Z lowercased, followed by one end token. The vocabulary is a table that
grows with the corpus. A bounded number of its most frequent words are broadcast, which resolves nearly all tokens
map-side; only the remaining rare tokens are shuffled for a join with the full table. Both paths are exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    pmod,
    struct,
    when,
)

from playframe.llm.arrays import lengths_to_offsets, rebatch_by_size, sum_segments
from playframe.llm.tables import text_or_empty
from playframe.llm.words import (
    LOOKUP_CHUNK_BYTES,
    WordIndex,
    WordFeatureExtractor,
    extract_word_features,
    split_words,
)
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.skew import salted_join
from playframe.storage.parquet import materialize, materialize_measured

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_TOKEN = ""
SMOOTHING = 0.5
MAX_BROADCAST_WORDS = 400_000
_MAX_BROADCAST_WORD_LENGTH = 32
_ONE_IN = 64


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", 2 * LOOKUP_CHUNK_BYTES):
        words, counts = pc.value_counts(
            split_words(pc.ascii_lower(batch["text"]))[0]
        ).flatten()
        yield pa.record_batch({"word": words, "count": counts})
        yield pa.record_batch(
            {"word": pa.array([END_TOKEN], words.type), "count": [len(batch)]}
        )


@dataclass(frozen=True)
class UnigramModel:
    """Per-word `counts`, with the total number of `tokens`, `distinct` tokens and end tokens (`ends`)."""

    counts: DataFrame
    tokens: int
    distinct: int
    ends: int

    @classmethod
    def learn(cls, documents: DataFrame) -> "UnigramModel":
        """Count the tokens of all rows, pre-aggregating within tasks. A null or empty text has only the end token."""
        partial_counts = documents.select(text_or_empty()).mapInArrow(
            _count_tokens, "word string, count long"
        )
        counts, metrics = materialize_measured(
            # The counts are already pre-aggregated, so another partial aggregation before the shuffle would not help.
            partial_counts.repartition("word")
            .groupBy("word")
            .agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            distinct=count("*"),
            ends=F.sum(when(col("word") == END_TOKEN, col("count"))),
        )
        return cls(counts, **{name: total or 0 for name, total in metrics.items()})

    def score(
        self, documents: DataFrame, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> DataFrame:
        """Return `n_tokens`, the in-vocabulary count `n_known` and the log10 probability `base_score` per `document`.

        A null or empty text has only the end token. Rows with the same `doc_id`, which may be null, and the same
        text produce one output row. Other columns are ignored, and empty input gives empty output.
        """
        return self.totals(
            materialize(
                extract_word_features(documents, self.reader(max_broadcast_words))
            )
        )

    def reader(
        self, max_broadcast_words: int = MAX_BROADCAST_WORDS
    ) -> WordFeatureExtractor:
        """Build the extractor for the first stage of `score`, which scores frequent words and lists the rare ones.

        It can share a pass over the texts with other extractors. Each token gets the score of an unknown token,
        plus a `gain` that depends on its count.
        """
        short_words = self.counts.filter(
            octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH
        )
        top_words = short_words.filter(
            col("count") >= self._least_count(short_words, max_broadcast_words)
        ).toArrow()
        gains = np.append(np.log10(1 + top_words["count"].to_numpy() / SMOOTHING), 0)
        broadcast_lookup = self.counts.sparkSession.sparkContext.broadcast(
            (WordIndex(top_words["word"].combine_chunks()), gains)
        )

        def score_frequent_words(
            words: pa.DictionaryArray, n_words: np.ndarray
        ) -> dict:
            word_index, word_gains = broadcast_lookup.value
            indices = word_index.find(words.dictionary)[words.indices.to_numpy()]
            n_rare = sum_segments(indices < 0, n_words)
            rare_words = words.filter(indices < 0).dictionary_decode()
            return {
                "n_tokens": n_words + 1,
                "n_known": n_words - n_rare,
                "gain": sum_segments(word_gains[indices], n_words, np.float64),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_rare).astype(np.int32), rare_words
                ),
            }

        return WordFeatureExtractor(
            "n_tokens long, n_known long, gain double, rare array<string>",
            score_frequent_words,
        )

    def totals(self, features: DataFrame) -> DataFrame:
        """Run the second stage of `score` on a materialized DataFrame with the columns produced by `reader`."""
        key = ["doc_id", "text_hash"]
        features = features.select("document.*", "n_tokens", "n_known", "gain", "rare")
        rare_words = features.select(*key, explode("rare").alias("word"))
        # A word that is rare in training can still be a hot key here. A sample of documents is enough to detect skew.
        sample = rare_words.filter(pmod(F.hash(*key), _ONE_IN) == 0).withColumn(
            "weight", lit(_ONE_IN)
        )
        counts = self.counts.hint("shuffle_hash")
        rare_counts = salted_join(
            rare_words,
            counts,
            ["word"],
            spread_by=key,
            key_counts_from=sample,
            counts="weight",
        )
        rare_scores = rename_project(
            rare_counts, *key, n_known=lit(1), gain=log10(1 + col("count") / SMOOTHING)
        )
        partial_scores = features.drop("rare").unionByName(
            rare_scores, allowMissingColumns=True
        )
        # Duplicate rows contribute identical partial scores, so divide the sums by the number of copies.
        n_copies = count("n_tokens")
        n_tokens = F.max("n_tokens")
        unknown_log_prob = math.log10(
            SMOOTHING / (self.tokens + SMOOTHING * (self.distinct + 1))
        )
        return (
            partial_scores.groupBy(*key)
            .agg(
                *alias_columns(
                    document=struct(*key),
                    n_tokens=n_tokens,
                    n_known=(F.sum("n_known") / n_copies).cast("long")
                    + int(self.ends > 0),
                    base_score=n_tokens * unknown_log_prob
                    + F.sum("gain") / n_copies
                    + math.log10(1 + self.ends / SMOOTHING),
                )
            )
            .drop(*key)
        )

    def _least_count(self, word_counts: DataFrame, limit: int) -> int:
        """Return the lowest count threshold that keeps at most `limit` words, using four log-scale buckets per doubling."""
        bucket = floor(4 * log2("count"))
        histogram = (
            word_counts.groupBy(bucket)
            .agg(*alias_columns(least=F.min("count"), words=count("*")))
            .select("least", "words")
        )
        min_count, n_words = self.tokens + 1, 0
        for bucket_min, bucket_size in sorted(histogram.collect(), reverse=True):
            if (n_words := n_words + bucket_size) > limit:
                break
            min_count = bucket_min
        return min_count
