"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram vector binds its letter vectors: each is rotated by its
offset from the end of the trigram, then they are multiplied element-wise. A profile bundles (sums) the trigram vectors
of one text, or of all texts in a language. The predicted language is the one with the highest cosine similarity.

Trigrams are weighted by the square root of their count so that frequent function words do not dominate a profile.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from playframe.llm.arrays import (
    iter_chunk_slices,
    mix64,
    factorize,
    lengths_to_segment_ids,
    generate_random_bits,
    rebatch_by_size,
)
from playframe.llm.words import CHUNK_BYTES

UNDETERMINED = "und"
# Caps the size of the prototypes, which are collected to the driver and broadcast: 16 MB at the default dimensions.
MAX_LANGUAGES = 2_048

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_TEXTS_PER_MATMUL = 256
_TRIGRAMS_PER_MATMUL = 1_024
# Number of histogram buckets. Trigrams are bucketed by the rounded log2 of their count.
_COUNT_CLASSES = 64
# Random noise rarely shifts a cosine similarity by more than this many standard deviations.
_NOISE_STDDEVS = 4


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, _SPACE_CODE_POINT
    )


def extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer key and text index of the trigram centered on each letter and each space between words.

    Texts are lowercased and padded with a space at both ends. Each run of non-letters collapses to a single space.
    """
    lowered = pc.utf8_lower(texts.fill_null("")).to_pylist()
    letters = _build_letter_table().take(
        np.frombuffer(f" {'  '.join(lowered)} ".encode("utf-32-le"), "<u4")
    )
    lengths = np.array([len(text) + 2 for text in lowered])
    is_letter = letters != _SPACE_CODE_POINT
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[np.cumsum(lengths) - lengths] = True
    letters = letters[keep_mask].astype(np.int64)
    text_ids = lengths_to_segment_ids(lengths)[keep_mask]
    keys = (
        letters[:-2] << 2 * _CODE_POINT_BITS
        | letters[1:-1] << _CODE_POINT_BITS
        | letters[2:]
    )
    is_same_text = text_ids[:-2] == text_ids[2:]
    return keys[is_same_text], text_ids[2:][is_same_text]


def bind_trigrams(keys: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the bit-packed vector of each trigram. A set bit encodes -1, so multiplication becomes XOR."""
    lane_seeds = generate_random_bits(dimensions // 64, seed=3)
    trigram_vectors = np.zeros((len(keys), len(lane_seeds)), np.uint64)
    for offset in range(3):
        letters, letter_indices = factorize(
            keys >> offset * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        )
        letter_vectors = mix64(mix64(letters.astype(np.uint64))[:, None] + lane_seeds)
        trigram_vectors ^= np.roll(letter_vectors, offset, axis=1)[letter_indices]
    return trigram_vectors.astype("<u8", copy=False).view(np.uint8)


def bundle_profiles(
    keys: np.ndarray,
    counts: np.ndarray | None,
    profile_ids: np.ndarray,
    n_profiles: int,
    dimensions: int,
) -> np.ndarray:
    """Sum weighted trigram vectors by profile id into `n_profiles` profiles. If `counts` is None, each entry counts once."""
    unique_keys, key_indices = factorize(keys)
    flat_indices = key_indices.astype(np.int64) * n_profiles + profile_ids
    if counts is None:
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
    else:
        flat_indices, counts = np.sort(flat_indices), counts[flat_indices.argsort()]
    profiles = np.zeros((n_profiles, dimensions), np.float32)
    chunk_size = _TRIGRAMS_PER_MATMUL
    for start in range(0, len(unique_keys), chunk_size):
        bits = np.unpackbits(
            bind_trigrams(unique_keys[start : start + chunk_size], dimensions), axis=1
        )
        chunk = slice(
            *np.searchsorted(
                flat_indices, [start * n_profiles, (start + chunk_size) * n_profiles]
            )
        )
        # Integer-valued weights sum exactly, so a profile does not depend on the other texts in its batch.
        weights = np.zeros((len(bits), n_profiles), np.float32)
        weights.ravel()[flat_indices[chunk] - start * n_profiles] = np.rint(
            4 * np.sqrt(counts[chunk])
        )
        profiles += weights.sum(axis=0)[:, None] - 2 * (
            weights.T @ bits.astype(np.float32)
        )
    return profiles


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, sorted alphabetically by language.

    `occurrences` is a per-language histogram of trigram diversity: the total count of trigrams seen about
    1, 2, 4, ... times.
    """

    languages: tuple[str, ...]
    prototypes: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def learn(cls, documents: DataFrame, dimensions: int = 2_048) -> "LanguageProfiles":
        """Fit one profile per `lang` from all of its texts.

        Rows with a null language or no letters are ignored, as are other columns. Rows are not deduplicated.
        Trigram counts are pre-aggregated within each task and then grouped by language and trigram, so a
        dominant language does not cause skew.
        """
        if dimensions < 192 or dimensions % 64:
            raise ValueError(
                "The number of dimensions must be a multiple of 64, and at least 192"
            )

        def build_partial_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                languages = batch["lang"].dictionary_encode()
                keys, counts, language_ids = (
                    c.to_numpy()
                    for c in (batch["trigram"], batch["count"], languages.indices)
                )
                partials = bundle_profiles(
                    keys, counts, language_ids, len(languages.dictionary), dimensions
                )
                occurrences = np.zeros((len(partials), _COUNT_CLASSES))
                np.add.at(
                    occurrences,
                    (language_ids, np.rint(np.log2(counts)).astype(int)),
                    counts,
                )
                partials = np.hstack([partials, occurrences], dtype=np.float32)
                yield pa.record_batch(
                    {"lang": languages.dictionary, "part": list(partials)}
                )

        labeled_df = documents.select("lang", "text").dropna()
        partial_counts_df = labeled_df.mapInArrow(
            _count_trigrams, "lang string, trigram long, count long"
        )
        counts_df = partial_counts_df.groupBy("lang", "trigram").agg(
            F.sum("count").alias("count")
        )
        partial_profiles_df = counts_df.mapInArrow(
            build_partial_profiles, "lang string, part array<float>"
        )
        components_df = partial_profiles_df.select(
            "lang", posexplode("part").alias("dimension", "value")
        )
        summed_df = components_df.groupBy("lang", "dimension").agg(
            F.sum("value").alias("value")
        )
        vector = sort_array(collect_list(struct("dimension", "value")))["value"].alias(
            "vector"
        )
        profile_table = (
            summed_df.groupBy("lang")
            .agg(vector)
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
            .sort_by("lang")
        )
        if len(profile_table) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang holds more than {MAX_LANGUAGES} languages"
            )
        vectors = (
            pc.list_flatten(profile_table["vector"])
            .to_numpy()
            .reshape(len(profile_table), dimensions + _COUNT_CLASSES)
        )
        profiles, occurrences = np.hsplit(vectors, [dimensions])
        return cls(
            tuple(profile_table["lang"].to_pylist()),
            _normalize_rows(profiles).astype(np.float32),
            occurrences,
        )

    def _cosines(
        self, keys: np.ndarray, text_ids: np.ndarray, n_texts: int
    ) -> np.ndarray:
        profiles = bundle_profiles(
            keys, None, text_ids, n_texts, self.prototypes.shape[1]
        )
        return np.round(_normalize_rows(profiles) @ self.prototypes.T, 9)

    def usual_scores(self, n_trigrams: int) -> np.ndarray:
        """Estimate, per language, the expected cosine similarity between its prototype and a sample of `n_trigrams`.

        The similarity is the sum over trigrams of sqrt(relative frequency in text * relative frequency in language).
        For a count with mean m, the expected square root is approximately m / sqrt(1 + m).
        """
        totals = self.occurrences.sum(axis=1, keepdims=True)
        expected_counts = n_trigrams * np.exp2(np.arange(_COUNT_CLASSES)) / totals
        return (
            self.occurrences / totals * np.sqrt(expected_counts / (1 + expected_counts))
        ).sum(axis=1)

    def recognises(self, texts: pa.Array, accept_threshold: float) -> np.ndarray:
        """Return a boolean mask of the texts in a small batch that pass `filter_known_languages`."""
        keys, text_ids = extract_trigrams(texts)
        cosines = self._cosines(keys, text_ids, len(texts))
        noise_margin = _NOISE_STDDEVS / np.sqrt(self.prototypes.shape[1])
        keep_mask = (cosines > accept_threshold).any(axis=1)
        has_letter = np.bincount(text_ids, minlength=len(texts)) > 0
        for text_id in np.flatnonzero(has_letter & ~keep_mask):
            expected_scores = self.usual_scores(
                len(np.unique(keys[text_ids == text_id]))
            )
            keep_mask[text_id] = (
                cosines[text_id] >= expected_scores / 2 - noise_margin
            ).any()
        return keep_mask & has_letter

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        """Return the nearest language and its score for each text in a small batch. See `predict`."""
        label_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        keys, text_ids = extract_trigrams(texts)
        if self.languages:
            cosines = self._cosines(keys, text_ids, len(texts))
            has_letter = np.bincount(text_ids, minlength=len(texts)) > 0
            label_indices = has_letter * (1 + cosines.argmax(axis=1))
            scores = cosines.max(axis=1).clip(0, 1)
        labels = pa.array([UNDETERMINED, *self.languages]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def predict(self, text: Column) -> Column:
        """Return a struct column of the nearest language (`lang_pred`) and its cosine similarity (`score`).

        Scores are clipped to [0, 1], texts are never truncated, and ties are broken alphabetically. The result is
        `und` with score 0 if the text is null or has no letters, or if no languages were learned.
        """
        broadcast_profiles = SparkContext.getOrCreate().broadcast(self)

        @arrow_udf("lang_pred string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            chunks = iter_chunk_slices(texts, 2 * CHUNK_BYTES, _TEXTS_PER_MATMUL)
            return pa.concat_arrays(
                [broadcast_profiles.value.nearest(texts[chunk]) for chunk in chunks]
            )

        return nearest_language(text)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", 4 * CHUNK_BYTES):
        for language in batch["lang"].unique():
            keys, _ = extract_trigrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            unique_keys, counts = pc.value_counts(keys).flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(unique_keys)),
                    "trigram": unique_keys,
                    "count": counts,
                }
            )


def filter_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, accept_threshold: float = 0.1
) -> DataFrame:
    """Filter to the rows whose text may be in one of the learned languages, leaving those rows unchanged.

    The cosine similarity of unrelated profiles has mean 0 and standard deviation 1 / sqrt(dimensions), 0.022 by
    default, so any text scoring above `accept_threshold` is kept. Short texts and languages with diverse trigrams
    naturally score lower, so other texts are dropped only if, for every language, they score more than four
    standard deviations below half the expected similarity for their number of distinct trigrams. Null texts, texts
    without letters and long texts in an unknown script are dropped; texts too short to classify are kept.
    """
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("boolean")
    def is_known_language(texts: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(texts, 2 * CHUNK_BYTES, _TEXTS_PER_MATMUL)
        return pa.array(
            np.concatenate(
                [
                    broadcast_profiles.value.recognises(texts[chunk], accept_threshold)
                    for chunk in chunks
                ]
            )
        )

    return documents.filter(is_known_language(col("text")))
