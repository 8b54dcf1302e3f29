"""Vectorized word splitting and shingling. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from playframe.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_slices,
    mix64,
    generate_random_bits,
    concat_ranges,
    rebatch_by_size,
    sum_segments,
    unpack_binary,
)
from playframe.llm.tables import DOCUMENT_KEY_SCHEMA, document_key, text_or_empty

# This chunk size keeps the temporary arrays of the functions below roughly within the CPU cache.
CHUNK_BYTES = 512 * 1024
# Larger chunks are faster when each distinct word is looked up once per chunk, because more of their words repeat.
LOOKUP_CHUNK_BYTES = 8 * 1024**2


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count per text. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


class WordFeatureExtractor(NamedTuple):
    """An output `schema` and a `read` function that computes it from dictionary-encoded words and per-text word counts."""

    schema: str
    read: Callable[[pa.DictionaryArray, np.ndarray], dict[str, pa.Array | np.ndarray]]


def extract_word_features(
    documents: DataFrame, *extractors: WordFeatureExtractor
) -> DataFrame:
    """Return each row's `document` key and the columns of all extractors. Texts are lowercased and split only once."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", LOOKUP_CHUNK_BYTES):
            words, n_words = split_words(pc.ascii_lower(batch["text"]))
            words = words.dictionary_encode()
            columns = {"document": batch["document"]}
            for extractor in extractors:
                columns |= extractor.read(words, n_words)
            yield pa.record_batch(columns)

    schema = ", ".join(
        [DOCUMENT_KEY_SCHEMA, *(extractor.schema for extractor in extractors)]
    )
    return documents.select(document_key(), text_or_empty()).mapInArrow(
        extract_batches, schema
    )


class WordIndex:
    """An index of distinct words. Lookups binary-search the sorted hashes and verify matches by string comparison."""

    def __init__(self, words: pa.Array):
        self.words = words[:0]
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)
        self.extend(words)

    def extend(self, new_words: pa.Array) -> None:
        hashes = _hash_words(new_words)
        order = hashes.argsort()
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(
            self._places, insertion_points, len(self.words) + order
        )
        self.words = pa.concat_arrays([self.words, new_words])

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word, or -1 if absent. If two indexed words have the same hash, only one is found."""
        if not len(self.words):
            return np.full(len(words), -1)
        hashes = _hash_words(words)
        order = hashes.argsort()
        indices = np.empty(len(words), np.int64)
        indices[order] = self._places.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        return np.where(pc.equal(self.words.take(indices), words), indices, -1)


def word_count(text: Column) -> Column:
    """Return the number of words in `text`, or 0 for null."""

    @arrow_udf(LongType())
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    split_words(texts[chunk])[1]
                    for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
                ]
            )
        )

    return count_words(text)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a multilinear hash of each word, with a random coefficient per byte position."""
    word_bytes, lengths = unpack_binary(words)
    terms = generate_random_bits(lengths.max(initial=0), seed=1)[
        concat_ranges(0, lengths)
    ]
    terms *= word_bytes + np.uint16(1)
    return mix64(sum_segments(terms, lengths, np.uint64))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every shingle of `width` words, with A-Z lowercased, and the shingle count per text.

    A text with fewer than `width` words forms a single shingle, and a text with no words has none.
    """
    words, n_words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that its shingles do not extend into the next one.
    offsets = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = _hash_words(words)
    combined = np.zeros(offsets[-1], np.uint64)
    for position, coefficient in enumerate(generate_random_bits(width, seed=2) | 1):
        combined += padded[position : position + offsets[-1]] * coefficient
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    return mix64(combined[concat_ranges(offsets[:-1], counts)]), counts
