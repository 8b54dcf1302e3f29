"""Compact text fingerprints using one-permutation MinHash (Li, Owen and Zhang, 2012).

Each shingle is hashed once and assigned to a bin by its hash, and each bin keeps its minimum. Empty bins are filled
by optimal densification (Shrivastava, 2017): each copies the first non-empty bin in its own random probe order. Only
a few low bits of each bin are stored, and `likeness` corrects for the resulting collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    bit_count,
    forall,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, LongType

from playframe.llm.arrays import (
    iter_chunk_slices,
    mix64,
    lengths_to_segment_ids,
    generate_random_bits,
    matrix_to_list_array,
)
from playframe.llm.words import CHUNK_BYTES, hash_shingles

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes fingerprints of `bins * bits` bits (128 bytes by default) over shingles of `shingle_words` words.

    The standard error of the similarity estimate is at most about `0.5 / sqrt(bins)`.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.bins * self.bits % 64:
            raise ValueError(
                "A bin has 1, 2, 4, 8 or 16 bits, and all bins together a multiple of 64"
            )

    @cached_property
    def _lenders(self) -> np.ndarray:
        """The source bin to probe during densification, indexed by attempt and target bin."""
        return (
            generate_random_bits(self.bins**2, seed=6)
            .reshape(self.bins, self.bins)
            .argsort(axis=0)
        )

    def minima(self, texts: pa.Array) -> np.ndarray:
        """Return the densified minimum hash per bin for each text. Only texts without words have empty bins."""
        hashes, shingle_counts = hash_shingles(texts, self.shingle_words)
        bin_minima = np.full((len(texts), self.bins), _EMPTY_BIN, np.uint64)
        bin_ids = ((hashes >> 32) * np.uint64(self.bins) >> 32).astype(np.int64)
        np.minimum.at(
            bin_minima.ravel(),
            lengths_to_segment_ids(shingle_counts) * self.bins + bin_ids,
            hashes,
        )

        densified = bin_minima.copy()
        text_indices, empty_bins = np.nonzero(
            (bin_minima == _EMPTY_BIN) & (shingle_counts > 0)[:, None]
        )
        for source_bins in self._lenders:
            if not len(text_indices):
                break
            densified[text_indices, empty_bins] = probed = bin_minima[
                text_indices, source_bins[empty_bins]
            ]
            text_indices = text_indices[probed == _EMPTY_BIN]
            empty_bins = empty_bins[probed == _EMPTY_BIN]
        return densified

    def packed(self, texts: pa.Array) -> np.ndarray:
        """Return the fingerprints of a small batch of texts, bit-packed into rows of 64-bit words."""
        minima = self.minima(texts)
        # Rehash with a per-bin salt. Otherwise, bins densified from the same source would have correlated collisions.
        low_bits = mix64(minima + generate_random_bits(self.bins, seed=7)) & np.uint64(
            2**self.bits - 1
        )
        low_bits[minima == _EMPTY_BIN] = 0
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        return np.bitwise_or.reduce(
            low_bits.reshape(len(texts), -1, len(shifts)) << shifts, axis=2
        ).view(np.int64)

    def fingerprint(self, text: Column) -> Column:
        """Compute a fingerprint as an array of longs, determined only by the full text's set of shingles.

        ASCII letters are lowercased, and a text shorter than one shingle is treated as a single shingle. Null, empty
        or blank text produces all zeros. The result is independent of other rows and columns.
        """

        @arrow_udf(ArrayType(LongType()))
        def one_permutation_minhash(texts: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                np.concatenate(
                    [
                        self.packed(texts[chunk])
                        for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
                    ]
                )
            )

        return one_permutation_minhash(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity from two fingerprints, clamped to [0, 1].

        Identical fingerprints score 1. A text without words scores 0 against any text with words. Nulls propagate.
        """
        low_bit_mask = int(np.uint64((2**64 - 1) // (2**self.bits - 1)).view(np.int64))

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = (
                shiftrightunsigned(left_word.bitwiseXOR(right_word), bit)
                for bit in range(self.bits)
            )
            mismatch_bits = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            return bit_count(mismatch_bits.bitwiseAND(lit(low_bit_mask).cast("long")))

        def is_all_zeros(fingerprint: Column) -> Column:
            return forall(fingerprint, lambda word: word == 0)

        mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        similarity = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return when(
            (similarity < 0) | (is_all_zeros(left) != is_all_zeros(right)), 0.0
        ).otherwise(similarity)


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda word: lpad(F.hex(word), 16, "0")), "")
    )
