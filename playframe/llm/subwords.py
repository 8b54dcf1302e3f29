"""Subword encoding with a `tokenizers` vocabulary file, caching the token ids of distinct words on each worker."""

import os
import string
import unicodedata
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playframe.llm.arrays import lengths_to_offsets, packed, sum_segments, unpack_binary
from playframe.llm.words import WordIndex, split_words

DEFAULT_VOCABULARY_FILE = "word_bpe_49k.json"

_REMEMBERED_BYTES = 32 * 1024**2
_WORDS_PER_CALL = 4_096
_WHITESPACE_PROBE_TEXT = "One  two,\tthree\nfour's 56 \r\n é"
# The letters of the European alphabets.
_LETTERS = [
    letter
    for letter in map(chr, range(0x530))
    if unicodedata.category(letter) in ("Ll", "Lu")
]
_ID_LIST_TYPE = pa.list_(pa.int32())


def read_vocabulary(path: str | None) -> str:
    """Read a tokenizer file, defaulting to the word BPE vocabulary in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY_FILE}"
        )
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    ).read_text(encoding="utf-8")


def _contains_only(words: pa.Array, allowed_chars: str) -> np.ndarray:
    return pc.binary_length(pc.utf8_ltrim(words, allowed_chars)).to_numpy() == 0


class Encoder:
    """Caching encoder that returns the same ids as the tokenizer does for whole texts, without special tokens.

    If the tokenizer drops whitespace and splits off punctuation, a text's ids are the concatenated ids of its words.
    Words are then cached separately from their trailing punctuation, up to a fixed size. Entries are never evicted,
    since frequent words tend to be seen first.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._known = WordIndex(pa.array([], pa.string()))
        self._word_ids = pa.array([], _ID_LIST_TYPE)
        # Plain letters are those the pre-tokenizer never splits on. Punctuation used in special tokens is never stripped.
        self._plain = "".join(
            char
            for char in _LETTERS
            if len(self._as_the_model_sees(f"a{char}{char}a")) == 1
        )
        self._spellings = {
            ord(char): "".join(self._as_the_model_sees(char)) for char in self._plain
        }
        self._unchanged = "".join(
            char for char in self._plain if self._spellings[ord(char)] == char
        )
        special_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._punctuation = "".join(
            char for char in string.punctuation if char not in special_chars
        )
        probe = f"{_WHITESPACE_PROBE_TEXT} {self._plain}{self._punctuation}"
        self._by_word = (
            self._of_text(probe)
            == self._of_words(pa.array(probe.split())).flatten().to_pylist()
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with `end_id` after each text, and the token count per text."""
        if self._by_word:
            words, n_words = split_words(texts)
            return self.encode_words(words.dictionary_encode(), n_words, end_id)
        id_lists = pa.array(
            [[*self._of_text(text or ""), end_id] for text in texts.to_pylist()],
            _ID_LIST_TYPE,
        )
        return (
            id_lists.flatten().to_numpy(),
            id_lists.value_lengths().to_numpy().astype(np.int64),
        )

    def encode_words(
        self, words: pa.Array, n_words: np.ndarray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but for texts that are already split into dictionary-encoded words."""
        if not self._by_word:
            raise ValueError(
                "This tokenizer keeps white space, so it cannot take words one by one"
            )
        id_lists = self._of_words(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        counts = sum_segments(id_lists.value_lengths().to_numpy(), n_words)
        return (
            np.insert(
                id_lists.flatten().to_numpy(), lengths_to_offsets(counts)[1:], end_id
            ),
            counts + 1,
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. A plain-letter stem and its trailing punctuation are looked up separately."""
        (word_bytes, lengths), stems = unpack_binary(words), pc.ascii_rtrim(
            words, self._punctuation
        )
        split_points = np.where(
            _contains_only(stems, self._plain), pc.binary_length(stems), lengths
        )
        part_lengths = np.column_stack([split_points, lengths - split_points])
        parts = (
            packed(word_bytes, part_lengths[part_lengths > 0])
            .view(pa.string())
            .dictionary_encode()
        )
        id_lists = self._look_up(parts.dictionary).take(parts.indices)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(lengths_to_offsets((part_lengths > 0).sum(axis=1))),
            id_lists.values,
        )

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        indices = self._known.find(distinct)
        new_words = distinct.filter(indices < 0)
        indices[indices < 0] = len(self._word_ids) + np.arange(len(new_words))
        new_ids = (
            self._tokenize(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        if (
            self._known.words.nbytes + new_words.nbytes + word_ids.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._known.extend(new_words)
            self._word_ids = word_ids
        return word_ids.take(indices)

    def _of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _as_the_model_sees(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer
            else [normalized]
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words. Plain-letter words bypass the normalizer and pre-tokenizer, which would dominate the cost."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        masks = (
            _contains_only(words, letters).tolist()
            for letters in (self._plain, self._unchanged)
        )
        for word, is_plain, is_unchanged in zip(
            words.to_numpy(zero_copy_only=False), *masks
        ):
            if is_plain:
                ids += [
                    token.id
                    for token in tokenize(
                        word if is_unchanged else word.translate(self._spellings)
                    )
                ]
            else:
                ids += self._of_text(word)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.int32)
        )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(vocabulary)
