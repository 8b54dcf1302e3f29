"""Test subword encoding against the reference tokenizer and packing against a naive sum-of-squares heuristic."""

import math
import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playframe.llm import subwords
from playframe.llm.packing import (
    PIECE_SCHEMA,
    assemble_sequences,
    pack_pieces,
    pack_sequences,
)
from playframe.llm.packing import pack_by_sum_of_squares as place
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "it's",
    "'ll",
    "<|endoftext|>",
    "J̌",
    " ́",
    " ",
    "\x85",
    "ΑΣ",
    " ",
    "\n",
    "a",
    "Zz",
    "7.",
    "ﬁ",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "ß",
    "ŉ",
    "ς",
    "я",
    "µ",
    ".",
    "?!",
    "É",
    "İ",
    "Я",
    "$#",
    "_",
    "'",
    "<|",
    "endoftext",
    "|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request):
    vocabulary = subwords.read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return subwords.Encoder(vocabulary), Tokenizer.from_str(vocabulary)


@settings(deadline=None, derandomize=True, max_examples=150)
@given(
    texts=st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()), end_id=1)
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(subwords, "_REMEMBERED_BYTES", 5_000)
    encoder, tokenizer = (
        factory(subwords.read_vocabulary(None))
        for factory in (subwords.Encoder, Tokenizer.from_str)
    )
    for text in [generate_random_text(seed % 4, 100, "abC.") for seed in range(8)]:
        assert encoder.encode(pa.array([text]), 1)[0].tolist() == [
            *tokenizer.encode(text).ids,
            1,
        ]


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    lengths, gaps = np.random.default_rng(1).integers(1, 31, 400), []
    for length, sequence_id, offset in zip(lengths, *place(lengths, capacity=30)):
        feasible_bins = [index for index, gap in enumerate(gaps) if gap >= length]
        candidates = [
            [*gaps, 30 - length],
            *([*gaps[:n], gaps[n] - length, *gaps[n + 1 :]] for n in feasible_bins),
        ]
        gaps += [30] * int(sequence_id == len(gaps))
        assert offset == 30 - gaps[sequence_id]
        gaps[sequence_id] -= length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_packed_sequences_preserve_all_tokens(spark):
    tokenizer = Tokenizer.from_str(subwords.read_vocabulary(None))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_random_text(0, 30_000),
        *(generate_random_text(seed, seed) for seed in range(40)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[21])]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )

    packed_df = pack_sequences(
        with_conflicting_columns(documents(spark, rows)), capacity=64, with_ids=True
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for piece in packed_df.collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        actual[(piece.doc_id, piece.piece, piece.start, *ids)] += 1
    assert actual == expected
    assert max(map(len, sequences.values())) == 64


def test_sharded_packing_is_efficient_and_balances_duplicate_rows(spark):
    rng = random.Random(1)
    lengths = [min(4096, math.ceil(rng.lognormvariate(6.3, 1))) for _ in range(6_000)]
    rows = [(doc_id, 0, 0, length, 0) for doc_id, length in enumerate(lengths)] + [
        (-1, 0, 0, 50, 0)
    ] * 3_001
    pieces_df = spark.createDataFrame(rows, PIECE_SCHEMA)
    packed = (
        pack_pieces(pieces_df, pieces_per_shard=2_500)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    lengths_by_sequence = packed.groupby("sequence_id").length

    assert len(packed) == len(rows) and lengths_by_sequence.sum().max() <= 4096
    assert (lengths_by_sequence.cumsum() - packed.length == packed.offset).all()
    assert lengths_by_sequence.ngroups <= 1.005 * packed.length.sum() / 4096
    assert sorted((packed[packed.doc_id == -1].sequence_id % 4).value_counts()) == [
        750,
        750,
        750,
        751,
    ]
    repacked = (
        pack_pieces(pieces_df.repartition(5), pieces_per_shard=2_500)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert (repacked.to_numpy() == packed.to_numpy()).all()
