"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed so as to minimize
the sum of N(g)^2. This keeps a wide range of gap sizes available, so later pieces can find an exact fit.
Packing only needs the lengths, so token IDs are included only on request.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from playframe.llm import subwords
from playframe.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    rebatch_by_size,
)
from playframe.llm.tables import document_id
from playframe.storage.parquet import materialize_measured

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

# Gaps up to this fraction of the capacity count as closed. Few pieces are short enough to fill them, and the
# standard algorithm would avoid these near-perfect fits to keep their count low.
_CLOSED_GAP_SHARE = 1 / 1024
# Tokenization uses about ten times the input text size in working memory.
_CHUNK_BYTES = 2 * 1024**2


def split_into_pieces(
    documents: DataFrame,
    capacity: int = 4096,
    *,
    end_id: int = 1,
    tokenizer: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most `capacity` tokens. Only longer documents are split.

    `end_id` is appended to each document's token IDs, so null or empty text yields a one-token piece. `start` is the
    piece's token offset within the document, and `ids_crc32` is the checksum of its IDs as little-endian 32-bit
    integers. Set `with_ids` to include the IDs. Each row is treated as a separate document, regardless of `doc_id`.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        subwords.read_vocabulary(tokenizer)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            ids, token_counts = subwords.encoder_for(vocabulary.value).encode(
                batch["text"], end_id
            )
            n_pieces = -(-token_counts // capacity)
            doc_idx = lengths_to_segment_ids(n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            offsets, ids_le32 = lengths_to_offsets(lengths), ids.astype(
                "<i4", copy=False
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(ids_le32[start:stop])
                    for start, stop in zip(offsets, offsets[1:])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield pa.record_batch(columns)

    schema = f"{PIECE_SCHEMA}, ids array<int>" if with_ids else PIECE_SCHEMA
    return documents.select(document_id(), "text").mapInArrow(
        tokenize_and_split, schema
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's zero-based sequence ID and offset.

    Ties go to the fullest sequence. A new sequence is opened only if that is strictly better.
    """
    max_closed_gap = int(capacity * _CLOSED_GAP_SHARE)
    sequences_by_gap = [[] for _ in range(capacity)]
    # For each gap size, how much the sum of squares rises when a sequence is added and falls when one is removed.
    # The last entry represents empty sequences, which are always available and excluded from the sum.
    add_cost = (np.arange(capacity + 1) > max_closed_gap).astype(np.float32)
    remove_gain = np.append(np.full(capacity, -np.inf, np.float32), np.float32(0))
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_sequences = 0

    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            np.argmin(add_cost[: capacity + 1 - length] - remove_gain[length:])
        )
        old_gap = new_gap + length
        if old_gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[old_gap].pop()
        sequences_by_gap[new_gap].append(sequence_id)
        sequence_ids[i], offsets[i] = sequence_id, capacity - old_gap
        for gap in {old_gap, new_gap} - {capacity}:
            count = len(sequences_by_gap[gap])
            is_open = gap > max_closed_gap
            add_cost[gap] = is_open * (2 * count + 1)
            remove_gain[gap] = is_open * (2 * count - 1) if count else -np.inf
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, *, pieces_per_shard: int = 25_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it. Sequences are filled contiguously from 0.

    Pieces are hash-partitioned into shards, and each shard is packed independently, longest piece first. Each shard
    wastes about one sequence. Identical pieces are counted before the shuffle and distributed round-robin, so
    duplicate rows do not cause skew and every copy is packed.
    """
    piece_counts = pieces.groupBy(*pieces.columns).agg(F.count("*").alias("copies"))
    piece_counts, stats = materialize_measured(piece_counts, pieces=F.sum("copies"))
    n_shards = max(1, math.ceil((stats["pieces"] or 0) / pieces_per_shard))
    # Distribute each piece's copies round-robin, starting at the shard given by its hash.
    shard_offset = explode(sequence(lit(0), least("copies", lit(n_shards)) - 1))
    sharded = piece_counts.withColumn("turn", shard_offset).select(
        *pieces.columns,
        (
            (pmod(xxhash64("doc_id", "piece", "ids_crc32"), n_shards) + col("turn"))
            % n_shards
        ).alias("shard"),
        ceil((col("copies") - col("turn")) / n_shards).alias("copies"),
    )
    order = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
        ("ids_crc32", "ascending"),
    ]

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = (
            shard.take(lengths_to_segment_ids(shard["copies"].to_numpy()))
            .drop_columns(["shard", "copies"])
            .sort_by(order)
        )
        sequence_ids, offsets = pack_by_sum_of_squares(
            shard["length"].to_numpy(), capacity
        )
        shard = shard.append_column(
            "sequence_id", pa.array(sequence_ids * n_shards + key[0].as_py())
        )
        return shard.append_column("offset", pa.array(offsets))

    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return (
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def pack_sequences(
    documents: DataFrame,
    capacity: int = 4096,
    *,
    end_id: int = 1,
    tokenizer: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize, split and pack documents, returning the `split_into_pieces` rows with `sequence_id` and `offset`.

    Null or empty text becomes a single end token. Duplicate rows, such as those produced by mixing, are packed once
    per occurrence, and rows without a `doc_id` are packed normally. Length ties are broken by `doc_id`, so the result
    is deterministic. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    pieces = split_into_pieces(
        documents, capacity, end_id=end_id, tokenizer=tokenizer, with_ids=with_ids
    )
    return pack_pieces(pieces, capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed `with_ids` into each sequence's `ids`, with `piece_offsets` as attention boundaries."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.offset").alias("piece_offsets"),
    )
