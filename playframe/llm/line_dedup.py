"""Incremental, reversible deduplication of lines that occur in many documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. An index consists of:

- `references`: the keys in each document and their line positions;
- `counts`: the exact document count per key, and the largest `doc_id` containing it, which retains the line;
- `filters`: the frequent keys, stored in hash-sharded cuckoo filters.

Most lines are rare, so the filters rule them out without a lookup in the exact counts. Documents can be inserted and
deleted at any time. Keys are added to or removed from their filter as their counts cross the threshold. Because the
counts are exact, only keys present in a filter are ever deleted from it. Removed lines are included in the output, so
`restore_lines` can reconstruct the original text.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import BooleanType

from playframe.functions.numbers import sum_columns
from playframe.llm import cuckoo
from playframe.llm.arrays import rebatch_by_size
from playframe.llm.cuckoo import CuckooFilter
from playframe.llm.tables import (
    DOCUMENT_KEY_SCHEMA,
    wrap_rows_in_struct,
    document_id,
    document_key,
)
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.skew import Lookup, get_rows_per_split
from playframe.storage.parquet import materialize, materialize_measured, write_table

# Target an initial load factor of 50% to leave room for later inserts.
_KEYS_PER_SHARD = cuckoo.NUM_BUCKETS * cuckoo.SLOTS_PER_BUCKET // 2
_MIN_SHARDS = 16
_CHUNK_BYTES = 4 * 1024**2
_INDEX_TABLES = ("references", "counts", "filters")
_INDEX_SETTING_KEYS = ("shards", "min_length", "min_documents", "max_broadcast_bytes")


def build_line_references(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the line `positions` for each `document` and `key` (a 128-bit digest of the normalized line).

    Normalized lines shorter than `min_length` code points are skipped.
    """

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
            positions = defaultdict(list)
            # On bytes, `strip` and `lower` only affect ASCII characters, as key normalization requires.
            for row, text in enumerate(
                batch["text"].cast(pa.large_binary()).to_pylist()
            ):
                for position, key in enumerate(
                    map(bytes.strip, text.lower().split(b"\n"))
                ):
                    if (
                        len(key) >= 4 * min_length
                        or len(key.decode(errors="replace")) >= min_length
                    ):
                        positions[row, hashlib.sha256(key).digest()[:16]].append(
                            position
                        )
            if positions:
                rows, keys = map(pa.array, zip(*positions))
                pos_lists = pa.array(positions.values(), pa.list_(pa.int32()))
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(rows),
                        "key": keys,
                        "positions": pos_lists,
                    }
                )

    texts = documents.filter(
        col("doc_id").isNotNull() & col("text").isNotNull()
    ).select(document_key(), "text")
    return texts.mapInArrow(
        hash_lines, f"{DOCUMENT_KEY_SCHEMA}, key binary, positions array<int>"
    )


def _count_documents_per_key(references: DataFrame) -> DataFrame:
    doc_id = col("document.doc_id")
    return references.groupBy("key").agg(
        *alias_columns(holders=count_distinct(doc_id), keeper=F.max(doc_id))
    )


def _update_shard(
    key: tuple[pa.Scalar, ...], stored: pa.Table, changes: pa.Table
) -> pa.Table:
    shard_filter = CuckooFilter(*stored["slots"].to_pylist())
    changes = changes.sort_by("probe")
    probes = changes["probe"].to_numpy()
    is_insert = changes["enters"].to_numpy()
    shard_filter.delete(probes[~is_insert])
    shard_filter.insert(probes[is_insert])
    return pa.table({"shard": [key[0]], "slots": [bytes(shard_filter)]})


def _probe_shard(stored: pa.Table, lines: pa.Table) -> pa.Table:
    shard_filter = CuckooFilter(*stored["slots"].to_pylist())
    return lines.filter(shard_filter.contains(lines["probe"].to_numpy())).select(
        ["document", "key", "positions"]
    )


@dataclass(frozen=True)
class LineIndex:
    """An index of the lines in a corpus.

    A key is frequent if it has at least `min_length` code points and occurs in at least `min_documents` documents.

    The index is immutable: `insert` and `delete` return a new index and write only the changed rows and the filters.
    `save` compacts the changes into plain tables and persists the index across runs.
    Rows without a `doc_id` are not indexed. Each document counts once, regardless of duplicate lines or rows.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_length: int
    min_documents: int
    max_broadcast_bytes: int = 32 * 1024**2

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        min_length: int = 40,
        min_documents: int = 5,
        shards: int = 0,
    ) -> "LineIndex":
        """Index a corpus. Overprovision `shards` if the corpus is expected to grow to many times its size."""
        references = materialize(build_line_references(documents, min_length))
        is_frequent = col("holders") >= min_documents
        counts, stats = materialize_measured(
            _count_documents_per_key(references), frequent=count_if(is_frequent)
        )
        shards = max(
            shards, _MIN_SHARDS, math.ceil((stats["frequent"] or 0) / _KEYS_PER_SHARD)
        )
        empty_filters = documents.sparkSession.range(0).select(
            *alias_columns(shard="id", slots=lit(b""))
        )
        index = cls(
            references, counts, empty_filters, shards, min_length, min_documents
        )
        return index._with_filters(counts.withColumn("before", lit(0)))

    def insert(self, documents: DataFrame) -> "LineIndex":
        """Return a new index with `documents` upserted by `doc_id`."""
        index = self.delete(documents)
        new_refs = materialize(build_line_references(documents, self.min_length))
        return index._with_counts(
            index.references.union(new_refs),
            index.counts,
            _count_documents_per_key(new_refs),
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Return the index with the given documents removed. Unknown `doc_id` values are ignored."""
        deleted_ids = materialize(
            doc_ids.select(document_id().alias("gone")).distinct()
        )
        is_deleted = col("document.doc_id") == col("gone")
        decrements = Lookup.of(
            _count_documents_per_key(
                self.references.join(deleted_ids, is_deleted, "left_semi")
            )
        )
        if not decrements.size:
            return self
        references = self.references.join(deleted_ids, is_deleted, "left_anti")
        # Decrement the counts of the affected keys and recompute `keeper` from the remaining documents.
        remaining = decrements.join(references, ["key"], spread_by=["document"])
        keepers = remaining.groupBy("key").agg(
            *alias_columns(holders=lit(0), keeper=F.max("document.doc_id"))
        )
        null_keeper = lit(None).cast("long")
        changes = rename_project(
            decrements.table, "key", holders=-col("holders"), keeper=null_keeper
        ).union(keepers)
        return self._with_counts(
            references, self.counts.withColumn("keeper", null_keeper), changes
        )

    def _with_counts(
        self, references: DataFrame, base_counts: DataFrame, changes: DataFrame
    ) -> "LineIndex":
        changes = materialize(changes)
        previous = base_counts.join(changes, "key", "left_semi").withColumn(
            "before", col("holders")
        )
        grouped = previous.unionByName(changes.withColumn("before", lit(0))).groupBy(
            "key"
        )
        updated = materialize(
            grouped.agg(
                *sum_columns("holders", "before"), F.max("keeper").alias("keeper")
            )
        )
        nonzero_counts = updated.filter(col("holders") > 0).drop("before")
        counts = self.counts.join(updated, "key", "left_anti").unionByName(
            nonzero_counts
        )
        return replace(self, references=references, counts=counts)._with_filters(
            updated
        )

    def _with_filters(self, updated: DataFrame) -> "LineIndex":
        was_frequent, is_frequent = (
            col(name) >= self.min_documents for name in ("before", "holders")
        )
        changes = updated.filter(was_frequent != is_frequent).select(
            *self._placement(), is_frequent.alias("enters")
        )
        cogrouped = self.filters.groupBy("shard").cogroup(changes.groupBy("shard"))
        return replace(
            self,
            filters=materialize(
                cogrouped.applyInArrow(_update_shard, "shard long, slots binary")
            ),
        )

    def _placement(self) -> list[Column]:
        return alias_columns(
            shard=pmod(xxhash64("key"), self.shards), probe=xxhash64("key")
        )

    def _suspects(self, lines: DataFrame) -> DataFrame:
        """Return the references whose key matches the frequent-key filters, including false positives."""
        if (
            self.filters.agg(F.sum(length("slots"))).first()[0] or 0
        ) > self.max_broadcast_bytes:
            return self._suspects_by_shuffle(lines)
        filters = lines.sparkSession.sparkContext.broadcast(
            dict(self.filters.collect())
        )

        @arrow_udf(BooleanType())
        def may_be_frequent(shard: pa.Array, probe: pa.Array) -> pa.Array:
            shards = shard.to_numpy()
            probes = probe.to_numpy()
            is_match = np.zeros(len(probe), bool)
            for shard_id, slots in filters.value.items():
                is_match[shards == shard_id] = CuckooFilter(slots).contains(
                    probes[shards == shard_id]
                )
            return pa.array(is_match)

        return lines.filter(may_be_frequent.asNondeterministic()(*self._placement()))

    def _suspects_by_shuffle(self, lines: DataFrame) -> DataFrame:
        """Probe the filters by shuffling keys to their shards. Skewed shards are salted and their filter replicated."""
        sharded = lines.select("*", *self._placement())
        n_salts = ceil(count("*") / get_rows_per_split(lines.sparkSession))
        shard_stats = Lookup.of(
            sharded.groupBy("shard").agg(
                *alias_columns(shares=n_salts, count=count("*"))
            )
        )
        salted = shard_stats.join(
            sharded, ["shard"], spread_by=["document"], counts="count"
        )
        salted = salted.withColumn(
            "share", pmod(xxhash64("document", "key"), col("shares"))
        )
        all_salts = explode(sequence(lit(0), col("shares") - 1))
        required_filters = self.filters.join(shard_stats.table, "shard")
        replicas = materialize(
            required_filters.select("shard", all_salts.alias("share"), "slots")
        )
        cogrouped = replicas.groupBy("shard", "share").cogroup(
            salted.groupBy("shard", "share")
        )
        return cogrouped.applyInArrow(_probe_shard, lines.schema)

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Deduplicate any documents, such as the latest inserted batch, against this index. See `deduplicate_lines`."""
        return self.remove_frequent(
            documents, materialize(build_line_references(documents, self.min_length))
        )

    def remove_frequent(self, documents: DataFrame, lines: DataFrame) -> DataFrame:
        """Like `deduplicate`, but reuse `lines`, the precomputed output of `build_line_references`."""
        frequent = Lookup.of(self.counts.filter(col("holders") >= self.min_documents))
        confirmed = frequent.join(
            self._suspects(lines), ["key"], spread_by=["document"], counts="holders"
        )
        duplicates = confirmed.filter(col("document.doc_id") != col("keeper")).groupBy(
            "document"
        )
        # Materialize to get a plain join input, so Spark can broadcast it if small or else split skewed partitions.
        dropped = materialize(
            duplicates.agg(
                sort_array(flatten(collect_set("positions"))).alias("dropped")
            )
        )
        return _remove_marked_lines(
            wrap_rows_in_struct(documents, document_key()).join(
                dropped, "document", "left"
            )
        )

    def save(self, path: str) -> "LineIndex":
        """Write the index to a new directory and return it reloaded from there. A partial write cannot be loaded."""
        spark = self.counts.sparkSession
        for name in _INDEX_TABLES:
            write_table(getattr(self, name), f"{path}/{name}")
        settings = alias_columns(
            **{name: lit(getattr(self, name)) for name in _INDEX_SETTING_KEYS}
        )
        write_table(spark.range(1).select(*settings), f"{path}/settings")
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        settings = spark.read.parquet(f"{path}/settings").first().asDict()
        return cls(
            *(spark.read.parquet(f"{path}/{name}") for name in _INDEX_TABLES),
            **settings,
        )


def _get_retained_positions(n_lines: Column, dropped: Column) -> Column:
    return array_except(sequence(lit(0), n_lines.cast("int") - 1), dropped)


def _make_line_struct(position: Column, line: Column) -> Column:
    return struct(*alias_columns(position=position, line=line))


def _remove_marked_lines(marked: DataFrame) -> DataFrame:
    with_lines = marked.withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
    lines, dropped = col("lines"), col("dropped")
    new_text = array_join(
        transform(
            _get_retained_positions(size(lines), dropped),
            lambda position: lines[position],
        ),
        "\n",
    )
    removed = transform(
        dropped, lambda position: _make_line_struct(position, lines[position])
    )
    row = (
        col("row")
        .withField("text", when(dropped.isNull(), col("row.text")).otherwise(new_text))
        .withField("n_lines", size(lines).cast("long"))
        .withField("removed_lines", coalesce(removed, array()))
    )
    return with_lines.select(row.alias("row")).select("row.*")


def deduplicate_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove frequent lines from `text`, except in the document with the largest `doc_id` containing each key.

    Adds `n_lines` (the original line count) and `removed_lines` (each removed line with its `position`), overwriting
    existing columns with those names. All rows and other columns are preserved. The full text is split on line feeds.
    Null or empty text counts as one empty line and is left unchanged, as are rows without a `doc_id`. If every line
    is removed, the text becomes empty. Duplicate rows count as one document and are processed identically. Empty
    input returns an empty DataFrame.
    """
    index = LineIndex.build(documents, min_length, min_documents)
    return index.remove_frequent(documents, index.references)


def restore_lines(deduplicated: DataFrame) -> DataFrame:
    """Reconstruct the original rows by reinserting `removed_lines` into `text`."""
    removed = col("removed_lines")
    retained = zip_with(
        _get_retained_positions(col("n_lines"), removed["position"]),
        split("text", "\n"),
        _make_line_struct,
    )
    lines = sort_array(
        concat(F.filter(retained, lambda line: line["position"].isNotNull()), removed)
    )
    text = when(size(removed) > 0, array_join(lines["line"], "\n")).otherwise(
        col("text")
    )
    return deduplicated.withColumn("text", text).drop("n_lines", "removed_lines")
