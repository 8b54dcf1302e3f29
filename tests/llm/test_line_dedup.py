"""Test the cuckoo filter, and check line deduplication against brute force, including after inserts and deletes."""

import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from playframe.llm.cuckoo import NUM_BUCKETS, SLOTS_PER_BUCKET, CuckooFilter
from playframe.llm.line_dedup import LineIndex, deduplicate_lines, restore_lines
from playframe.operators.skew import MAX_GROUP_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import settings, collect_tuples


def normalize_line(line: str) -> str:
    return ascii_lower(line).strip(" \t\n\x0b\x0c\r")


def get_retained_doc_ids(rows: list[tuple]) -> dict[str, int]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    return {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    retained_doc_ids = get_retained_doc_ids(rows)

    def remove_duplicate_lines(doc_id: int | None, text: str | None) -> str | None:
        if doc_id is None or text is None:
            return text
        return "\n".join(
            line
            for line in text.split("\n")
            if retained_doc_ids.get(normalize_line(line), doc_id) == doc_id
        )

    return sorted(
        ((doc_id, remove_duplicate_lines(doc_id, text)) for doc_id, text in rows),
        key=repr,
    )


def collect_texts(df) -> list[tuple]:
    return sorted(collect_tuples(df, "doc_id", "text"), key=repr)


def make_corpus(doc_ids: range, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    shared_lines = [generate_random_text(n, 10) for n in range(40)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "\xa0" + generate_random_text(0, 10),
    ]
    formatters = [str, str.upper, " \t{}\r".format]

    def generate_text(doc_id: int) -> str:
        lines = [
            rng.choice(formatters)(line)
            for line in rng.choices(shared_lines, k=rng.randint(1, 6))
        ]
        return "\n".join(
            [
                *lines,
                *[shared_lines[0]] * (doc_id % 3),
                *[generate_random_text(1000 + doc_id, 10)] * (doc_id % 2),
            ]
        )

    return [(doc_id, generate_text(doc_id)) for doc_id in doc_ids]


@pytest.mark.parametrize("load", [0.9, 2.5])
def test_cuckoo_filter_supports_lookup_and_delete_at_any_load_factor(load):
    keys = np.arange(-1000, int(load * NUM_BUCKETS * SLOTS_PER_BUCKET) - 1000)
    source_filter = CuckooFilter()
    source_filter.insert(keys)
    shard = CuckooFilter(bytes(source_filter))
    assert shard.contains(keys).all()
    assert shard.contains(np.arange(10**6, 2 * 10**6)).mean() < load * 2e-4
    assert (len(bytes(shard)) > 2 * NUM_BUCKETS * SLOTS_PER_BUCKET) == (load > 1)
    shard.delete(keys[::2])
    assert shard.contains(keys[1::2]).all() and shard.contains(keys[::2]).mean() < 0.002
    shard.delete(keys[1::2])
    assert not any(bytes(shard))
    with pytest.raises(KeyError):
        shard.delete(keys[:1])


def test_removes_and_restores_frequent_lines(spark):
    frequent_line = generate_random_text(0, 10)
    rare_line = generate_random_text(99, 10)
    rows = make_corpus(range(60), seed=1) + list(enumerate(EDGE_CASE_TEXTS, start=100))
    rows += [
        (None, frequent_line),
        (-1, "\n".join([frequent_line, "x"] * 50_000)),
        (-2, frequent_line),
        (-2, f"other\n{frequent_line}"),
        rows[0],
    ]
    rows += [(-3, rare_line), (-4, "\n".join([rare_line] * 5))] * 5
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = deduplicate_lines(input_df)
    assert deduplicated_df.columns == [*input_df.columns, "n_lines", "removed_lines"]
    assert (
        collect_texts(deduplicated_df)
        == brute_force_dedup(rows)
        != sorted(rows, key=repr)
    )
    assert collect_tuples(
        deduplicated_df.filter("doc_id IN (-1, 100, 101)"), "n_lines"
    ) == [(1,), (1,), (100_000,)]
    assert sorted(restore_lines(deduplicated_df).collect(), key=repr) == sorted(
        input_df.collect(), key=repr
    )


def test_incremental_index_updates_match_full_rebuild(spark, tmp_path):
    first_batch = make_corpus(range(40), seed=1)
    second_batch = make_corpus(range(30, 70), seed=2)
    index = LineIndex.build(documents(spark, first_batch)).save(str(tmp_path / "index"))
    after_insert = index.insert(documents(spark, second_batch))
    after_delete = after_insert.delete(spark.range(55, 90).toDF("doc_id"))

    for updated_index, rows in (
        (after_insert, first_batch[:30] + second_batch),
        (after_delete, first_batch[:30] + second_batch[:25]),
    ):
        assert collect_texts(
            updated_index.deduplicate(documents(spark, rows))
        ) == brute_force_dedup(rows)
        occupied_slots = sum(
            np.count_nonzero(np.frombuffer(row.slots, "<u2"))
            for row in updated_index.filters.collect()
        )
        assert occupied_slots == len(get_retained_doc_ids(rows))
    assert collect_tuples(after_delete.counts) == collect_tuples(
        LineIndex.build(documents(spark, rows)).counts
    )
    assert (
        len(get_retained_doc_ids(first_batch))
        < len(get_retained_doc_ids(rows))
        < len(get_retained_doc_ids(first_batch[:30] + second_batch))
    )


def test_deduplicates_when_filters_exceed_broadcast_limit(spark):
    rows = make_corpus(range(60), seed=3)
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        index = replace(LineIndex.build(documents(spark, rows)), max_broadcast_bytes=0)
        assert collect_texts(
            index.deduplicate(documents(spark, rows))
        ) == brute_force_dedup(rows)
