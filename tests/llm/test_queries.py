"""The queries and the pipeline on sample tables, on odd rows and on no rows."""

import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playframe.catalog import discover_jobs
from playframe.llm import queries
from playframe.storage import parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_random_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from tests.test_lost_executors import simulate_executor_loss

QUERIES = list(discover_jobs(queries).values())


def read_tables(data_dir: str) -> dict[str, pa.Table]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "embeddings")
    }


@pytest.fixture(scope="module")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """The sample, and after it odd texts and vectors, and copies of some vectors."""
    folder = tmp_path_factory.mktemp("odd_corpus")
    tables = read_tables(small_dir)
    vectors = [None, [0.0] * 64, *tables["embeddings"]["embedding"].to_pylist()[:5] * 2]
    added = {
        "documents": [
            {"doc_id": -1 - n, "text": text}
            for n, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "embeddings": [
            {"vec_id": -1 - n, "embedding": vector} for n, vector in enumerate(vectors)
        ],
    }
    for name, table in tables.items():
        odd_rows = pa.Table.from_pylist(added[name], table.schema)
        pq.write_table(pa.concat_tables([table, odd_rows]), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [queries.vector_duplicates, queries.repeated_lines, queries.document_duplicates],
)
def test_a_query_returns_what_its_sql_states_even_if_executors_lose_their_data(
    spark, odd_dir, monkeypatch, query
):
    write = parquet.append_files

    def write_then_lose(rows, path, partition_by):
        write(rows, path, partition_by)
        simulate_executor_loss(spark)

    monkeypatch.setattr(parquet, "append_files", write_then_lose)
    assert_same_rows(
        query(spark, odd_dir), run_reference_sql(query.__name__, **read_tables(odd_dir))
    )


@pytest.mark.parametrize("query", [queries.personal_data, queries.licenses])
def test_scans_for_personal_data_and_licences_run_no_python_in_tasks(
    spark, odd_dir, monkeypatch, capsys, query
):
    write = parquet.append_files

    def explain_and_write(rows, path, partition_by):
        rows.explain()
        write(rows, path, partition_by)

    monkeypatch.setattr(parquet, "append_files", explain_and_write)
    assert parquet.materialize(query(spark, odd_dir)).count() == len(
        read_tables(odd_dir)["documents"]
    )
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans
    )


def test_held_out_languages_are_recognised(spark, sample_dir):
    found = (
        queries.languages(spark, sample_dir)
        .toPandas()
        .merge(read_tables(sample_dir)["documents"].to_pandas())
    )
    assert (
        found.held_out
        == found.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1)
    ).all()
    assert (found.lang == found.lang_pred)[found.held_out].mean() > 0.99


def test_held_out_texts_score_about_as_well_as_training_texts(spark, odd_dir):
    scores = queries.text_scores(spark, odd_dir).toPandas()
    # The two folds differ in their mix of languages, so they are compared within one.
    english = read_tables(odd_dir)["documents"].to_pandas().query("lang == 'en'").doc_id
    totals = scores[scores.doc_id.isin(english)].groupby("held_out").sum()
    per_subword = totals.score / totals.n_subwords
    assert len(scores) == len(read_tables(odd_dir)["documents"]) and scores.notna().all(
        axis=None
    )
    assert (scores.train_tokens == scores.n_tokens[~scores.held_out].sum()).all()
    # Subword frequencies alone give about -2.5.
    assert per_subword[True] > -2.2 and per_subword[True] == pytest.approx(
        per_subword[False], abs=0.1
    )


def test_no_rows_give_no_rows(spark, small_dir, tmp_path):
    for name, table in read_tables(small_dir).items():
        pq.write_table(table[:0], tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(5) as pool:
        results = list(
            pool.map(
                lambda query: query(spark, str(tmp_path)).collect(),
                [*QUERIES, corpus_pipeline.run],
            )
        )
    assert results == [[]] * (len(QUERIES) + 1)


def test_every_stage_of_the_pipeline_takes_effect(spark, tmp_path):
    footer = generate_random_text(1000, 12)
    original = generate_random_text(1001, 300)
    rows = [
        (n, f"{generate_random_text(n, 40)}\n{footer}", "aa", "aabcc"[n % 5])
        for n in range(50)
    ]
    rows += [
        (60, original, "aa", "a"),
        (61, replace_random_words(original, 2, 1), None, "a"),
        (62, original, "aa", None),
    ]
    rows += [
        (70, None, "aa", "a"),
        (71, "", None, None),
        (72, "12 34", "aa", "a"),
        (None, generate_random_text(1002, 40)),
        rows[0],
    ]
    counted = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "7 AS n_lines"
    )
    given = with_conflicting_columns(counted)
    given.write.parquet(f"{tmp_path}/documents.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/out")
    kept = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids = (Counter(row.doc_id for row in stage.collect()) for stage in kept)
    recognised, without_lines, without_copies, mixed = ids
    assert all(stage.dtypes == given.dtypes for stage in kept)
    assert (
        Counter(row[0] for row in rows) - recognised == {70: 1, 71: 1, 72: 1}
        and without_lines == recognised
    )
    assert collect_tuples(
        kept[1].where(kept[1].text.contains(footer)), "doc_id", "n_lines"
    ) == [(49, 7)]
    assert kept[1].where("n_chars <> length(text)").isEmpty()
    assert without_lines - without_copies == {61: 1, 62: 1, 0: 1, None: 1}
    assert mixed[0] == mixed[60] == 2 and set(mixed) < set(without_copies)
    assert Counter(row.doc_id for row in pieces.collect()) == mixed
