"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last stage
preserve the input columns; the last returns the sequence and position of each document chunk.

Every stage processes the full text, passes extra columns through regardless of name, and returns empty output for
empty input. Null and duplicate handling is documented per stage. Usage: `python corpus_pipeline.py run <data dir>`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from playframe import cli
from playframe.llm.language_id import LanguageProfiles, filter_known_languages
from playframe.llm.line_dedup import deduplicate_lines
from playframe.llm.mixing import mix_sources, round_robin_weights
from playframe.llm.near_dedup import MinMaxHashing, drop_near_duplicates
from playframe.llm.packing import pack_sequences
from playframe.llm.tables import prepare_workers, read_corpus_table
from playframe.storage.parquet import write_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows, including duplicates, whose text matches a language profile trained on the rows with a `lang` label.

    Drops texts that are null, contain no letters, or score far below the norm for their length in every language.
    If no row is labeled, no profiles are trained and all rows are dropped.
    """
    prepare_workers(spark)
    return filter_known_languages(docs, LanguageProfiles.learn(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of 40+ characters that occur in at least five documents, and recompute `n_chars`.

    Each such line is kept only in the document with the largest ID. No rows are dropped. Duplicate rows count as
    one document, and rows with a null text or ID keep their text unchanged.
    """
    prepare_workers(spark)
    # Nest the caller's columns in a struct so the operator cannot overwrite them with columns of the same name.
    passthrough = struct("*").dropFields("text").alias("others")
    cleaned = deduplicate_lines(
        docs.select("doc_id", "text", passthrough), min_length=40, min_documents=5
    )
    updated_cols = {"text": col("text"), "n_chars": length("text")}
    output_cols = (
        updated_cols.get(field.name, col("others")[field.name]).cast(field.dataType)
        for field in docs.schema
    )
    return cleaned.select(*output_cols).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each cluster of near-duplicates, using 80% similarity on five-word shingles.

    Null and blank texts never match and are kept. Duplicate rows are reduced to one; rows without an ID are dropped.
    """
    prepare_workers(spark)
    return drop_near_duplicates(docs, MinMaxHashing(shingle_words=5, percent=80))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to a target of 150% of the input word count, with round-robin source weights of 5, 2 and 1.

    Each document is sampled zero, one or two times. Null is treated as a separate source. Duplicate rows count
    once, and rows with no words or no ID are dropped.
    """
    prepare_workers(spark)
    return mix_sources(
        docs, round_robin_weights(5, 2, 1), volume=1.5, max_epochs=2
    ).resample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of at most 4096 tokens. Null text becomes one EOS token."""
    prepare_workers(spark)
    return pack_sequences(docs, capacity=4096)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to Parquet and reading it back.

    If `output` is set, each result is persisted in a subdirectory named after its stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output and f"{output}/{name}")
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
