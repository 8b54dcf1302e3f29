"""Queries that run each operator on a full table in a data directory, using production settings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from playframe.llm import pii
from playframe.llm.embedding_dedup import find_near_duplicate_vectors
from playframe.llm.fingerprints import OnePermutationMinHash
from playframe.llm.language_id import LanguageProfiles
from playframe.llm.language_model import AttentionModel, Tokenized
from playframe.llm.licenses import scan_licenses
from playframe.llm.line_dedup import deduplicate_lines
from playframe.llm.mixing import mix_sources, round_robin_weights
from playframe.llm.near_dedup import MinMaxHashing, find_near_duplicates
from playframe.llm.packing import pack_sequences
from playframe.llm.tables import in_fold, read_corpus_table, text_or_empty
from playframe.llm.unigrams import UnigramModel
from playframe.operators.columns import rename_project


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.9, keeping the smallest id per cluster."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents; return each document's line counts and new SHA-256."""
    cleaned = deduplicate_lines(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        min_length=40,
        min_documents=5,
    )
    return rename_project(
        cleaned,
        *("doc_id", "n_lines"),
        n_dropped=size("removed_lines").cast("long"),
        kept_sha256=sha2(text_or_empty(), 256),
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte MinHash fingerprint per document, for estimating pairwise similarity."""
    fingerprint = OnePermutationMinHash().fingerprint(col("text"))
    return rename_project(
        _read_documents(spark, data_dir), "doc_id", fingerprint=fingerprint
    )


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the attention model and the unigram baseline, both trained on an 80% split."""
    documents = _read_documents(spark, data_dir)
    unigram_model = UnigramModel.learn(documents.filter(~in_fold(5, 1)))
    corpus = Tokenized.of(documents, unigram_model.reader())
    held_out = in_fold(5, 1, "document.doc_id")
    attention_model = AttentionModel.train(
        replace(corpus, rows=corpus.rows.filter(~held_out))
    )
    scores = unigram_model.totals(corpus.rows).join(
        attention_model.score(corpus), "document"
    )
    return scores.select(
        "document.doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known"),
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "n_subwords"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens and return the position of each piece."""
    return pack_sequences(_read_documents(spark, data_dir), capacity=4096, end_id=1)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 5, 2, 1 to 150% of the word count; return each document's contribution."""
    mix = mix_sources(
        _read_documents(spark, data_dir),
        round_robin_weights(5, 2, 1),
        volume=1.5,
        max_epochs=2,
    )
    return mix.totals().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts by kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return rename_project(
        pii.detect_pii(_read_documents(spark, data_dir)),
        "doc_id",
        **{
            f"n_{kind}": size(filter_spans(kind)).cast("long")
            for kind in pii.SEED_KINDS
        },
        base_sha256=sha2(format_spans(filter_spans(*pii.SEED_KINDS)), 256),
        spans=format_spans(col("spans")),
        n_discovered=size(filter_spans(pii.DISCOVERED_KIND)).cast("long"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using profiles trained on two thirds of the corpus."""
    documents = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    predicted = LanguageProfiles.learn(documents.filter(~held_out)).predict(col("text"))
    predictions = rename_project(
        documents, "doc_id", held_out=held_out, predicted=predicted
    )
    return predictions.select("doc_id", "held_out", "predicted.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 80% word bigram overlap, keeping the smallest id per cluster."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinMaxHashing(shingle_words=2, percent=80)
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licenses that each document matches or cites, and the most restrictive category among them."""
    detected = scan_licenses(_read_documents(spark, data_dir))
    return detected.withColumns(
        {
            "n_licenses": size("licenses").cast("long"),
            "licenses": array_join("licenses", ","),
        }
    )
