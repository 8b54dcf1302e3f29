"""Corpus loading and the row conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from playframe.session import ship_library
from playframe.storage.folders import get_size_bytes
from playframe.storage.parquet import materialize

DOCUMENT_KEY_SCHEMA = "document struct<doc_id: long, text_hash: long>"
_BYTES_PER_CORE = 4 * 1024**2
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and lower the Arrow batch size limit, unless it is already configured.

    Each batch of texts is held off-heap in several copies, in buffers that grow by doubling.
    """
    ship_library(spark.sparkContext)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "14m")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning it if it is too small to give every core a file split."""
    prepare_workers(spark)
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = (
        len(df.inputFiles()) < cores
        and get_size_bytes(spark, path) < cores * _BYTES_PER_CORE
    )
    return df.repartition(cores, df.columns[0]) if is_small else df


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def document_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a key for joining per-text results back to their rows, even if `doc_id` is null or not unique."""
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def in_fold(n_folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the id as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (crc32(col(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def wrap_rows_in_struct(documents: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a `row` struct and add `columns`, whose names then cannot collide with the input columns."""
    return documents.select(struct("*").alias("row"), *columns)


def drop_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a materialized DataFrame. Only `key` is shuffled, unless it has duplicate values."""
    has_duplicates = not df.groupBy(key).count().filter(col("count") > 1).isEmpty()
    return materialize(df.distinct()) if has_duplicates else df
