"""Readers for the input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playframe.operators.columns import snake_case_columns
from playframe.sources.schemas import TABLE_SCHEMAS
from playframe.sources.store import ResponseStore

Ids = DataFrame | str | None
Records = DataFrame | Iterable[Mapping[str, Any]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. `responses` may be backed by a `ResponseStore`."""
    path = f"{data_dir}/{name}.parquet"
    if name == "responses" and (store := ResponseStore(spark, path)).exists():
        return store.read()
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_ids(spark: SparkSession, ids: Ids) -> DataFrame | None:
    """Read IDs from a Parquet path, or return `ids` unchanged if it is a DataFrame or None."""
    return spark.read.parquet(ids) if isinstance(ids, str) else ids


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the two archived play-by-play feeds: actions and participants."""
    return read_table(spark, data_dir, "play_actions"), read_table(
        spark, data_dir, "play_participants"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or the `ResponseStore` backing it, as a file stream.

    Each micro-batch is limited to about one file split per core, regardless of the backlog size.
    """
    max_batch_bytes = spark.sparkContext.defaultParallelism * 128 * 1024**2
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The default maxFileAge of one week would skip files copied in with an older modification time.
    reader = reader.option("maxFileAge", "36500d")
    if (
        name == "responses"
        and (store := ResponseStore(spark, f"{data_dir}/{name}.parquet")).exists()
    ):
        return store.stream(reader)
    # A plain path must be a directory; a glob also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def load_records(spark: SparkSession, records: Records, name: str) -> DataFrame:
    """Convert static records, given as a DataFrame or as dictionaries, to the declared schema of table `name`."""
    if isinstance(records, DataFrame):
        return snake_case_columns(records).to(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return spark.createDataFrame(
        [dict(record) for record in records], TABLE_SCHEMAS[name]
    )
