"""Durable storage for fetched responses, as Parquet partitioned by endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamReader

from playframe.functions.documents import body_bytes
from playframe.functions.numbers import or_zero
from playframe.operators.columns import alias_columns, rename_project
from playframe.sources.requests import FETCH_KEY_COLUMNS, REQUEST_KEY_COLUMNS
from playframe.sources.responses import get_latest_responses, deduplicate_fetches
from playframe.sources.schemas import TABLE_SCHEMAS
from playframe.storage.parquet import (
    append_files,
    create_empty_table,
    filter_by_key_range,
)
from playframe.storage.versions import VersionLog


class ResponseStore:
    """Versioned response store. Batches are appended to the current version; compaction creates a new one."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._versions = VersionLog(spark, path)

    def _current_folder(self) -> str | None:
        live_versions = self._versions.live()
        return self._versions.folder(live_versions[-1]) if live_versions else None

    def _start_version(self, responses: DataFrame) -> None:
        with self._versions.writing("snapshot") as version:
            responses.write.partitionBy("endpoint").parquet(
                self._versions.folder(version)
            )

    def exists(self) -> bool:
        """Return whether the store has a committed version."""
        return self._current_folder() is not None

    def read(self) -> DataFrame:
        """Read all responses in the current version."""
        folder = self._current_folder()
        if folder is None:
            return create_empty_table(self._spark, TABLE_SCHEMAS["responses"])
        return _to_response_schema(
            self._spark.read.schema(TABLE_SCHEMAS["responses"]).parquet(folder)
        )

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream responses from all versions as files arrive. Responses retained by a compaction are redelivered."""
        return _to_response_schema(
            reader.schema(f"{TABLE_SCHEMAS['responses']}, version int").parquet(
                f"{self._path}/rows"
            )
        )

    def append(self, batch: DataFrame) -> None:
        """Append the fetches in `batch` that are not already stored, including invalid ones.

        Reads only the stored keys within the batch's time range, never the bodies. Retrying an
        interrupted batch is idempotent: rows that were already written are skipped.
        """
        fetches = deduplicate_fetches(batch.select(*FETCH_KEY_COLUMNS, "body"))
        folder = self._current_folder()
        if folder is None:
            self._start_version(fetches)
            return
        # Avoid an anti join: Spark would push it below the deduplication and send all duplicates to one task.
        existing_keys = filter_by_key_range(
            self.read(), batch.select("fetched_at")
        ).select(*FETCH_KEY_COLUMNS, lit(True).alias("stored"))
        new_fetches = (
            fetches.join(existing_keys, FETCH_KEY_COLUMNS, "left")
            .filter(col("stored").isNull())
            .drop("stored")
        )
        append_files(new_fetches, folder, partition_by=["endpoint"])

    def compact(self, batch: DataFrame | None = None) -> DataFrame:
        """Keep only the latest valid response per request across the store and `batch`; report what was removed.

        Readers see the previous version until the new one is committed.
        """
        before_df = (
            self.read()
            if batch is None
            else self.read().unionByName(batch.select(*FETCH_KEY_COLUMNS, "body"))
        )
        self._start_version(get_latest_responses(before_df))
        return _build_compaction_report(before_df, self.read())


def _to_response_schema(df: DataFrame) -> DataFrame:
    # Spark reads an empty-string partition value back as null.
    return df.fillna({"endpoint": ""}).select(*FETCH_KEY_COLUMNS, "body")


def _build_compaction_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    body_size = or_zero(body_bytes(col("body")))
    totals = before_df.groupBy(*REQUEST_KEY_COLUMNS).agg(
        *alias_columns(rows_before=count("*"), bytes_before=F.sum(body_size))
    )
    retained_df = rename_project(
        after_df, *REQUEST_KEY_COLUMNS, kept_at="fetched_at", bytes_kept=body_size
    )
    return rename_project(
        totals.join(retained_df, REQUEST_KEY_COLUMNS, "left"),
        *REQUEST_KEY_COLUMNS,
        "kept_at",
        "rows_before",
        rows_removed=col("rows_before") - col("kept_at").isNotNull().cast("long"),
        bytes_removed=col("bytes_before") - or_zero("bytes_kept"),
    )
