"""Tables maintained from a stream of responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2
from pyspark.sql.streaming import DataStreamWriter

from playframe.functions.dates import truncate_to_hour
from playframe.functions.documents import body_bytes, is_valid_body
from playframe.functions.numbers import or_zero
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ranking import get_latest_per_key
from playframe.plans.refresh import PlaysStore
from playframe.sources.requests import FETCH_KEY_COLUMNS, REQUEST_KEY_COLUMNS
from playframe.sources.responses import deduplicate_fetches
from playframe.sources.schemas import TABLE_SCHEMAS
from playframe.storage.versions import KeyedTable
from playframe.streaming.live_table import LiveTable, build_foreach_batch_writer


class LatestResponses(LiveTable):
    """The latest valid response per request, plus the keys of all valid fetches and a quarantine table."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        fetch_key_schema = (
            "endpoint string, request_key string, fetched_at timestamp_ntz"
        )
        self.answers = KeyedTable(
            spark, f"{path}/answers", TABLE_SCHEMAS["responses"], REQUEST_KEY_COLUMNS
        )
        self.fetches = KeyedTable(
            spark, f"{path}/fetches", fetch_key_schema, FETCH_KEY_COLUMNS
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", TABLE_SCHEMAS["responses"], FETCH_KEY_COLUMNS
        )

    def follow(self, responses: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(responses, self.apply)

    def apply(self, batch: DataFrame) -> None:
        """Deduplicate, validate and upsert one micro-batch."""
        flagged_df = (
            deduplicate_fetches(batch)
            .withColumn("valid", is_valid_body(col("body")))
            .persist()
        )
        try:
            valid_df = flagged_df.filter("valid")
            self.quarantine.upsert(flagged_df.filter(~col("valid")))
            self.fetches.upsert(valid_df)
            self.answers.upsert_newer(
                get_latest_per_key(valid_df, REQUEST_KEY_COLUMNS),
                "fetched_at",
                keys=valid_df.select(*REQUEST_KEY_COLUMNS),
            )
        finally:
            flagged_df.unpersist()

    def read(self) -> DataFrame:
        """Return each request's latest fetch key and body hash, with its count of valid fetches as `versions`."""
        version_counts = (
            self.fetches.read()
            .groupBy(*REQUEST_KEY_COLUMNS)
            .agg(count("*").alias("versions"))
        )
        return rename_project(
            self.answers.read(), *FETCH_KEY_COLUMNS, body_sha256=sha2("body", 256)
        ).join(version_counts, REQUEST_KEY_COLUMNS)

    def compact(self) -> None:
        for table in (self.answers, self.fetches, self.quarantine):
            table.compact()


class LivePlays(LiveTable):
    """Typed plays for games where both feeds have arrived. A refetch replaces all of the game's plays."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = PlaysStore(spark, path, wait_for_both_feeds=True)

    def follow(self, responses: DataFrame) -> DataStreamWriter:
        return build_foreach_batch_writer(responses, self.store.refresh)

    def read(self) -> DataFrame:
        return self.store.plays.read()

    def compact(self) -> None:
        self.store.compact()


class FetchHealth(LiveTable):
    """Hourly fetch, invalid body and byte counts per endpoint. Streaming state holds keys and totals, not bodies."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "endpoint string, hour_start timestamp_ntz, fetches bigint, broken bigint, broken_share double, "
            "bytes bigint"
        )
        self.hours = KeyedTable(
            spark, f"{path}/hours", schema, ["endpoint", "hour_start"]
        )

    def follow(self, responses: DataFrame) -> DataStreamWriter:
        body = col("body")
        hourly_metrics = (
            rename_project(
                responses,
                *FETCH_KEY_COLUMNS,
                broken=~is_valid_body(body),
                bytes=or_zero(body_bytes(body)),
            )
            .dropDuplicates(FETCH_KEY_COLUMNS)
            .groupBy(
                "endpoint", truncate_to_hour(col("fetched_at")).alias("hour_start")
            )
            .agg(
                *alias_columns(
                    fetches=count("*"), broken=count_if("broken"), bytes=F.sum("bytes")
                )
            )
            .withColumn("broken_share", col("broken") / col("fetches"))
        )
        return build_foreach_batch_writer(hourly_metrics, self.hours.upsert, "update")

    def read(self) -> DataFrame:
        return self.hours.read()

    def compact(self) -> None:
        self.hours.compact()
