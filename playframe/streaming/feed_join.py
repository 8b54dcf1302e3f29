"""Incremental join of the action and participant feeds, which arrive as separate streams.

A matching row can arrive arbitrarily late, so no watermark could evict the state of a stream-stream
join, and that state would grow to the size of both feeds. Previously seen rows are stored in Parquet
instead, and each micro-batch reads back only the games it affects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playframe.functions.numbers import zero_id_to_null
from playframe.operators.columns import rename_project
from playframe.operators.ranking import get_first_per_key
from playframe.operators.skew import Lookup, salted_join, get_rows_per_split
from playframe.plans.timeline import SLOTS
from playframe.sources.schemas import build_ddl
from playframe.storage.parquet import build_key_filter, materialize
from playframe.storage.versions import VersionKind, VersionLog
from playframe.streaming.live_table import LiveTable, build_foreach_batch_writer

MAX_FETCH_GAP = "INTERVAL 7 DAYS"

_PLAYER_ID_COLUMNS = {f"{slot}_id": "bigint" for slot in SLOTS}
_JOIN_KEY = ["game_id", "action_number"]
_ROW_KEY = ["game_id", "is_action", "seq"]
# Consecutive rows of a game arrive together, so buckets of this width are cheap to count and compress well.
_BUCKET_WIDTH = 64
_SCHEMAS = {
    "rows": build_ddl(
        game_id="string",
        is_action="boolean",
        seq="int",
        action_number="bigint",
        fetched_at="timestamp_ntz",
        **_PLAYER_ID_COLUMNS,
    ),
    "pairs": build_ddl(
        game_id="string",
        seq="int",
        participant_seq="int",
        action_number="bigint",
        **_PLAYER_ID_COLUMNS,
    ),
}


def _bucket_of(column_name: str) -> Column:
    return floor(col(column_name) / _BUCKET_WIDTH).alias("run")


def _pair_count(spark: SparkSession) -> Column:
    """Estimate a group's join output assuming a single join key, capped at one split of rows per action."""
    is_action = col("is_action")
    return (
        count_if(is_action)
        * least(count_if(~is_action), lit(get_rows_per_split(spark)))
    ).alias("pairs")


def _find_skewed_buckets(rows: DataFrame) -> Lookup:
    """Find each game's action number buckets whose rows or estimated pairs exceed one split.

    The `crowd` column holds the bucket's row count.
    """
    spark = rows.sparkSession
    bucket_counts = rows.groupBy("game_id", _bucket_of("action_number")).agg(
        count("*").alias("crowd"), _pair_count(spark)
    )
    return Lookup.of(
        bucket_counts.filter(
            greatest("crowd", "pairs") > get_rows_per_split(spark)
        ).drop("pairs")
    )


def _deduplicate_batch(
    batch: DataFrame, existing_df: DataFrame, skewed_buckets: Lookup
) -> DataFrame:
    """Deduplicate `batch` by row key and drop rows that are already in `existing_df`."""
    existing_keys = rename_project(
        existing_df.dropna(subset=_ROW_KEY), *_ROW_KEY, known=lit(True)
    )
    rows = batch.unionByName(existing_keys, allowMissingColumns=True).select(
        "*", _bucket_of("seq")
    )
    # If any bucket is oversized, shuffle on the full key instead, so duplicates are reduced before they reach one task.
    oversized_buckets = skewed_buckets.table.filter(
        col("crowd") > get_rows_per_split(batch.sparkSession)
    )
    if not skewed_buckets.size or oversized_buckets.isEmpty():
        rows = rows.repartition("game_id", "run")
    deduplicated_df = get_first_per_key(rows, [*_ROW_KEY, "run"], desc("known"))
    return deduplicated_df.filter(col("known").isNull()).drop("known", "run")


def _join_new_pairs(rows: DataFrame, skewed_buckets: Lookup) -> DataFrame:
    """Return the action-participant pairs in which either row `is_new`, salting skewed join keys across tasks."""
    rows = skewed_buckets.join(
        rows.select("*", _bucket_of("action_number")),
        ["game_id", "run"],
        "left",
        spread_by=["seq"],
    )
    is_action = col("is_action")
    is_new = col("is_new")
    is_skewed = col("crowd").isNotNull()
    # Regenerating and discarding a skewed bucket's existing pairs is too expensive, so the extra join key
    # `apart` restricts its existing actions to matching only new participant rows.
    actions = rename_project(
        rows.filter(is_action),
        *_JOIN_KEY,
        "seq",
        "fetched_at",
        "is_new",
        apart=is_skewed & ~is_new,
    )
    participant_join_flag = explode(
        when(is_skewed & is_new, lit([False, True])).otherwise(lit([False]))
    )
    participants = rename_project(
        rows.filter(~is_action),
        *_JOIN_KEY,
        *_PLAYER_ID_COLUMNS,
        participant_seq="seq",
        participant_is_new=is_new,
        at="fetched_at",
        apart=participant_join_flag,
    )
    pair_counts = (
        rows.filter(is_skewed).groupBy(*_JOIN_KEY).agg(_pair_count(rows.sparkSession))
    )
    pair_counts = pair_counts.withColumn("apart", explode(lit([False, True])))
    join_keys = [*_JOIN_KEY, "apart"]
    joined_df = salted_join(
        actions,
        participants,
        join_keys,
        spread_by=["seq"],
        key_counts_from=pair_counts,
        counts="pairs",
    )
    max_gap = expr(MAX_FETCH_GAP)
    is_within_gap = col("fetched_at").between(col("at") - max_gap, col("at") + max_gap)
    pairs = joined_df.filter(is_within_gap & (is_new | col("participant_is_new")))
    return pairs.select(
        "game_id", "seq", "participant_seq", "action_number", *_PLAYER_ID_COLUMNS
    )


class FeedJoinTable(LiveTable):
    """Action and participant rows joined on game and action number, when fetched within a week of each other.

    A micro-batch's new rows and the pairs they produce are committed atomically. A replayed
    micro-batch contains no new rows, so no pair is appended twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._versions = VersionLog(spark, path)

    def follow(self, actions: DataFrame, participants: DataFrame) -> DataStreamWriter:
        common_columns = "game_id", "seq", "fetched_at"
        player_ids = {name: zero_id_to_null(col(name)) for name in _PLAYER_ID_COLUMNS}
        action_rows = rename_project(
            actions, *common_columns, "action_number", is_action=lit(True)
        )
        participant_rows = rename_project(
            participants,
            *common_columns,
            action_number="eventnum",
            is_action=lit(False),
            **player_ids,
        )
        rows = action_rows.unionByName(
            participant_rows, allowMissingColumns=True
        ).filter(col("action_number").isNotNull())
        return build_foreach_batch_writer(rows, self.apply)

    def apply(self, batch: DataFrame) -> None:
        """Process one micro-batch of rows from either feed."""
        existing_df = self._read(self._versions.live(), "rows")
        if self._versions.live():
            existing_df = materialize(
                existing_df.transform(build_key_filter(batch.select("game_id")))
            )
        skewed_buckets = _find_skewed_buckets(batch.unionByName(existing_df))
        with self._versions.writing("change") as version:
            self._versions.write(
                _deduplicate_batch(batch, existing_df, skewed_buckets),
                version,
                ["game_id"],
            )
            new_df = self._read([version], "rows").withColumn("is_new", lit(True))
            pairs = _join_new_pairs(
                new_df.unionByName(existing_df.withColumn("is_new", lit(False))),
                skewed_buckets,
            )
            self._versions.write(pairs, version, ["game_id"], "pairs")
        while versions_to_merge := self._versions.due_for_merging():
            self._gather(versions_to_merge, "merge")

    def read(self) -> DataFrame:
        return self._read(self._versions.live(), "pairs")

    def compact(self) -> None:
        self._gather(self._versions.live(), "snapshot")

    def _gather(self, versions: list[int], kind: VersionKind) -> None:
        """Merge the given versions into a single version, sorted by game."""
        with self._versions.writing(kind) as new_version:
            for part in _SCHEMAS:
                repartitioned_df = self._read(versions, part).repartitionByRange(
                    "game_id", "seq"
                )
                self._versions.write(repartitioned_df, new_version, ["game_id"], part)

    def _read(self, versions: list[int], part: str) -> DataFrame:
        return self._versions.read(versions, _SCHEMAS[part], part).drop("version")
