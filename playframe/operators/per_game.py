"""Per-game operators that need only one shuffle per feed.

A game has a few hundred rows. Once a feed is partitioned by `game_id`, deduplication, score tracking,
matching against the other feed and grouping by player or period all run without another shuffle.

Each sort and aggregate in that chain buffers the task's rows again. Spark would size tasks by compressed
bytes, which understates their memory use, so the partition count is derived from the feed's row count.

A game with a large share of all rows would become a straggler, so each feed is profiled first. Heavily
duplicated games are deduplicated before the shuffle. The ids of games that remain oversized are stored
in the column metadata of `game_id`; these operators then process them in blocks of plays and salt their joins.
The partition count for blocks and joins is also derived from the feed's row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    floor,
    lit,
    min_by,
    pmod,
    shiftright,
)

from playframe.operators.ordered import Ordering
from playframe.operators.ranking import get_first_per_key
from playframe.operators.skew import (
    get_max_group_rows,
    repartition_by_keys,
    salted_join,
    get_rows_per_split,
)
from playframe.storage.parquet import materialize

PLAYS_PER_TASK = "spark.playframe.playsPerTask"
_DEFAULT_PLAYS_PER_TASK = 300_000

_PARTITIONS_METADATA_KEY = "partitions"
_OVERSIZED_GAMES_METADATA_KEY = "long_games"
# Above this many oversized games, stop tracking individual ids and treat every game as oversized.
_MAX_LISTED = 200


def _is_listed_or_null_game(game_ids: Sequence[str]) -> Column:
    """Return a predicate for the listed games and for null `game_id`s, which `isin` cannot match."""
    if len(game_ids) > _MAX_LISTED:
        return lit(True)
    return col("game_id").isin(list(game_ids)) | col("game_id").isNull()


def _find_oversized_games(games: DataFrame, size: Column) -> list[str]:
    oversized_df = games.filter(size > get_max_group_rows(games.sparkSession))
    return [row.game_id or "" for row in oversized_df.take(_MAX_LISTED + 1)]


def long_games(rows: DataFrame) -> list[str]:
    """Return the ids of games too large for one task, from column metadata if present or else by counting rows."""
    cached_ids = rows.schema["game_id"].metadata.get(_OVERSIZED_GAMES_METADATA_KEY)
    return (
        _find_oversized_games(rows.groupBy("game_id").count(), col("count"))
        if cached_ids is None
        else cached_ids
    )


def _set_game_metadata(rows: DataFrame, name: str, value: object) -> DataFrame:
    return rows.withMetadata(
        "game_id", {**rows.schema["game_id"].metadata, name: value}
    )


def mark_oversized_games(rows: DataFrame, game_ids: Sequence[str]) -> DataFrame:
    """Record the games too large for one task in column metadata, which derived DataFrames inherit."""
    return _set_game_metadata(
        rows, _OVERSIZED_GAMES_METADATA_KEY, sorted(set(game_ids))
    )


def _get_partition_count(rows: DataFrame) -> int:
    """Return the partition count recorded for the source feed, or 0 if Spark decides."""
    return rows.schema["game_id"].metadata.get(_PARTITIONS_METADATA_KEY, 0)


def _estimate_partition_count(spark: SparkSession, plays: int) -> int:
    """Return the partition count for `plays`, rounded up to a multiple of the core count, or 0 if one task is enough."""
    min_partitions = math.ceil(
        plays / int(spark.conf.get(PLAYS_PER_TASK, str(_DEFAULT_PLAYS_PER_TASK)))
    )
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_partitions / cores) * cores if min_partitions > 1 else 0


def _repartition_by_game(rows: DataFrame, partitions: int) -> DataFrame:
    """Repartition by game unless `partitions` is 0. Spark skips the shuffle if the partitioning already matches."""
    return (
        _set_game_metadata(
            rows.repartition(partitions, "game_id"),
            _PARTITIONS_METADATA_KEY,
            partitions,
        )
        if partitions
        else rows
    )


def profile_feed(feed: DataFrame, beside: DataFrame | None = None) -> DataFrame:
    """Record a raw feed's oversized games and partition count, and drop duplicates that could overload a task.

    The feed adopts the partition count of `beside` so that the two can be combined without another shuffle,
    unless it needs more than twice as many partitions.
    """
    if _OVERSIZED_GAMES_METADATA_KEY not in feed.schema["game_id"].metadata:
        total_plays, max_plays = (
            feed.groupBy("game_id").count().agg(F.sum("count"), F.max("count")).first()
        )
        all_games_fit = (max_plays or 0) <= get_max_group_rows(feed.sparkSession)
        feed = (
            mark_oversized_games(feed, [])
            if all_games_fit
            else _deduplicate_oversized_games(feed)
        )
        feed = _set_game_metadata(
            feed,
            _PARTITIONS_METADATA_KEY,
            _estimate_partition_count(feed.sparkSession, total_plays or 0),
        )
    if beside is not None and _get_partition_count(feed) <= 2 * _get_partition_count(
        beside
    ):
        return _set_game_metadata(
            feed, _PARTITIONS_METADATA_KEY, _get_partition_count(beside)
        )
    return feed


def plan_half_size_partitions(feed: DataFrame) -> tuple[int, list[str]]:
    """Return the partition count that halves the usual plays per task, and the ids of games exceeding that size.

    Returns `(0, [])` if the feed fits in one task or has too many such games to list.
    """
    game_sizes_df = feed.groupBy("game_id").count()
    total_plays, max_plays = game_sizes_df.agg(F.sum("count"), F.max("count")).first()
    partitions = 2 * _estimate_partition_count(feed.sparkSession, total_plays or 0)
    if not partitions:
        return 0, []
    size_limit = min(total_plays / partitions, get_max_group_rows(feed.sparkSession))
    oversized = (
        game_sizes_df.filter(col("count") > size_limit).take(_MAX_LISTED + 1)
        if max_plays > size_limit
        else []
    )
    return (
        (partitions, [row.game_id or "" for row in oversized])
        if len(oversized) <= _MAX_LISTED
        else (0, [])
    )


def mark_partition_count(feed: DataFrame, partitions: int) -> DataFrame:
    """Record the partition count of a feed known to have no oversized games, so that profiling is skipped."""
    return _set_game_metadata(
        mark_oversized_games(feed, []), _PARTITIONS_METADATA_KEY, partitions
    )


def _deduplicate_oversized_games(feed: DataFrame) -> DataFrame:
    """Deduplicate heavily duplicated games, and mark the games that are oversized even without duplicates."""
    oversized_df = feed.filter(_is_listed_or_null_game(long_games(feed)))
    game_sizes_df = materialize(
        oversized_df.groupBy("game_id")
        .count()
        .join(count_distinct_plays(oversized_df, "plays"), "game_id")
    )
    needs_dedup = _is_listed_or_null_game(
        _find_oversized_games(game_sizes_df, col("count") - col("plays"))
    )
    deduplicated_df = feed.filter(~needs_dedup).union(
        get_first_per_key(feed.filter(needs_dedup), ["game_id", "seq"], "seq")
    )
    return mark_oversized_games(
        deduplicated_df, _find_oversized_games(game_sizes_df, col("plays"))
    )


def count_distinct_plays(feed: DataFrame, name: str) -> DataFrame:
    """Return the exact count of distinct `seq` values per game. Values are shuffled as 64-bit bitmaps."""
    word_index = shiftright("seq", 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), pmod("seq", 64))
    bit_counts_df = feed.groupBy("game_id", word_index).agg(
        bit_count(bit_or(bit_mask)).alias("plays")
    )
    return bit_counts_df.groupBy("game_id").agg(F.sum("plays").alias(name))


def build_game_ordering(
    rows: DataFrame, *within: str, by: Sequence[str] = ("seq",)
) -> Ordering:
    """Build the ordering of plays, grouped by `game_id` and any `within` columns."""
    oversized_ids = long_games(rows)
    if not oversized_ids:
        return Ordering(["game_id", *within], by, block=None)
    block = floor(col(by[0]) / get_rows_per_split(rows.sparkSession))
    return Ordering(
        ["game_id", *within],
        by,
        block,
        only=_is_listed_or_null_game(oversized_ids),
        partitions=_get_partition_count(rows),
    )


def drop_copies(feed: DataFrame) -> DataFrame:
    """Deduplicate on `game_id` and `seq`. Rows that share both are assumed to be identical."""
    feed = colocate_games(profile_feed(feed))
    return build_game_ordering(feed).drop_copies(feed)


def colocate_games(rows: DataFrame) -> DataFrame:
    """Partition by game unless a game is oversized, so that later per-game steps need no shuffle."""
    oversized_ids = long_games(rows)
    partitions = _get_partition_count(rows)
    if not oversized_ids:
        rows = (
            _repartition_by_game(rows, partitions)
            if partitions
            else rows.repartition("game_id")
        )
    return mark_oversized_games(rows, oversized_ids)


def get_first_play_per_key(
    rows: DataFrame, key: str, columns: Sequence[str], count: str
) -> DataFrame:
    """Return one row per game and `key`, with the first play's `columns` and the distinct play count as `count`."""
    keys = ["game_id", key]
    oversized_ids = long_games(rows)
    first_values = [min_by(name, "seq").alias(name) for name in columns]
    play_count = count_distinct("seq").alias(count)
    if not oversized_ids or not _get_partition_count(rows):
        return colocate_games(rows).groupBy(*keys).agg(*first_values, play_count)
    # A single key may dominate an oversized game, so pre-aggregate each block before merging.
    blocked_df = build_game_ordering(rows, key).gather_blocks(rows)
    per_block_df = blocked_df.groupBy(*keys, "_block").agg(
        *first_values, play_count, F.min("seq").alias("seq")
    )
    return (
        repartition_by_keys(per_block_df, _get_partition_count(rows), keys)
        .groupBy(*keys)
        .agg(*first_values, F.sum(count).alias(count))
    )


def materialize_if_oversized(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if any game is oversized.

    Each step over an oversized game reads its input twice, so use this to truncate a long lineage where the data is small.
    """
    return materialize(rows) if long_games(rows) else rows


def union_by_game(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union by name, allowing missing columns. If both inputs are partitioned by game, so is the result."""
    oversized_ids = long_games(first) + long_games(second)
    partitions = max(_get_partition_count(first), _get_partition_count(second))
    if not oversized_ids:
        first = _repartition_by_game(first, partitions)
        second = _repartition_by_game(second, partitions)
    return mark_oversized_games(
        first.unionByName(second, allowMissingColumns=True), oversized_ids
    )


def _join_oversized_games(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    oversized_keys_df = materialize(
        rows.filter(_is_listed_or_null_game(long_games(rows))).select(*keys)
    )
    partitions = max(_get_partition_count(rows), _get_partition_count(lookup))
    return salted_join(
        rows,
        lookup,
        keys,
        how,
        spread_by=["seq"],
        key_counts_from=oversized_keys_df,
        partitions=partitions,
    )


def join_by_game(
    rows: DataFrame, per_game_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join plays with a table that has one row per game."""
    if long_games(rows):
        return _join_oversized_games(rows, per_game_df, ["game_id"], how)
    # Match the partition count, or Spark would reshuffle the plays whenever the other table has more partitions.
    return rows.join(
        _repartition_by_game(per_game_df, _get_partition_count(rows)), "game_id", how
    )


def lookup_join_in_game(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join plays with a table that has at most one row per `game_id` and non-null `key`."""
    keys = ["game_id", key]
    if long_games(rows) or long_games(lookup):
        return _join_oversized_games(rows, lookup, keys, "left")
    # A join would reshuffle both sides on both keys, whereas a window can reuse the partitioning by game.
    unioned_df = union_by_game(
        rows, colocate_games(lookup).withColumn("_offered", lit(True))
    )
    key_window = Window.partitionBy(*keys)
    lookup_columns = {
        name: F.first(name, ignorenulls=True).over(key_window)
        for name in lookup.drop(*keys).columns
    }
    return (
        unioned_df.withColumns(lookup_columns)
        .filter(col("_offered").isNull())
        .drop("_offered")
    )
