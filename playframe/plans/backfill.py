"""Resumable backfill that publishes the full archive in batches of seasons.

    <path>/games/season=<year>/attempt=<id>/
    <path>/plays/season=<year>/attempt=<id>/
    <path>/set_aside/    plays of unpublished games
    <path>/manifest/     one row per committed season, with the ID of the attempt that wrote it

A season is committed once it appears in the manifest. A partially written season is rewritten under a new
attempt ID, and `games` and `plays` read only the attempts listed in the manifest.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_distinct, floor, lit

from playframe.operators.columns import alias_columns
from playframe.operators.per_game import (
    plan_half_size_partitions,
    join_by_game,
    mark_partition_count,
)
from playframe.operators.skew import Lookup
from playframe.plans.games import GAMES_SCHEMA, get_completed_games
from playframe.plans.plays import PLAYS_SCHEMA, build_typed_plays
from playframe.sources.requests import FIRST_YEAR, LAST_YEAR, build_season_range
from playframe.storage.parquet import (
    append_files,
    rebalance_for_write,
    materialize,
    write_table,
)
from playframe.storage.versions import KeyedTable

SEASONS_PER_STEP = 25
COUNT_COLUMNS = ("game_rows", "games_with_plays", "plays", "points")
_MANIFEST_SCHEMA = (
    "season bigint, game_rows bigint, games_with_plays bigint, plays bigint, points bigint, "
    "attempt string, first_year int, last_year int"
)


def _prepare_plays_for_write(
    actions: DataFrame, participants: DataFrame, game_seasons: DataFrame
) -> DataFrame:
    """Build the plays for the games in `game_seasons`, with their `season`, partitioned for writing.

    To avoid a shuffle, plays are written by the task that builds them. Each task sorts by season and writes one
    file per season, so partitions are half the usual size to leave memory for the sort. Only small feeds, which
    would produce tiny files, and games too large for such a partition are reshuffled by season.
    """

    def build_plays(*feeds: DataFrame) -> DataFrame:
        return join_by_game(build_typed_plays(*feeds), game_seasons)

    num_partitions, oversized_ids = plan_half_size_partitions(actions)
    if not num_partitions:
        return rebalance_for_write(build_plays(actions, participants), "season")
    is_oversized = col("game_id").isin(oversized_ids)
    regular_plays = build_plays(
        mark_partition_count(actions.filter(~is_oversized), num_partitions),
        participants.filter(~is_oversized),
    )
    if not oversized_ids:
        return regular_plays
    return regular_plays.union(
        rebalance_for_write(
            build_plays(
                actions.filter(is_oversized), participants.filter(is_oversized)
            ),
            "season",
        )
    )


class SeasonArchive:
    """Published games and plays for an inclusive range of seasons."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        first_year: int = FIRST_YEAR,
        last_year: int = LAST_YEAR,
    ):
        self._spark = spark
        self._path = path
        self._years = (first_year, last_year)
        self.manifest = KeyedTable(
            spark, f"{path}/manifest", _MANIFEST_SCHEMA, ["season"]
        )
        self.set_aside = KeyedTable(
            spark, f"{path}/set_aside", PLAYS_SCHEMA, ["game_id"]
        )

    def games(self) -> DataFrame:
        """Return the games of all committed seasons."""
        return self._finished(self._read("games", GAMES_SCHEMA))

    def plays(self) -> DataFrame:
        """Return the plays of all committed seasons, with their `season`."""
        return self._finished(self._read("plays", f"{PLAYS_SCHEMA}, season bigint"))

    def publish(
        self,
        game_log: DataFrame,
        actions: DataFrame,
        participants: DataFrame,
        seasons_per_step: int = SEASONS_PER_STEP,
    ) -> list[int]:
        """Write all pending seasons and return their years.

        The feeds are read once and staged in scratch storage, partitioned by step. Smaller steps therefore need
        no extra reads, lose less work on interruption, and write larger files. If a game is listed in several
        seasons, its plays are written to the latest one.
        """
        pending = self._pending_seasons()
        if not pending and self.set_aside.exists():
            return []
        games = materialize(
            get_completed_games(game_log)
            .filter(col("season").between(*self._years))
            .distinct()
        )
        season_lookup = Lookup.of(
            games.groupBy("game_id").agg(F.max("season").alias("season"))
        )
        pending_index = (
            array_position(lit(pending).cast("array<bigint>"), col("season")) - 1
        )

        def stage_feed(feed: DataFrame) -> DataFrame:
            """Stage a feed partitioned by `step` (null for unpublished games), skipping committed seasons."""
            with_season = season_lookup.join(
                feed, ["game_id"], "left", spread_by=["seq"]
            ).filter(~pending_index.eqNullSafe(-1))
            with_step = with_season.withColumn(
                "step", floor(pending_index / seasons_per_step)
            ).drop("season")
            return write_table(with_step, None, partition_by=["step"])

        staged_feeds = stage_feed(actions), stage_feed(participants)

        def get_step_feeds(step: int | None) -> list[DataFrame]:
            return [
                feed.filter(col("step").eqNullSafe(step)).drop("step")
                for feed in staged_feeds
            ]

        for step, start in enumerate(range(0, len(pending), seasons_per_step)):
            self._publish_step(
                pending[start : start + seasons_per_step],
                games,
                season_lookup.table,
                get_step_feeds(step),
            )
        self.set_aside.replace(build_typed_plays(*get_step_feeds(None)))
        return pending

    def _pending_seasons(self) -> list[int]:
        # Safe to collect: the manifest has at most one row per year in the range.
        committed = self.manifest.read().collect()
        if any((row.first_year, row.last_year) != self._years for row in committed):
            raise ValueError(f"{self._path} was begun for another range of seasons")
        first_year, last_year = self._years
        return sorted(
            set(range(first_year, last_year + 1)) - {row.season for row in committed}
        )

    def _publish_step(
        self,
        seasons: list[int],
        games: DataFrame,
        game_seasons: DataFrame,
        feeds: list[DataFrame],
    ) -> None:
        attempt_id = uuid.uuid4().hex
        in_step = col("season").isin(seasons)
        written_games = self._write(
            "games", rebalance_for_write(games.filter(in_step), "season"), attempt_id
        )
        written_plays = self._write(
            "plays",
            _prepare_plays_for_write(*feeds, game_seasons.filter(in_step)),
            attempt_id,
        )

        play_counts = alias_columns(
            games_with_plays=count_distinct("game_id"),
            plays=count("*"),
            points=F.sum("points"),
        )
        first_year, last_year = self._years
        manifest_entries = (
            build_season_range(self._spark, first_year, last_year)
            .filter(in_step)
            .join(
                written_games.groupBy("season").agg(count("*").alias("game_rows")),
                "season",
                "left",
            )
            .join(written_plays.groupBy("season").agg(*play_counts), "season", "left")
            .fillna(0)
            .select(
                "*",
                *alias_columns(
                    attempt=lit(attempt_id),
                    first_year=lit(first_year),
                    last_year=lit(last_year),
                ),
            )
        )
        self.manifest.replace(self.manifest.read().unionByName(manifest_entries))

    def _write(self, table_name: str, df: DataFrame, attempt_id: str) -> DataFrame:
        with_attempt = df.withColumn("attempt", lit(attempt_id))
        append_files(
            with_attempt,
            f"{self._path}/{table_name}",
            partition_by=["season", "attempt"],
        )
        return self._read(table_name, df.schema.toDDL()).filter(
            col("attempt") == attempt_id
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(f"{schema}, attempt string").parquet(
            f"{self._path}/{table_name}"
        )

    def _finished(self, df: DataFrame) -> DataFrame:
        committed_attempts = {row.attempt for row in self.manifest.read().collect()}
        return df.filter(col("attempt").isin(committed_attempts)).drop("attempt")
