"""Base DataFrames for analyzing the archived feeds in a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playframe.plans.games import (
    game_calendar,
    get_game_dates,
    get_game_seasons,
    settled_games,
)
from playframe.plans.players import get_latest_records, build_player_profiles
from playframe.plans.timeline import attach_participants, build_timeline
from playframe.sources.tables import read_table


@dataclass(frozen=True)
class Archive:
    """Lazily evaluated DataFrames over the archive. Spark reads only the columns the final result needs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def timeline(self) -> DataFrame:
        """Cleaned, deduplicated actions with scores and points."""
        return build_timeline(self.table("play_actions"))

    @property
    def participants(self) -> DataFrame:
        """The raw participant feed."""
        return self.table("play_participants")

    @cached_property
    def events(self) -> DataFrame:
        """The timeline joined with each action's players."""
        return attach_participants(self.timeline, self.participants)

    @property
    def games(self) -> DataFrame:
        """The latest result for each completed game."""
        return settled_games(self.table("game_log"))

    @property
    def calendar(self) -> DataFrame:
        """The date and season of each game in the game log. Either may be null."""
        return game_calendar(self.table("game_log"))

    @property
    def seasons(self) -> DataFrame:
        """The season of each game, excluding nulls."""
        return get_game_seasons(self.table("game_log"))

    @property
    def dates(self) -> DataFrame:
        """The date of each game, excluding nulls."""
        return get_game_dates(self.table("game_log"))

    @property
    def records(self) -> DataFrame:
        """The latest raw record for each player."""
        return get_latest_records(self.table("player_records"))

    @property
    def profiles(self) -> DataFrame:
        """The typed profile for each player."""
        return build_player_profiles(self.records)
