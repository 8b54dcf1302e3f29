"""Jobs for inspecting the transformation rules of the games table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playframe.functions import dates
from playframe.functions import games as formulas
from playframe.plans import games
from playframe.rules.effects import build_value_mapping
from playframe.sources.tables import read_table


def _read_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_log")


def home_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the game log to home team rows."""
    return _read_game_log(spark, data_dir).filter(formulas.is_home_side(col("matchup")))


def game_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the game log to rows that have a result."""
    return _read_game_log(spark, data_dir).filter(formulas.game_complete(col("wl")))


def has_play_by_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter completed games to seasons that have play-by-play data."""
    return games.get_completed_games(_read_game_log(spark, data_dir)).filter(
        formulas.has_play_by_play(col("season"))
    )


def split_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the three fields parsed from each distinct matchup."""
    return build_value_mapping(
        _read_game_log(spark, data_dir),
        "matchup",
        **formulas.split_matchup(col("matchup"))._asdict()
    )


def game_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the winner derived from each distinct matchup and result."""
    team, _, opponent = formulas.split_matchup(col("matchup"))
    return build_value_mapping(
        _read_game_log(spark, data_dir),
        "matchup",
        "wl",
        winner=formulas.game_winner(col("wl"), team, opponent),
    )


def season_from_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the season parsed from each distinct season id."""
    return build_value_mapping(
        _read_game_log(spark, data_dir),
        "season_id",
        season=formulas.season_from_id(col("season_id")),
    )


def parse_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each distinct raw game date is parsed."""
    return build_value_mapping(
        _read_game_log(spark, data_dir),
        "game_date",
        date=dates.parse_game_date(col("game_date")),
    )


def games_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest result for each completed game, sorted from newest to oldest."""
    return games.sort_games_newest_first(
        games.settled_games(_read_game_log(spark, data_dir))
    )


def latest_games(spark: SparkSession, data_dir: str, *, count: int = 30) -> DataFrame:
    """List the most recent completed games. Games without a parsable date cannot be ranked and are excluded."""
    return games.latest_games(
        games.settled_games(_read_game_log(spark, data_dir)).dropna(subset=["date"]),
        count,
    )
