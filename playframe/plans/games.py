"""From the team game log, which has a row per team, game and fetch, to tables of games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first

from playframe.functions.dates import parse_game_date
from playframe.functions.games import (
    game_complete,
    game_winner,
    is_home_side,
    season_from_id,
    split_matchup,
)
from playframe.operators.columns import rename_project
from playframe.operators.ranking import get_latest_per_key, get_top_ranked

GAMES_SCHEMA = (
    "date date, home string, away string, winner string, game_id string, season bigint"
)

# Between records of a game that were fetched at the same time, the smallest values in this order win.
TIE_BREAKERS = ("home", "away", "winner", "date", "season")


def get_completed_games(
    game_log: DataFrame, *kept: str, strict: bool = False
) -> DataFrame:
    """One row per finished home-side record, followed by the `kept` columns of the log.

    A game that is listed twice appears twice. A date or season that does not parse is null or, with
    `strict`, fails the job.
    """
    matchup, wl = col("matchup"), col("wl")
    home, _, away = split_matchup(matchup)
    return rename_project(
        game_log.filter(game_complete(wl) & is_home_side(matchup)),
        date=parse_game_date(col("game_date"), strict=strict),
        home=home,
        away=away,
        winner=game_winner(wl, home, away),
        game_id="game_id",
        season=season_from_id(col("season_id"), strict=strict),
        **{name: name for name in kept},
    )


def settled_games(game_log: DataFrame) -> DataFrame:
    """One row per completed game, with `fetched_at`: its newest record, so that corrections count."""
    games = get_completed_games(
        game_log.filter(col("game_id").isNotNull()), "fetched_at"
    )
    return get_latest_per_key(games, ["game_id"], *TIE_BREAKERS)


def last_fetch(game_log: DataFrame) -> DataFrame:
    """The distinct rows, of both sides, from each game's newest fetch."""
    return get_top_ranked(game_log.distinct(), ["game_id"], 1, desc("fetched_at")).drop(
        "place"
    )


def game_calendar(game_log: DataFrame) -> DataFrame:
    """The `date` and `season` of every logged game: each the greatest that any of its rows gives."""
    return game_log.groupBy("game_id").agg(
        F.max(parse_game_date(col("game_date"))).alias("date"),
        F.max(season_from_id(col("season_id"))).alias("season"),
    )


def get_game_seasons(game_log: DataFrame) -> DataFrame:
    """`game_id` and `season` of the games that have a season."""
    return game_calendar(game_log).select("game_id", "season").dropna()


def get_game_dates(game_log: DataFrame) -> DataFrame:
    """`game_id` and `date` of the games that have a date."""
    return game_calendar(game_log).select("game_id", "date").dropna()


def sort_games_newest_first(games: DataFrame) -> DataFrame:
    """Sorted by falling date, with undated games first and ties by game id."""
    return games.orderBy(desc_nulls_first("date"), asc_nulls_last("game_id"))


def latest_games(games: DataFrame, count: int) -> DataFrame:
    """The first `count` rows of `games_newest_first`, found without sorting the whole table."""
    return sort_games_newest_first(games).limit(count)


def filter_league_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """The games in which both sides carry an `abbreviation` of the `teams` table."""
    between_teams = games
    for side in ("home", "away"):
        between_teams = between_teams.join(
            teams.select(col("abbreviation").alias(side)), side, "left_semi"
        )
    return between_teams.select(*games.columns)
