"""Column expressions for the team game log."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, right, split, when

from playframe.functions.text import parse_integer

# Matchup separators: "AAA vs. BBB" is the home team's record, and "BBB @ AAA" the away team's record of the same game.
HOME_MARKER = "vs."
AWAY_MARKER = "@"

FIRST_PLAY_BY_PLAY_SEASON = 1996


class Matchup(NamedTuple):
    team: Column
    separator: Column
    opponent: Column


def split_matchup(matchup: Column) -> Matchup:
    """Split a matchup on single spaces and return the first three tokens. Missing tokens are null."""
    tokens = split(matchup, " ")
    return Matchup(get(tokens, 0), get(tokens, 1), get(tokens, 2))


def is_home_side(matchup: Column) -> Column:
    """Return whether this is the home team's record. Filtering on this counts each game once."""
    return split_matchup(matchup).separator == HOME_MARKER


def is_away_side(matchup: Column) -> Column:
    """Return whether this is the away team's record."""
    return split_matchup(matchup).separator == AWAY_MARKER


def game_complete(wl: Column) -> Column:
    """Return whether the record has a win or loss result."""
    return wl.isin("W", "L")


def game_winner(wl: Column, team: Column, opponent: Column) -> Column:
    """Return the winning team's abbreviation, or null if there is no result."""
    return when(wl == "W", team).when(wl == "L", opponent)


def season_from_id(season_id: Column, *, strict: bool = False) -> Column:
    """Extract the season's start year, which follows the season type digit: `22024` gives 2024."""
    return parse_integer(right(season_id, lit(4)), strict=strict)


def has_play_by_play(season: Column) -> Column:
    """Return whether the API has play-by-play data for this season."""
    return season >= FIRST_PLAY_BY_PLAY_SEASON
