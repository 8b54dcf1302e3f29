"""Dimension tables built from the static team and player lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    sort_array,
)

from playframe.functions.games import split_matchup
from playframe.functions.numbers import or_zero
from playframe.operators.columns import rename_project
from playframe.sources.tables import Records, load_records


def build_team_dimension(teams: Records, game_log: DataFrame) -> DataFrame:
    """Return each team with its game count and alternate team codes from the game log."""
    teams_df = load_records(
        game_log.sparkSession, teams, "team_list"
    ).withColumnRenamed("id", "team_id")
    game_counts = game_log.groupBy("team_id").agg(
        count_distinct("game_id").alias("games")
    )
    distinct_codes = rename_project(
        game_log, "team_id", code=split_matchup(col("matchup")).team
    ).distinct()
    codes_by_team = distinct_codes.groupBy("team_id").agg(
        collect_list("code").alias("codes")
    )
    other_codes = array_except(
        coalesce("codes", array()), array("abbreviation", lit(""))
    )
    return rename_project(
        teams_df.join(game_counts, "team_id", "left").join(
            codes_by_team, "team_id", "left"
        ),
        *teams_df.columns,
        logged_games=or_zero("games"),
        other_codes=sort_array(other_codes),
    )


def build_player_dimension(players: Records, player_records: DataFrame) -> DataFrame:
    """Return each player with the fetch time of their latest archived profile."""
    players_df = load_records(player_records.sparkSession, players, "player_list")
    latest_fetches = player_records.groupBy(col("person_id").alias("player_id")).agg(
        F.max("fetched_at").alias("profile_fetched_at")
    )
    return players_df.withColumnRenamed("id", "player_id").join(
        latest_fetches, "player_id", "left"
    )
