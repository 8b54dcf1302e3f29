"""Elo ratings that reset every season and are updated once per day.

Each day's ratings depend on the previous day's, so only seasons can be processed in parallel. Games are first
aggregated to one row per day, team and opponent, so the row count does not grow with the number of games.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, row_number

from playframe.analytics.results import team_games
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.skew import groups_fit_in_task
from playframe.storage.parquet import rebalance_for_write, materialize, write_table

INITIAL_RATING = 1500.0
# Maximum rating change per day.
K_FACTOR = 20
# Rating difference that corresponds to 10:1 odds of winning.
RATING_SCALE = 400

_OUTPUT_COLUMNS = ["season", "team", "date", "games", "rating"]


def compute_elo_ratings(games: DataFrame) -> DataFrame:
    """Return the number of `games` and the end-of-day `rating` for each season, team and date played.

    The daily update is `K_FACTOR` times the mean difference between actual and expected results, with all
    expected results computed from the ratings at the start of the day.
    """
    matchups = materialize(
        team_games(games, "date", "season")
        .groupBy("season", "date", "team", "opponent")
        .agg(*alias_columns(games=count("*"), wins=count_if("won")))
    )
    if groups_fit_in_task(matchups, ["season"]):
        return _compute_elo_by_season(matchups)
    return _compute_elo_by_day(matchups)


def _compute_elo_by_season(matchups: DataFrame) -> DataFrame:
    def compute_season_ratings(season_pdf: pd.DataFrame) -> pd.DataFrame:
        team_ids, team_names = pd.factorize(season_pdf["team"])
        opponent_ids = team_names.get_indexer(season_pdf["opponent"])
        games = season_pdf["games"].to_numpy()
        wins = season_pdf["wins"].to_numpy()
        ratings = np.full(len(team_names), INITIAL_RATING)
        end_of_day_ratings = np.empty(len(season_pdf))
        for _, day_rows in sorted(season_pdf.groupby("date").indices.items()):
            expected = 1 / (
                1
                + 10
                ** (
                    (ratings[opponent_ids[day_rows]] - ratings[team_ids[day_rows]])
                    / RATING_SCALE
                )
            )
            active_teams, active_indices = np.unique(
                team_ids[day_rows], return_inverse=True
            )
            residuals = np.bincount(
                active_indices, wins[day_rows] - games[day_rows] * expected
            )
            ratings[active_teams] += (
                K_FACTOR * residuals / np.bincount(active_indices, games[day_rows])
            )
            end_of_day_ratings[day_rows] = ratings[team_ids[day_rows]]
        per_day = season_pdf.assign(rating=end_of_day_ratings).groupby(
            ["season", "team", "date"], as_index=False
        )
        return per_day.agg(games=("games", "sum"), rating=("rating", "first"))

    schema = "season bigint, team string, date date, games bigint, rating double"
    return matchups.groupBy("season").applyInPandas(compute_season_ratings, schema)


def _compute_elo_by_day(matchups: DataFrame) -> DataFrame:
    """Compute ratings in one distributed step per match day, for leagues whose seasons do not fit in a single task."""
    day_no = row_number().over(Window.partitionBy("season").orderBy("date"))
    days = matchups.select("season", "date").distinct().withColumn("day_no", day_no)
    numbered = rebalance_for_write(matchups.join(days, ["season", "date"]), "day_no")
    matchups = write_table(numbered, None, partition_by=["day_no"])

    ratings = (
        matchups.select("season", "team")
        .distinct()
        .withColumn("rating", lit(INITIAL_RATING))
    )
    expected = 1 / (1 + F.pow(10, (col("opposing") - col("rating")) / RATING_SCALE))
    rating_delta = (
        K_FACTOR * F.sum(col("wins") - col("games") * expected) / F.sum("games")
    )
    history = []
    for current_day in range(1, days.agg(F.max("day_no")).first()[0] + 1):
        updates = (
            matchups.where(col("day_no") == current_day)
            .join(ratings, ["season", "team"])
            .join(
                rename_project(ratings, "season", opponent="team", opposing="rating"),
                ["season", "opponent"],
            )
            .groupBy("season", "team", "date")
            .agg(*alias_columns(games=F.sum("games"), move=rating_delta))
        )
        updated_rating = col("rating") + coalesce("move", lit(0.0))
        state = materialize(
            ratings.join(updates, ["season", "team"], "left").withColumn(
                "rating", updated_rating
            )
        )
        history.append(state.select(*_OUTPUT_COLUMNS).dropna())
        ratings = state.select("season", "team", "rating")
    return reduce(DataFrame.union, history)
