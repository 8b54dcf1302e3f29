"""Team ratings in points, from a ridge regression of game margin on the two teams and home advantage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from playframe.functions.games import (
    game_complete,
    is_away_side,
    is_home_side,
    season_from_id,
)
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ridge import solve_ridge
from playframe.plans.games import last_fetch
from playframe.storage.parquet import materialize

RIDGE_PENALTY = 1.0
_TOLERANCE = 1e-4


def compute_margin_ratings(game_log: DataFrame) -> DataFrame:
    """Return the number of `games` used, the `rating` and the season's `home_edge` for each season and team."""
    matchups = materialize(_aggregate_matchups(game_log))
    team_matchups = matchups.select(
        "season", "games", explode(array("home_id", "away_id")).alias("team_id")
    )
    game_counts = team_matchups.groupBy("season", "team_id").agg(
        F.sum("games").alias("games")
    )
    return game_counts.join(_solve_ratings(matchups), ["season", "team_id"])


def _aggregate_matchups(game_log: DataFrame) -> DataFrame:
    """Return the count and mean margin of valid games for each season, home team and away team."""

    def get_side_result(is_side: Column) -> Column:
        is_valid = is_side & game_complete(col("wl")) & col("pts").isNotNull()
        return F.max(when(is_valid, struct("team_id", "pts", "season_id")))

    matchup = col("matchup")
    return (
        last_fetch(game_log)
        .groupBy("game_id")
        .agg(
            *alias_columns(
                rows=count("*"),
                home=get_side_result(is_home_side(matchup)),
                away=get_side_result(is_away_side(matchup)),
            )
        )
        .filter((col("rows") == 2) & (col("home.team_id") != col("away.team_id")))
        .groupBy(
            *alias_columns(
                season=season_from_id(col("home.season_id")),
                home_id="home.team_id",
                away_id="away.team_id",
            )
        )
        .agg(
            *alias_columns(
                games=count("*"),
                margin=avg(col("home.pts").cast("double") - col("away.pts")),
            )
        )
        .filter(col("season").isNotNull())
    )


def _solve_ratings(matchups: DataFrame) -> DataFrame:
    def build_term(
        team_id: Column | str, factor: float, is_edge: bool = False
    ) -> Column:
        return struct(
            *alias_columns(team_id=team_id, is_edge=lit(is_edge), factor=lit(factor))
        )

    term_structs = array(
        build_term("home_id", 1.0),
        build_term("away_id", -1.0),
        build_term(lit(0), 1.0, is_edge=True),
    )
    terms = matchups.select(
        "*", *alias_columns(weight="games", target="margin"), inline(term_structs)
    )
    matchup_keys = ["season", "home_id", "away_id"]
    coefficient_keys = ["season", "team_id", "is_edge"]
    coefficients = solve_ridge(
        terms, matchup_keys, coefficient_keys, RIDGE_PENALTY, _TOLERANCE
    )
    home_advantage = rename_project(
        coefficients.filter("is_edge"), "season", home_edge="coefficient"
    )
    ratings = rename_project(
        coefficients.filter(~col("is_edge")), "season", "team_id", rating="coefficient"
    )
    return ratings.join(home_advantage, "season")
