"""Models for shot make probability and for in-game and pre-game home win probability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    stack,
    unix_date,
    when,
)

from playframe.analytics.scoring import compute_score_margins
from playframe.analytics.shots import get_field_goal_attempts
from playframe.functions.numbers import or_zero
from playframe.functions.plays import clock_seconds
from playframe.models.logistic import FitResult, fit_and_score
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import previous_non_null
from playframe.operators.per_game import build_game_ordering, join_by_game
from playframe.storage.parquet import materialize

# Knots, in feet, of the linear spline on shot distance.
_DISTANCE_KNOTS = (4, 10, 22)

_REGULATION_PERIODS = 4
_PERIOD_MINUTES = 12

# Lookback windows for team form, covering about one, two and four seasons.
_FORM_WINDOW_DAYS = (200, 600, 1500)
# A prior of this many games at a 50% win rate shrinks form towards zero for teams with little history.
_FORM_PRIOR_GAMES = 10


def build_shot_features() -> dict[str, Column]:
    """Build the shot features: a linear spline on distance and a three-point indicator."""
    distance = col("distance")
    return {
        **{
            f"beyond_{feet}_feet": greatest(distance - feet, lit(0)) / 10
            for feet in (0, *_DISTANCE_KNOTS)
        },
        "three": col("shot_value").eqNullSafe(3).cast("double"),
    }


def fit_shot_make_model(
    timeline: DataFrame, seasons: DataFrame, output: str | None = None
) -> FitResult:
    """Fit a model that predicts `made` for shots that have both coordinates and a season."""
    shots = get_field_goal_attempts(timeline).dropna(subset=["x_legacy", "y_legacy"])
    examples = join_by_game(
        shots.select("game_id", "seq", "made", "distance", "shot_value"), seasons
    )
    return fit_and_score(examples, "made", build_shot_features(), output)


def _minutes_remaining() -> Column:
    """Return the minutes left in regulation or the current overtime, imputing the midpoint for a null period or clock."""
    period = coalesce(col("period").cast("double"), lit((1 + _REGULATION_PERIODS) / 2))
    clock_minutes = coalesce(clock_seconds(col("clock")) / 60, lit(_PERIOD_MINUTES / 2))
    remaining_periods = least(
        greatest(_REGULATION_PERIODS - period, lit(0)), lit(_REGULATION_PERIODS)
    )
    return remaining_periods * _PERIOD_MINUTES + least(
        clock_minutes, lit(_PERIOD_MINUTES)
    )


def build_game_state_features() -> dict[str, Column]:
    """Build features from `margin` and `minutes_to_play`. The margin behaves like a random walk, hence the square root."""
    time_scale = sqrt(col("minutes_to_play") + 0.25)
    return {"lead": col("margin") / time_scale, "home_edge_left": time_scale / 10}


def fit_win_probability_model(
    timeline: DataFrame, seasons: DataFrame, output: str | None = None
) -> FitResult:
    """Fit a model that predicts `home_won` at each action with a known margin, in games with a season and a winner."""
    states = rename_project(
        compute_score_margins(timeline),
        "game_id",
        "seq",
        "margin",
        minutes_to_play=_minutes_remaining(),
    )
    with_final_margin = build_game_ordering(states).overall(
        states, final_margin=max_by("margin", "seq")
    )
    labelled_states = with_final_margin.filter(col("final_margin") != 0).withColumn(
        "home_won", col("final_margin") > 0
    )
    return fit_and_score(
        join_by_game(labelled_states, seasons),
        "home_won",
        build_game_state_features(),
        output,
        rising_in=["lead"],
    )


def compute_excitement_index(scored: DataFrame) -> DataFrame:
    """Return each game's total and largest win probability swing, and the winner's minimum win probability.

    `scored` is the scored DataFrame from `fit_win_probability_model`.
    """
    probability = col("probability")
    swing = or_zero(F.abs(probability - col("previous")))
    winner_probability = when(col("home_won"), probability).otherwise(1 - probability)
    aggregations = alias_columns(
        total_swing=F.sum(swing),
        largest_swing=F.max(swing),
        winners_low=F.min(winner_probability),
    )
    return (
        build_game_ordering(scored)
        .scan(scored, previous=previous_non_null(probability))
        .groupBy("game_id", "season")
        .agg(*aggregations)
    )


def _compute_daily_form(games: DataFrame) -> DataFrame:
    """Compute `form` per team and game date: net wins per game over each lookback window, excluding that date."""
    home_result = when(col("home_won"), 1).otherwise(-1)
    team_results = games.select(
        "date",
        stack(lit(2), "home", home_result, "away", -home_result).alias(
            "team", "result"
        ),
    )
    # Aggregating by day bounds each team's window partition to one row per calendar date.
    daily_results = team_results.groupBy("team", "date").agg(
        *alias_columns(net=F.sum("result"), games=count("*"))
    )
    team_window = Window.partitionBy("team").orderBy(unix_date("date"))
    lookback_windows = (
        team_window.rangeBetween(-days, -1) for days in _FORM_WINDOW_DAYS
    )
    form = (
        or_zero(
            F.sum("net").over(window)
            / (F.sum("games").over(window) + _FORM_PRIOR_GAMES)
        )
        for window in lookback_windows
    )
    return daily_results.select("team", "date", array(*form).alias("form"))


def fit_game_outcome_model(games: DataFrame, output: str | None = None) -> FitResult:
    """Fit a model that predicts `home_won` for completed games from both teams' results on strictly earlier dates."""
    valid_games = games.dropna(subset=["date", "season", "away"])
    examples = materialize(
        valid_games.withColumn("home_won", col("winner") == col("home"))
    )
    form = _compute_daily_form(examples)
    for side in ("home", "away"):
        examples = examples.join(
            form.withColumnsRenamed({"team": side, "form": f"{side}_form"}),
            [side, "date"],
        )
    features = {
        f"form_gap_{days}": col("home_form")[i] - col("away_form")[i]
        for i, days in enumerate(_FORM_WINDOW_DAYS)
    }
    return fit_and_score(examples, "home_won", features, output)
