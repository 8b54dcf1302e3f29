"""Forecast a player's per-game stats from their games on earlier dates.

Each stat has its own linear regression on the player's averages over three windows: the career, the season and the
last ten game days. Small-sample averages are noisy, so each is multiplied by a shrinkage factor, n/(n+k), which is
also included as a feature. This lets the regression learn the prior that short histories are shrunk towards.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    year,
)

from playframe.functions.numbers import or_zero, sum_columns
from playframe.models.logistic import FitResult
from playframe.operators.columns import alias_columns
from playframe.operators.ordered import Ordering, running_count, running_sum
from playframe.operators.skew import salted_join
from playframe.storage.folders import new_scratch_path
from playframe.storage.parquet import materialize, materialize_measured, write_table

FORECAST_STATS = ("points", "rebounds", "assists")
MODEL_SCHEMA = "stat string, weights array<double>, training_mean double"

_RECENT_DAYS = 10
# The k in n/(n+k): the number of games at which the shrinkage factor is 0.5.
_SHRINKAGE_PRIOR_GAMES = 2
_RIDGE_PENALTY = 1.0
_TOTAL_COLUMNS = ("games", *FORECAST_STATS)
_SPANS = ("career", "season", "recent")
_PLAYER_DAY_KEYS = ["player_id", "date", "season"]
_NUM_FEATURES = 1 + 2 * len(_SPANS)


def _compute_prior_totals(boxes: DataFrame) -> DataFrame:
    """Compute each window's totals (e.g. `career_points`) per player and game day, excluding the current day."""
    year_block = year("date")
    daily_totals = materialize(
        boxes.groupBy(*_PLAYER_DAY_KEYS).agg(
            count("*").alias("games"), *sum_columns(*FORECAST_STATS)
        )
    )

    def add_prior_totals(ordering: Ordering, df: DataFrame, span: str) -> DataFrame:
        cumulative = ordering.scan(
            df, **{f"{span}_{name}": running_sum(name) for name in _TOTAL_COLUMNS}
        )
        return cumulative.withColumns(
            {
                f"{span}_{name}": col(f"{span}_{name}") - col(name)
                for name in _TOTAL_COLUMNS
            }
        )

    career_order = Ordering(["player_id"], ["date"], year_block).fitted(daily_totals)
    career_days = career_order.scan(
        daily_totals.groupBy("player_id", "date").agg(*sum_columns(*_TOTAL_COLUMNS)),
        day_no=running_count(),
    )
    for name in _TOTAL_COLUMNS:
        career_days = career_order.trailing_sum(
            career_days, col(name), _RECENT_DAYS, "day_no", f"recent_{name}"
        )
    season_totals = add_prior_totals(
        Ordering(["player_id", "season"], ["date"], career_order.block),
        daily_totals,
        "season",
    )
    return season_totals.drop(*_TOTAL_COLUMNS).join(
        add_prior_totals(career_order, career_days, "career").drop(*_TOTAL_COLUMNS),
        ["player_id", "date"],
    )


def _build_features(stat: str) -> Column:
    weights = {
        span: 1 / (col(f"{span}_games") + _SHRINKAGE_PRIOR_GAMES) for span in _SPANS
    }
    shrunk_features = (
        col(f"{span}_{name}") * weight
        for span, weight in weights.items()
        for name in (stat, "games")
    )
    return array(lit(1.0), *shrunk_features)


def _fit_ridge_regression(train_df: DataFrame) -> DataFrame:
    """Fit a ridge regression per stat using the normal equations, which need only one aggregation pass."""
    terms = [*(col("features")[i] for i in range(_NUM_FEATURES)), col("actual")]
    cross_products = array(
        *(F.sum(left * right) for left in terms[:-1] for right in terms)
    )
    model_rows = []
    for stat, product_sums, mean in (
        train_df.groupBy("stat").agg(cross_products, avg("actual")).collect()
    ):
        equations = np.reshape(product_sums, (_NUM_FEATURES, -1))
        weights = np.linalg.solve(
            equations[:, :-1] + _RIDGE_PENALTY * np.eye(_NUM_FEATURES), equations[:, -1]
        )
        model_rows.append((stat, weights.tolist(), mean))
    return train_df.sparkSession.createDataFrame(model_rows, MODEL_SCHEMA).coalesce(1)


def player_game_forecast(
    boxes: DataFrame, calendar: DataFrame, output: str | None = None
) -> FitResult:
    """Train on all but the latest season and return `actual` and `forecast` per dated game, player and `stat`.

    The model is saved to `<output>/model` and scoring uses the saved copy. Holdout metrics are written to
    `<output>/report`, along with a baseline that predicts the training mean. Forecasts are 0 without training rows.
    """
    output = output or new_scratch_path(boxes.sparkSession, "model")
    dated_boxes = boxes.select("game_id", "player_id", *FORECAST_STATS).join(
        calendar.dropna(), "game_id"
    )
    dated_boxes, metrics = materialize_measured(
        dated_boxes, last_season=F.max("season")
    )
    stat_structs = (
        struct(
            *alias_columns(stat=lit(stat), actual=stat, features=_build_features(stat))
        )
        for stat in FORECAST_STATS
    )
    held_out = (col("season") == metrics["last_season"]).alias("held_out")
    with_history = salted_join(
        dated_boxes,
        _compute_prior_totals(dated_boxes),
        _PLAYER_DAY_KEYS,
        spread_by=["game_id"],
    )
    examples = materialize(
        with_history.select(
            "game_id", "player_id", held_out, inline(array(*stat_structs))
        )
    )
    model = write_table(
        _fit_ridge_regression(examples.filter(~col("held_out"))), f"{output}/model"
    )
    prediction = sum(
        col("weights")[i] * col("features")[i] for i in range(_NUM_FEATURES)
    )
    # The model has one row per stat, so it is safe to broadcast.
    scored = examples.join(broadcast(model), "stat", "left").withColumn(
        "forecast", greatest(prediction, lit(0.0))
    )
    error_metrics = alias_columns(
        held_out_rows=count("*"),
        squared_error=avg((col("forecast") - col("actual")) ** 2),
        baseline_squared_error=avg((or_zero("training_mean") - col("actual")) ** 2),
    )
    return FitResult(
        scored,
        write_table(
            scored.filter("held_out").groupBy("stat").agg(*error_metrics),
            f"{output}/report",
        ),
    )
