"""Tests for player stat forecasts: data leakage and accuracy on the held-out season."""

from datetime import date, timedelta

import numpy as np
import pandas as pd

from playframe.catalog import JOBS
from playframe.models.forecasts import FORECAST_STATS, player_game_forecast
from playframe.operators.skew import MAX_GROUP_ROWS
from tests.support import get_reference_rows, settings

KEY_COLUMNS = ["game_id", "player_id", "stat"]


def run_forecasts(spark, stats: np.ndarray, games: range = range(60)) -> pd.Series:
    """Forecast stats for six players at two games per day, with games 40-59 forming the second season."""
    box_scores = [
        (game, player, *stats[game, player].tolist())
        for game in games
        for player in range(6)
    ]
    calendar = [
        (game, date(2020, 12, 20) + timedelta(game // 2), 2020 + game // 40)
        for game in games
    ]
    fit = player_game_forecast(
        spark.createDataFrame(box_scores, ["game_id", "player_id", *FORECAST_STATS]),
        spark.createDataFrame(calendar, ["game_id", "date", "season"]),
    )
    return (
        fit.scored.select(*KEY_COLUMNS, "forecast")
        .toPandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
        .forecast
    )


def test_forecast_uses_only_data_from_earlier_dates(spark):
    stats = np.random.default_rng(1).poisson(np.arange(1, 19).reshape(6, 3), (60, 6, 3))
    before = run_forecasts(spark, stats)
    stats[50:] += 30
    with settings(spark, {MAX_GROUP_ROWS: 5}):
        after = run_forecasts(spark, stats)
    assert (
        np.allclose(before.loc[:51], after.loc[:51])
        and not np.isclose(before.loc[52:], after.loc[52:]).any()
    )
    assert (before.loc[0] > 0).all()
    assert (run_forecasts(spark, stats, games=range(40, 60)) == 0).all()


def test_forecasts_beat_training_mean_on_held_out_season(spark, sample_dir, tmp_path):
    scored = JOBS["player_game_forecast"](
        spark, sample_dir, output=str(tmp_path)
    ).toPandas()
    box_scores = pd.DataFrame(get_reference_rows(sample_dir, "player_box_scores")).melt(
        KEY_COLUMNS[:2], FORECAST_STATS, "stat", "actual"
    )
    assert (
        len(scored.merge(box_scores, validate="1:1"))
        == len(scored)
        > 0.95 * len(box_scores)
    )
    report = {
        row.stat: row for row in spark.read.parquet(f"{tmp_path}/report").collect()
    }
    for stat, rows in scored.groupby("stat"):
        test_rows = rows[rows.held_out]
        train_mean = rows.actual[~rows.held_out].mean()
        errors = ((test_rows.forecast - test_rows.actual) ** 2).mean(), (
            (train_mean - test_rows.actual) ** 2
        ).mean()
        assert errors[0] < 0.85 * errors[1]
        assert np.allclose(
            errors, (report[stat].squared_error, report[stat].baseline_squared_error)
        )
    assert spark.read.parquet(f"{tmp_path}/model").count() == len(FORECAST_STATS)
