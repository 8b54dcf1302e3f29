"""Tests comparing approximate aggregates with exact results."""

import math

import pandas as pd
import pytest

from playframe.analytics.activity import active_players
from playframe.analytics.jobs import (
    approx_active_players,
    approx_shot_distance_quantiles,
)
from tests.support import get_reference_rows, collect_tuples


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_stay_within_tolerance_after_merging_overlapping_sketches(
    spark, data_dir, tmp_path
):
    exact_rows = (
        row.values() for row in get_reference_rows(data_dir, "active_players")
    )
    expected = [
        (team, season, *(pytest.approx(n, rel=0.02) for n in counts))
        for team, season, *counts in exact_rows
    ]
    assert (
        collect_tuples(
            approx_active_players(spark, data_dir, output=f"{tmp_path}/sketches")
        )
        == expected
    )
    sketches = spark.read.parquet(f"{tmp_path}/sketches")
    assert collect_tuples(active_players(sketches.union(sketches))) == expected


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    shots = pd.DataFrame(get_reference_rows(data_dir, "shots")).dropna(
        subset=["team_id", "x_legacy", "y_legacy"]
    )
    distances = shots.groupby(["team_id", "made"]).distance.apply(sorted)
    actual = approx_shot_distance_quantiles(spark, data_dir).collect()
    assert len(actual) == len(distances)
    for team_id, made, count, *estimates in actual:
        sorted_distances = distances[team_id, made]
        assert count == len(sorted_distances)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.9), estimates):
            low = math.floor((quantile - 0.01) * count)
            high = min(math.ceil((quantile + 0.01) * count), count - 1)
            assert (
                sorted_distances[max(low - 1, 0)] - 1e-9
                <= estimate
                <= sorted_distances[high] + 1e-9
            )
