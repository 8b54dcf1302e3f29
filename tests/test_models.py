"""Tests for the ML models: row coverage, data leakage and performance on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, explode, lit, size, when

from playframe.analytics.roles import ROLES
from playframe.models import jobs
from playframe.models.embeddings import train_player_embeddings
from playframe.models.logistic import fit_and_score, load_probability_expr
from playframe.models.predictions import (
    fit_game_outcome_model,
    build_game_state_features,
)
from playframe.models.styles import cluster_player_archetypes
from playframe.plans.archive import Archive
from tests.support import get_reference_rows, collect_tuples


def get_reference_pdf(data_dir: str, name: str) -> pd.DataFrame:
    return pd.DataFrame(get_reference_rows(data_dir, name))


def log_loss(happened, predicted) -> float:
    return -np.mean(np.log(np.where(happened, predicted, 1 - predicted)))


def squared_error(happened, predicted) -> float:
    return np.mean((happened - predicted) ** 2)


def check_holdout_gain(
    spark, scored_pdf: pd.DataFrame, label_col: str, loss_fn, output_dir
) -> float:
    """Verify the holdout losses in the written report and return the relative improvement over the baseline."""
    test_pdf = scored_pdf[scored_pdf.held_out]
    base_rate = scored_pdf[~scored_pdf.held_out][label_col].mean()
    model_loss = loss_fn(test_pdf[label_col], test_pdf.iloc[:, -1])
    baseline_loss = loss_fn(test_pdf[label_col], base_rate)
    report = spark.read.parquet(f"{output_dir}/report").first()
    assert (
        report[loss_fn.__name__],
        report[f"baseline_{loss_fn.__name__}"],
    ) == pytest.approx((model_loss, baseline_loss))
    return 1 - model_loss / baseline_loss


def assert_all_rows_scored(
    scored_pdf: pd.DataFrame, expected_pdf: pd.DataFrame
) -> None:
    expected_pdf = expected_pdf.assign(
        held_out=expected_pdf.season == expected_pdf.season.max()
    )
    input_cols = list(scored_pdf.columns[:-1])
    assert sorted(scored_pdf[input_cols].itertuples(index=False)) == sorted(
        expected_pdf[input_cols].itertuples(index=False)
    )
    assert scored_pdf.iloc[:, -1].between(0, 1, inclusive="neither").all()


def test_shot_model_beats_baseline(spark, sample_dir, tmp_path):
    scored_pdf = jobs.shot_make_model(
        spark, sample_dir, output=str(tmp_path)
    ).toPandas()
    assert_all_rows_scored(
        scored_pdf,
        get_reference_pdf(sample_dir, "shots").dropna(
            subset=["x_legacy", "y_legacy", "season"]
        ),
    )
    assert check_holdout_gain(spark, scored_pdf, "made", log_loss, tmp_path) > 0.03


def test_win_probability_beats_baseline_and_is_monotonic_in_margin(
    spark, sample_dir, tmp_path
):
    scored_pdf = jobs.win_probability(
        spark, sample_dir, output=str(tmp_path)
    ).toPandas()
    games_pdf = get_reference_pdf(sample_dir, "game_calendar").merge(
        get_reference_pdf(sample_dir, "game_flow")
    )
    states_pdf = get_reference_pdf(sample_dir, "timeline").merge(games_pdf)
    states_pdf = states_pdf.assign(
        margin=states_pdf.home - states_pdf.away, home_won=states_pdf.final_margin > 0
    )
    assert_all_rows_scored(
        scored_pdf,
        states_pdf[states_pdf.final_margin != 0].dropna(subset=["margin", "season"]),
    )
    assert (
        check_holdout_gain(spark, scored_pdf, "home_won", squared_error, tmp_path)
        > 0.15
    )

    grid_df = (
        spark.range(-30, 31)
        .toDF("margin")
        .withColumn("minutes_to_play", explode(lit([0.0, 5.0, 48.0])))
    )
    curves_pdf = grid_df.withColumn(
        "p", load_probability_expr(f"{tmp_path}/model", build_game_state_features())
    ).toPandas()
    assert (
        curves_pdf.sort_values("margin")
        .groupby("minutes_to_play")
        .p.is_monotonic_increasing.all()
    )


def test_game_excitement_sums_win_probability_swings(spark, messy_dir):
    win_prob_pdf = (
        jobs.win_probability(spark, messy_dir)
        .toPandas()
        .sort_values(["game_id", "seq"])
    )
    win_prob_pdf["swing"] = (
        win_prob_pdf.groupby("game_id").p_home.diff().abs().fillna(0)
    )
    win_prob_pdf["winner"] = win_prob_pdf.p_home.where(
        win_prob_pdf.home_won, 1 - win_prob_pdf.p_home
    )
    expected_pdf = win_prob_pdf.groupby("game_id").agg(
        {"swing": ["sum", "max"], "winner": "min"}
    )
    assert np.allclose(
        [row[2:] for row in collect_tuples(jobs.game_excitement(spark, messy_dir))],
        expected_pdf,
        atol=1e-4,
    )


def test_outcome_model_beats_baseline_without_same_day_or_future_leakage(
    spark, sample_dir, tmp_path
):
    scored_pdf = jobs.game_outcome_model(
        spark, sample_dir, output=str(tmp_path)
    ).toPandas()
    games_pdf = get_reference_pdf(sample_dir, "settled_games").dropna(
        subset=["date", "season", "away"]
    )
    assert_all_rows_scored(
        scored_pdf, games_pdf.assign(home_won=games_pdf.winner == games_pdf.home)
    )
    assert check_holdout_gain(spark, scored_pdf, "home_won", log_loss, tmp_path) > 0.02

    last_season_pdf = games_pdf[games_pdf.season == games_pdf.season.max()]
    cutoff = sorted(last_season_pdf.date)[len(last_season_pdf) // 2]
    perturbed_winner = when(col("date") >= cutoff, col("away")).otherwise(col("winner"))
    rescored_df = fit_game_outcome_model(
        Archive(spark, sample_dir).games.withColumn("winner", perturbed_winner)
    ).scored
    merged_pdf = scored_pdf.merge(
        rescored_df.select("game_id", "date", "probability").toPandas()
    )
    assert np.allclose(
        merged_pdf[merged_pdf.date <= cutoff].p_home,
        merged_pdf[merged_pdf.date <= cutoff].probability,
        rtol=0,
        atol=1e-9,
    )
    assert not np.allclose(merged_pdf.p_home, merged_pdf.probability)


def test_models_handle_malformed_rows(spark, messy_dir):
    for job in (jobs.shot_make_model, jobs.win_probability, jobs.game_outcome_model):
        probabilities = job(spark, messy_dir).toPandas().iloc[:, -1]
        assert len(probabilities) > 20
        assert probabilities.between(0, 1, inclusive="neither").all()


def predict_probabilities(spark, rows, **options) -> list[float]:
    examples_df = spark.createDataFrame(rows, "season long, x double, won boolean")
    fit_result = fit_and_score(examples_df, "won", {"x": col("x")}, **options)
    return [
        row[-1]
        for row in collect_tuples(fit_result.scored, "season", "x", "probability")
    ]


def test_empty_training_set_predicts_one_half(spark):
    assert predict_probabilities(spark, [(1, 0.0, True), (1, 1.0, False)]) == [0.5, 0.5]


def test_single_class_training_set_keeps_probability_below_one(spark):
    assert all(
        0.9 < p < 1
        for p in predict_probabilities(
            spark, [(1, 0.0, True), (1, 1.0, True), (2, 0.0, False)]
        )
    )


def test_monotonic_constraint_prevents_decreasing_probability(spark):
    decreasing_rows = [(1, 0.0, True), (1, 1.0, False), (2, 2.0, False)]
    assert predict_probabilities(
        spark, decreasing_rows, rising_in=["x"]
    ) == pytest.approx([0.5] * 3)


def build_role_matrix(data_dir: str) -> pd.DataFrame:
    roles_pdf = get_reference_pdf(data_dir, "player_event_roles")
    counts = pd.crosstab(roles_pdf.player_id, roles_pdf.role).reindex(
        columns=ROLES, fill_value=0
    )
    return counts[counts.sum(axis=1) >= 50]


def test_similar_players_are_nearest_by_cosine_similarity(spark, sample_dir):
    counts = build_role_matrix(sample_dir)
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    exact_similarity = (
        unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    ).rename_axis(columns="neighbour_id")
    actual_pdf = (
        jobs.similar_players(spark, sample_dir)
        .toPandas()
        .set_index(["player_id", "neighbour_id"])
    )
    assert len(actual_pdf) == 5 * len(counts)
    assert np.allclose(
        actual_pdf.similarity, exact_similarity.stack()[actual_pdf.index]
    )
    assert (
        exact_similarity.rank(axis=1, method="min", ascending=False).stack()[
            actual_pdf.index
        ]
        <= 5
    ).mean() > 0.98


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_archetype_cost_is_close_to_best_kmeans_restart(spark, sample_dir, tmp_path):
    counts = build_role_matrix(sample_dir)
    shares = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    actual_pdf = (
        jobs.player_archetypes(spark, sample_dir, output=f"{tmp_path}/centres")
        .orderBy("player_id")
        .toPandas()
    )
    centroids = np.array(
        [shares[actual_pdf.cluster == label].mean(axis=0) for label in range(5)]
    )
    assert actual_pdf.mentions.tolist() == counts.sum(axis=1).tolist()
    assert np.allclose(
        spark.read.parquet(f"{tmp_path}/centres")
        .orderBy("cluster")
        .select(ROLES)
        .collect(),
        centroids,
    )
    assert np.allclose(
        actual_pdf.distance,
        np.linalg.norm(shares - centroids[actual_pdf.cluster], axis=1),
    )
    assert (
        squared_distances(shares, centroids).argmin(axis=1) == actual_pdf.cluster
    ).mean() > 0.98

    costs, rng = [], np.random.default_rng(0)
    for _ in range(40):
        trial_centroids = rng.choice(shares, 5, replace=False)
        for _ in range(30):
            labels = squared_distances(shares, trial_centroids).argmin(axis=1)
            trial_centroids = np.array(
                [shares[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(squared_distances(shares, trial_centroids).min(axis=1).sum())
    assert (actual_pdf.distance**2).sum() < 1.05 * min(costs)


@pytest.mark.parametrize(("styles", "clusters"), [(2, 2), (5, 5)])
def test_each_distinct_style_gets_its_own_cluster_up_to_k(spark, styles, clusters):
    player_styles = [0] * 200 + list(range(styles))
    rows = [
        (player, 60, [60 * (role == ROLES[style]) for role in ROLES])
        for player, style in enumerate(player_styles)
    ]
    actual_df = cluster_player_archetypes(
        spark.createDataFrame(rows, "player_id long, mentions long, counts array<long>")
    )
    assert set(collect_tuples(actual_df, "cluster", "distance")) == {
        (label, 0.0) for label in range(clusters)
    }


def test_embeddings_separate_teammates_from_opponents_in_held_out_games(
    spark, sample_dir
):
    appearances_pdf = get_reference_pdf(sample_dir, "appearances")
    held_out_game_ids = sorted(set(appearances_pdf.game_id))[::5]
    train_events_df = Archive(spark, sample_dir).events.where(
        ~col("game_id").isin(held_out_game_ids)
    )
    embeddings_pdf = train_player_embeddings(train_events_df).toPandas()
    roles_pdf = get_reference_pdf(sample_dir, "player_event_roles")
    mention_counts = roles_pdf[
        ~roles_pdf.game_id.isin(held_out_game_ids)
    ].player_id.value_counts()
    assert dict(zip(embeddings_pdf.player_id, embeddings_pdf.mentions)) == dict(
        mention_counts
    )
    assert np.allclose(np.linalg.norm(np.stack(embeddings_pdf.embedding), axis=1), 1)

    players_pdf = appearances_pdf[
        appearances_pdf.game_id.isin(held_out_game_ids)
    ].merge(embeddings_pdf)
    pairs_pdf = players_pdf.merge(players_pdf, on="game_id").query(
        "player_id_x < player_id_y"
    )
    similarity = (
        np.stack(pairs_pdf.embedding_x) * np.stack(pairs_pdf.embedding_y)
    ).sum(axis=1)
    is_same_team = (pairs_pdf.team_id_x == pairs_pdf.team_id_y).to_numpy()
    assert (similarity[is_same_team, None] > similarity[~is_same_team]).mean() > 0.8


def test_embeddings_predict_listed_position_of_held_out_players(spark, sample_dir):
    profiles_pdf = get_reference_pdf(sample_dir, "players_clean").dropna(
        subset=["positions"]
    )
    players_pdf = (
        jobs.player_embeddings(spark, sample_dir)
        .where("mentions >= 50")
        .toPandas()
        .merge(profiles_pdf)
    )
    features = np.column_stack(
        [np.stack(players_pdf.embedding), np.ones(len(players_pdf))]
    )
    positions = pd.get_dummies(players_pdf.positions.str[0]).to_numpy(dtype=float)
    is_held_out = (players_pdf.player_id % 2 == 0).to_numpy()
    weights = np.linalg.lstsq(
        features[~is_held_out], positions[~is_held_out], rcond=None
    )[0]
    is_correct = (features @ weights).argmax(axis=1) == positions.argmax(axis=1)
    assert is_correct[is_held_out].mean() > positions.mean(axis=0).max() + 0.1


def test_embeddings_handle_malformed_rows_and_single_player(spark, messy_dir):
    events_df = Archive(spark, messy_dir).events
    assert np.allclose(
        np.linalg.norm(
            np.stack(train_player_embeddings(events_df).toPandas().embedding), axis=1
        ),
        1,
    )
    single_player_df = events_df.withColumn("players", array(lit(2**40)))
    assert train_player_embeddings(single_player_df, dimensions=2).select(
        "player_id", size("embedding")
    ).collect() == [(2**40, 2)]
