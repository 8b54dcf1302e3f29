"""Jobs that fit ratings and models to the archived feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playframe.analytics.box_scores import compute_box_scores
from playframe.analytics.possessions import split_into_possessions
from playframe.analytics.roles import MIN_MENTIONS, count_player_roles
from playframe.analytics.stints import build_player_stints
from playframe.models import (
    embeddings,
    forecasts,
    next_play,
    player_impact,
    predictions,
    styles,
)
from playframe.models.elo import compute_elo_ratings
from playframe.models.logistic import FitResult
from playframe.models.margin_ratings import compute_margin_ratings
from playframe.operators.columns import rename_project
from playframe.operators.neighbours import DEFAULT_PROBES, DEFAULT_RADIUS_FACTOR
from playframe.plans.archive import Archive
from playframe.storage.parquet import write_table

_log = logging.getLogger(__name__)


def _log_metrics_and_get_scored(fit_result: FitResult) -> DataFrame:
    if _log.isEnabledFor(logging.INFO):
        for metrics in fit_result.report.collect():
            _log.info("Errors on the held-out season: %s", metrics.asDict())
    return fit_result.scored


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily Elo ratings for each team and season."""
    return compute_elo_ratings(Archive(spark, data_dir).games)


def team_margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams in every season by point margin, adjusted for opponents and home advantage."""
    return compute_margin_ratings(Archive(spark, data_dir).table("game_log"))


def adjusted_plus_minus(
    spark: SparkSession, data_dir: str, *, penalty: float = player_impact.RIDGE_PENALTY
) -> DataFrame:
    """Estimate each player's effect on offence and defence per 100 possessions."""
    archive = Archive(spark, data_dir)
    stints = build_player_stints(archive.timeline, archive.participants)
    return player_impact.adjusted_plus_minus(
        split_into_possessions(archive.timeline), stints, penalty
    )


def shot_make_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a shot make probability model, then score every shot."""
    archive = Archive(spark, data_dir)
    scored = _log_metrics_and_get_scored(
        predictions.fit_shot_make_model(archive.timeline, archive.seasons, output)
    )
    return rename_project(
        scored, "game_id", "seq", "held_out", "made", p_make="probability"
    )


def win_probability(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a home win probability model on margin and time remaining, then score every game state."""
    archive = Archive(spark, data_dir)
    scored = _log_metrics_and_get_scored(
        predictions.fit_win_probability_model(archive.timeline, archive.seasons, output)
    )
    return rename_project(
        scored, "game_id", "seq", "held_out", "margin", "home_won", p_home="probability"
    )


def game_excitement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's win probability swings and the winner's minimum win probability."""
    archive = Archive(spark, data_dir)
    return predictions.compute_excitement_index(
        predictions.fit_win_probability_model(archive.timeline, archive.seasons).scored
    )


def game_outcome_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a game outcome model on the teams' earlier results, then score every game."""
    scored = _log_metrics_and_get_scored(
        predictions.fit_game_outcome_model(Archive(spark, data_dir).games, output)
    )
    return rename_project(
        scored, "game_id", "held_out", "home_won", p_home="probability"
    )


def player_game_forecast(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a forecast model for player points, rebounds and assists, then score every game played."""
    archive = Archive(spark, data_dir)
    scored = _log_metrics_and_get_scored(
        forecasts.player_game_forecast(
            compute_box_scores(archive.events), archive.calendar, output
        )
    )
    return scored.select(
        "game_id", "player_id", "stat", "held_out", "actual", "forecast"
    )


def next_play_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the transition probability of each play type given the previous two plays."""
    return write_table(
        next_play.fit_next_play_model(Archive(spark, data_dir).timeline), output
    )


def similar_players(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 5,
    min_mentions: int = MIN_MENTIONS,
    reach: float = DEFAULT_RADIUS_FACTOR,
    probes: int = DEFAULT_PROBES,
) -> DataFrame:
    """Find each player's nearest neighbours by playing style."""
    return styles.find_similar_players(
        count_player_roles(Archive(spark, data_dir).events, min_mentions),
        count,
        reach,
        probes,
    )


def player_archetypes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clusters: int = 5,
    min_mentions: int = MIN_MENTIONS,
) -> DataFrame:
    """Cluster players into archetypes by role distribution and write the cluster centroids."""
    return styles.cluster_player_archetypes(
        count_player_roles(Archive(spark, data_dir).events, min_mentions),
        clusters,
        output,
    )


def player_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: int = 16,
    blocks: int = embeddings.DEFAULT_NUM_BLOCKS,
) -> DataFrame:
    """Train an embedding for each player from play-by-play sequences."""
    return embeddings.train_player_embeddings(
        Archive(spark, data_dir).events, dimensions, blocks=blocks
    )
