"""Shot location and efficiency analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    percentile_approx,
    sqrt,
    when,
)

from playframe.functions.numbers import sum_columns, zero_id_to_null
from playframe.functions.plays import UNITS_PER_FOOT, is_shot, shot_distance
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.per_game import join_by_game, lookup_join_in_game, profile_feed
from playframe.operators.skew import salted_join
from playframe.plans.details import player_in_role
from playframe.plans.timeline import attach_participants
from playframe.storage.parquet import materialize

# Court geometry in feed units (tenths of a foot).
_GRID_CELL_SIZE = 2 * UNITS_PER_FOOT
_RIM_RADIUS = 4 * UNITS_PER_FOOT
_SHORT_RADIUS = 14 * UNITS_PER_FOOT
_CORNER_DEPTH = 87

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def get_field_goal_attempts(timeline: DataFrame) -> DataFrame:
    """Filter a timeline to shots, adding `made` and `distance` in feet."""
    distance = shot_distance(col("x_legacy"), col("y_legacy"))
    shots = timeline.filter(is_shot(col("action_type")))
    return shots.withColumns({"made": col("points") > 0, "distance": distance})


def _get_team_shots_with_location(timeline: DataFrame) -> DataFrame:
    return get_field_goal_attempts(timeline).dropna(
        subset=["team_id", "x_legacy", "y_legacy"]
    )


def shot_log(
    timeline: DataFrame,
    participants: DataFrame,
    calendar: DataFrame,
    teams: DataFrame,
    player_records: DataFrame,
) -> DataFrame:
    """Enrich each shot with its game date, season, team and the shooter's position.

    `player_records` must have one row per player. Unmatched lookups yield null.
    """
    participants = profile_feed(participants, beside=timeline)
    # The player table grows with the data and star players are hot keys. Look up each player once per game to avoid shuffling shots.
    game_players = rename_project(
        participants, "game_id", player_id=zero_id_to_null(col("player1_id"))
    ).distinct()
    positions = rename_project(player_records, "position", player_id="person_id")
    positions = salted_join(
        game_players, positions, ["player_id"], spread_by=["game_id"]
    )

    shots = attach_participants(get_field_goal_attempts(timeline), participants)
    shots = lookup_join_in_game(
        shots.withColumn("player_id", player_in_role("Shot", "by")),
        positions,
        "player_id",
    )
    shots = join_by_game(shots, calendar, "left")
    # Spark auto-broadcasts the teams table based on its file size.
    shots = shots.join(
        rename_project(teams, team_id="id", team="abbreviation"), "team_id", "left"
    )
    lookup_columns = "date", "season", "team", "player_id", "position"
    return shots.select(
        "game_id", "seq", *lookup_columns, "shot_value", "made", "distance"
    )


def build_shot_chart(timeline: DataFrame) -> DataFrame:
    """Bin each team's shots into a two-foot grid, with the team and league make rates for each cell."""
    cell_keys = alias_columns(
        cell_x=floor(col("x_legacy") / _GRID_CELL_SIZE),
        cell_y=floor(col("y_legacy") / _GRID_CELL_SIZE),
    )
    counts = alias_columns(attempts=count("*"), makes=count_if("made"))
    cell_window = Window.partitionBy("cell_x", "cell_y")
    rates = {
        "make_rate": col("makes") / col("attempts"),
        "league_rate": F.sum("makes").over(cell_window)
        / F.sum("attempts").over(cell_window),
    }
    return (
        _get_team_shots_with_location(timeline)
        .groupBy("team_id", *cell_keys)
        .agg(*counts)
        .withColumns(rates)
    )


def _classify_shot_zone() -> Column:
    x = col("x_legacy").cast("double")
    y = col("y_legacy").cast("double")
    shot_value = col("shot_value")
    squared_distance = x * x + y * y
    return (
        when(squared_distance.isNull() | shot_value.isNull(), "unknown")
        .when(
            shot_value == 3,
            when(y <= _CORNER_DEPTH, "corner_three").otherwise("other_three"),
        )
        .when(squared_distance <= _RIM_RADIUS**2, "rim")
        .when(squared_distance <= _SHORT_RADIUS**2, "short")
        .otherwise("long_two")
    )


def compute_zone_trends(timeline: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute attempts, makes, share of season attempts and points per shot by season and court zone."""
    per_game = (
        get_field_goal_attempts(timeline)
        .groupBy("game_id", _classify_shot_zone().alias("zone"))
        .agg(
            *alias_columns(
                attempts=count("*"), makes=count_if("made"), points=F.sum("points")
            )
        )
    )
    return rename_project(
        per_game.join(seasons, "game_id")
        .groupBy("season", "zone")
        .agg(*sum_columns("attempts", "makes", "points")),
        "season",
        "zone",
        "attempts",
        "makes",
        share=col("attempts") / F.sum("attempts").over(Window.partitionBy("season")),
        points_per_shot=col("points") / col("attempts"),
    )


def estimate_distance_quantiles(timeline: DataFrame) -> DataFrame:
    """Estimate the quartiles and 90th percentile of shot distance for each team's makes and misses."""
    estimates = percentile_approx(
        "distance", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = {name: estimates[index] for index, name in enumerate(_QUANTILES)}
    return (
        _get_team_shots_with_location(timeline)
        .groupBy("team_id", "made")
        .agg(*alias_columns(shots=count("*"), **quantiles))
    )


def shooting_over_expectation(
    timeline: DataFrame, participants: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Compare each shooter's field goal points per season with the league average on comparable shots.

    Shots are comparable if they share a season, shot value and two-foot distance bucket.
    """
    distance_bucket = floor(
        sqrt(col("x_legacy") ** 2 + col("y_legacy") ** 2) / _GRID_CELL_SIZE
    )
    valid_shots = get_field_goal_attempts(timeline).dropna(
        subset=["shot_value", "x_legacy", "y_legacy"]
    )
    shot_counts = materialize(
        join_by_game(attach_participants(valid_shots, participants), seasons)
        .groupBy(
            "season",
            "shot_value",
            *alias_columns(
                ring=distance_bucket, player_id=player_in_role("Shot", "by")
            ),
        )
        .agg(*alias_columns(shots=count("*"), makes=count_if("made")))
    )
    bucket_keys = ["season", "shot_value", "ring"]
    league_rates = shot_counts.groupBy(*bucket_keys).agg(
        (F.sum("makes") / F.sum("shots")).alias("league_rate")
    )
    shots = F.sum("shots")
    points = F.sum(col("makes") * col("shot_value"))
    expected_points = F.sum(col("shots") * col("league_rate") * col("shot_value"))
    added_per_100 = 100 * (points - expected_points) / shots
    return (
        salted_join(
            shot_counts.dropna(subset=["player_id"]),
            league_rates,
            bucket_keys,
            spread_by=["player_id"],
        )
        .groupBy("season", "player_id")
        .agg(
            *alias_columns(
                shots=shots,
                points=points,
                expected_points=expected_points,
                added_per_100_shots=added_per_100,
            )
        )
    )
