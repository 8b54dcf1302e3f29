"""Aggregations by on-court lineup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from playframe.analytics.stints import (
    EVENT_ORDER_COLUMNS,
    get_court_changes_with_totals,
)
from playframe.functions.numbers import sum_columns
from playframe.operators.columns import rename_project
from playframe.operators.ordered import previous_non_null, running_count, running_sum
from playframe.operators.per_game import (
    build_game_ordering,
    colocate_games,
    union_by_game,
    materialize_if_oversized,
)
from playframe.storage.parquet import materialize

TEAM_SIZE = 5

_TOTAL_COLUMNS = ("plays", "points_for", "points_against")
# Long stints are exploded in chunks of this many segments so that no row holds a very large array.
_EXPLODE_CHUNK_SIZE = 1_000


def aggregate_by_lineup(
    events: DataFrame,
    changes: DataFrame,
    lineup_size: int,
    metric_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Sum the `metric_cols` of a team's `events` over each segment with the same `lineup_size` players on court.

    `events` must have `game_id`, `seq` and `team_id`. The result has the segment's first event, the sums, and
    `on_court`: a sorted array of the players' `player_id` and `team_id`. If `within` is set, only players who
    match the event on those columns are included. Segments are filtered by player count before players are
    collected, so the cost is `lineup_size` rows per segment no matter how many stints bad data leaves open.
    """
    is_change = col("is_change")
    segment_no = col("moment_no")
    combined = union_by_game(
        rename_project(
            events, "game_id", "seq", "team_id", *metric_cols, is_change=lit(False)
        ),
        changes.filter(col("step") != 0).select(
            "game_id", "seq", "team_id", "player_id", "step", "is_change"
        ),
    )
    ordering = build_game_ordering(combined, *within, by=EVENT_ORDER_COLUMNS)
    combined = materialize_if_oversized(
        ordering.scan(
            combined, heads=running_sum("step"), changes=running_count(is_change)
        )
        .filter(is_change | (col("heads") == lineup_size))
        .groupBy("game_id", "team_id", "changes", "is_change", "player_id", "step")
        .agg(F.min("seq").alias("seq"), *sum_columns(*metric_cols))
    )
    combined = ordering.scan(combined, moment_no=running_count(~is_change))
    combined = build_game_ordering(combined, "player_id").scan(
        combined, came_on_after=previous_non_null(segment_no)
    )

    # A player's exit row covers every segment since they entered; a segment row covers only itself.
    first_segment_no = when(~is_change, segment_no).when(
        col("step") < 0, col("came_on_after") + 1
    )
    chunk_end = least(col("piece") + _EXPLODE_CHUNK_SIZE - 1, segment_no)
    segment_cols = (
        name for name in ("seq", "team_id", *metric_cols) if name not in within
    )
    return (
        combined.filter(first_segment_no <= segment_no)
        .withColumn(
            "piece",
            explode(sequence(first_segment_no, segment_no, lit(_EXPLODE_CHUNK_SIZE))),
        )
        .withColumn("present_at", explode(sequence("piece", chunk_end)))
        .groupBy("game_id", *within, "present_at")
        .agg(
            *(F.max(when(~is_change, col(name))).alias(name) for name in segment_cols),
            sort_array(
                collect_list(when(is_change, struct("player_id", "team_id")))
            ).alias("on_court"),
        )
        .drop("present_at")
    )


def compute_lineup_ratings(timeline: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute games, plays, and points scored and allowed for each lineup of exactly five players."""
    changes = colocate_games(
        materialize(get_court_changes_with_totals(timeline, participants, lit(True)))
    )
    with_previous = build_game_ordering(changes, "team_id").scan(
        changes, before=previous_non_null(struct(*_TOTAL_COLUMNS))
    )
    deltas = {name: col(name) - col("before")[name] for name in _TOTAL_COLUMNS}
    segments = rename_project(with_previous, "game_id", "team_id", "seq", **deltas)
    lineup_segments = aggregate_by_lineup(
        segments.filter(col("plays") > 0),
        changes,
        TEAM_SIZE,
        _TOTAL_COLUMNS,
        within=["team_id"],
    )

    lineup_key = array_join(col("on_court.player_id").cast("array<string>"), "-")
    per_game = lineup_segments.groupBy(
        "game_id", "team_id", lineup_key.alias("lineup")
    ).agg(*sum_columns(*_TOTAL_COLUMNS))
    return per_game.groupBy("team_id", "lineup").agg(
        count("*").alias("games"), *sum_columns(*_TOTAL_COLUMNS)
    )
