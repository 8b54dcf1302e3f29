"""Player on-court intervals (stints), inferred from substitutions and play participation.

A stint covers the plays in the interval (`start_seq`, `end_seq`]. To avoid a range join between stints
and plays, stint boundaries are merged into the play sequence. The difference between the running totals
at the two boundaries then gives the totals for the stint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from playframe.analytics.roles import explode_event_roles
from playframe.functions.numbers import sum_columns
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import previous_non_null, running_count, running_sum
from playframe.operators.per_game import (
    build_game_ordering,
    colocate_games,
    lookup_join_in_game,
    profile_feed,
    materialize_if_oversized,
)
from playframe.plans.timeline import attach_participants, get_player_teams

# A lineup change takes effect after the play with the same `seq`.
EVENT_ORDER_COLUMNS = ("seq", "is_change")


def build_player_stints(timeline: DataFrame, participants: DataFrame) -> DataFrame:
    """Return one row per continuous interval that a player spent on court within a period.

    The feed records no substitutions between periods, so a player who appears in a period before being
    subbed in is assumed to have started it. A player who never appears in a period gets no stint for it.
    """
    return build_stints_with_plays(timeline, participants, lit(False)).drop("points")


def build_stints_with_plays(
    timeline: DataFrame, participants: DataFrame, play_filter: Column
) -> DataFrame:
    """Return the rows of `build_player_stints` plus the plays matching `play_filter`, with their `points`.

    Plays are passed through as zero-length stints with a null `player_id`, which avoids rescanning the timeline.
    """
    participants = profile_feed(participants, beside=timeline)
    event_time = struct("seq", "mins_remaining")
    is_play = col("player_id").isNull()
    events = attach_participants(timeline, participants)
    events = build_game_ordering(events, "period").overall(
        events, period_start=F.min(event_time), period_end=F.max(event_time)
    )
    mentions = explode_event_roles(events, and_alone=play_filter).filter(
        is_play | col("period").isNotNull()
    )

    # For each player and period, only the substitutions and the earliest other mention are needed.
    event_time_key = when(is_play | (col("type") == "Substitution"), event_time).alias(
        "moment"
    )
    play_aggregations = alias_columns(
        play_team_id=F.min("team_id"), points=F.sum(when(is_play, col("points")))
    )
    stint_events = materialize_if_oversized(
        mentions.groupBy(
            "game_id",
            "period",
            "period_start",
            "period_end",
            "player_id",
            event_time_key,
        ).agg(
            *alias_columns(
                seq=F.min("seq"),
                enters=bool_or(col("role").eqNullSafe("substitution_in")),
            ),
            *play_aggregations,
        )
    )
    ordering = build_game_ordering(stint_events, "period", "player_id")
    stint_events = ordering.scan(stint_events, named_before=previous_non_null("seq"))
    stint_events = ordering.backwards().scan(
        stint_events, next_substitution=previous_non_null("moment")
    )

    is_sub_in = col("enters")
    start = when(is_sub_in | is_play, col("moment")).otherwise(col("period_start"))
    end = coalesce(when(~is_sub_in, col("moment")), "next_substitution", "period_end")
    stint_starts = stint_events.filter(
        is_sub_in | is_play | col("named_before").isNull()
    )
    return rename_project(
        lookup_join_in_game(
            stint_starts, get_player_teams(colocate_games(participants)), "player_id"
        ),
        "game_id",
        "player_id",
        start_seq=start["seq"],
        end_seq=end["seq"],
        period="period",
        team_id=when(is_play, col("play_team_id")).otherwise(col("team_id")),
        minutes=greatest(start["mins_remaining"] - end["mins_remaining"], lit(0.0)),
        points="points",
    )


def get_court_changes(stints: DataFrame) -> DataFrame:
    """Return the boundaries of stints with a known team. `step` is 1 when a player enters and -1 when they leave.

    Adjacent or overlapping stints are merged to avoid double-counting plays; their inner boundaries have step 0.
    A stint's `minutes` go on its start row. A pass-through play remains a single row, with `is_change` false.
    """
    points = "points" if "points" in stints.columns else lit(None)
    is_change = col("player_id").isNotNull()
    boundaries = array(
        struct(
            *alias_columns(
                seq="start_seq", opened=lit(1), minutes="minutes", points=points
            )
        ),
        struct(
            *alias_columns(
                seq="end_seq", opened=lit(-1), minutes=lit(0.0), points=lit(0)
            )
        ),
    )
    player_keys = "game_id", "team_id", "player_id"
    changes = materialize_if_oversized(
        stints.filter(col("team_id").isNotNull() | ~is_change)
        .select(*player_keys, inline(boundaries))
        .groupBy(*player_keys, "seq")
        .agg(*sum_columns("opened", "minutes", "points"))
    )
    changes = build_game_ordering(changes, "player_id").scan(
        changes, open_stints=running_sum("opened")
    )
    is_on_court = col("open_stints") > 0
    was_on_court = col("open_stints") > col("opened")
    step = is_on_court.cast("int") - was_on_court.cast("int")
    return rename_project(
        changes,
        *player_keys,
        "seq",
        "minutes",
        "points",
        step=step,
        is_change=is_change,
    )


def get_court_changes_with_totals(
    timeline: DataFrame, participants: DataFrame, play_filter: Column
) -> DataFrame:
    """Return court changes with running totals of `plays` and of the team's `points_for` and `points_against`.

    Only plays matching `play_filter` are counted. `final_margin` is the team's lead after all of those plays.
    """
    is_change = col("is_change")
    events = materialize_if_oversized(
        get_court_changes(build_stints_with_plays(timeline, participants, play_filter))
    )
    team_points = when(col("team_id").isNotNull(), col("points"))
    game_ordering = build_game_ordering(events, by=EVENT_ORDER_COLUMNS)
    events = game_ordering.scan(
        events, plays=running_count(~is_change), all_points=running_sum(team_points)
    )
    events = materialize_if_oversized(
        game_ordering.overall(events, game_total=F.sum(team_points)).filter(
            is_change | (team_points != 0)
        )
    )
    team_ordering = build_game_ordering(events, "team_id", by=EVENT_ORDER_COLUMNS)
    events = team_ordering.overall(
        team_ordering.scan(events, points_for=running_sum("points")),
        team_total=F.sum("points"),
    )
    return rename_project(
        events.filter(is_change),
        *(
            "game_id",
            "team_id",
            "player_id",
            "seq",
            "minutes",
            "step",
            "is_change",
            "plays",
            "points_for",
        ),
        points_against=col("all_points") - col("points_for"),
        final_margin=2 * col("team_total") - col("game_total"),
    )


def _aggregate_on_court_totals(
    timeline: DataFrame, participants: DataFrame
) -> DataFrame:
    on_court_sums = (
        F.sum(-col("step") * col(name)).alias(name)
        for name in ("points_for", "points_against")
    )
    return (
        get_court_changes_with_totals(timeline, participants, col("points") != 0)
        .groupBy("game_id", "player_id", "team_id")
        .agg(
            *sum_columns("minutes"),
            *on_court_sums,
            F.max("final_margin").alias("final_margin"),
        )
        .withColumn("plus_minus", col("points_for") - col("points_against"))
    )


def compute_plus_minus(timeline: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute minutes, on-court points for and against, and plus-minus per game and player."""
    return _aggregate_on_court_totals(timeline, participants).drop("final_margin")


def compute_on_off_splits(
    timeline: DataFrame, participants: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Compute the team's on-court and off-court margins per season, player and team, over games the player played."""
    return (
        _aggregate_on_court_totals(timeline, participants)
        .withColumns(
            {
                "margin_on": col("plus_minus"),
                "margin_off": col("final_margin") - col("plus_minus"),
            }
        )
        .join(seasons, "game_id")
        .groupBy("season", "player_id", "team_id")
        .agg(
            count("*").alias("games"),
            *sum_columns("minutes", "margin_on", "margin_off"),
        )
    )
