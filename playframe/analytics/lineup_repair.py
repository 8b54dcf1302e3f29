"""Infer five players per team for every play, even when the feed's substitutions are inconsistent.

A player's mentions in a period are grouped into on-court intervals ("visits" in column names). An interval that
does not start with a substitution may have started any time after the player's previous interval, and likewise for
its end. For each play, candidate intervals are ranked by uncertainty: the number of plays by which it falls outside
the interval's first and last mention.

    more than five   a substitution is missing or conflicting; the players inactive the longest are dropped
    fewer than five  a player was never mentioned; the team's most frequently mentioned players in the game
                     fill in, preferring those not known to be on the bench in that period
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_union,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    every,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from playframe.analytics.lineups import TEAM_SIZE
from playframe.analytics.roles import explode_event_roles
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import previous_non_null, last_non_null, running_count
from playframe.operators.per_game import (
    build_game_ordering,
    colocate_games,
    lookup_join_in_game,
    profile_feed,
    materialize_if_oversized,
)
from playframe.operators.ranking import get_top_ranked
from playframe.plans.timeline import get_player_appearances, attach_participants
from playframe.storage.parquet import materialize

# Plays are bucketed into pages of this size. Each interval is replicated to every page it may overlap, so the page
# size bounds the arrays collected below without affecting the result.
_PLAYS_PER_PAGE = 500
_PERIOD_KEYS = ["game_id", "period"]
_TEAM_PERIOD_KEYS = [*_PERIOD_KEYS, "team_id"]


def repair_lineups(timeline: DataFrame, participants: DataFrame) -> DataFrame:
    """Return one row per play and team, with the five `players` sorted ascending and the `repair` applied.

    `repair` is none, trimmed, filled, or incomplete if fewer than five of the team's players appear in the game.
    Rows are produced for every team that appears in either feed for a game; a game with no teams gets rows with
    a null team. As with stints, a substitution takes effect after the play that records it.
    """
    participants = profile_feed(participants)
    plays = build_game_ordering(timeline).scan(
        timeline, known_period=last_non_null("period"), number=running_count()
    )
    bucket_cols = {
        "period": coalesce("known_period", lit(1)),
        "page": floor(col("number") / _PLAYS_PER_PAGE),
    }
    events = attach_participants(plays, participants)
    events = materialize(
        rename_project(
            events, "game_id", "seq", "type", "team_id", "players", **bucket_cols
        )
    )
    roster_aggs = alias_columns(team_id=F.min("team_id"), mentions=count("*"))
    rosters = materialize(
        get_player_appearances(participants)
        .groupBy("game_id", "player_id")
        .agg(*roster_aggs)
    )

    pages = events.groupBy(*_PERIOD_KEYS, "page").agg(
        collect_list("seq").alias("plays")
    )
    periods = materialize(
        events.groupBy(*_PERIOD_KEYS).agg(
            *alias_columns(first_page=F.min("page"), last_page=F.max("page"))
        )
    )
    intervals = materialize(
        lookup_join_in_game(_build_court_intervals(events), rosters, "player_id")
    )
    teams = (
        rosters.select("game_id", "team_id")
        .union(events.select("game_id", "team_id"))
        .dropna()
        .distinct()
    )
    team_pages = (
        pages.join(teams, "game_id", "left")
        .join(
            _rank_fill_in_players(rosters, periods, intervals),
            _TEAM_PERIOD_KEYS,
            "left",
        )
        .join(
            _collect_candidate_intervals(intervals, periods),
            [*_TEAM_PERIOD_KEYS, "page"],
            "left",
        )
    )
    non_null_arrays = {name: coalesce(name, array()) for name in ("visits", "reserves")}
    return _choose_players(
        _split_into_segments(team_pages.withColumns(non_null_arrays))
    )


def _build_court_intervals(events: DataFrame) -> DataFrame:
    """Build intervals from play `first` to `last` that may extend over (`after`, `until`]; null means unbounded."""
    player_keys = [*_PERIOD_KEYS, "player_id"]
    role = col("role")
    enters = col("enters")
    leaves = col("leaves")
    ordering = build_game_ordering(events, "period", "player_id")
    mentions = materialize_if_oversized(
        explode_event_roles(colocate_games(events))
        .groupBy(*player_keys, "seq", "page")
        .agg(
            *alias_columns(
                enters=every(role == "substitution_in"),
                leaves=every(role == "substitution_out"),
            )
        )
    )
    mentions = ordering.scan(mentions, had_left=previous_non_null(leaves))
    mentions = ordering.scan(
        mentions, visit_no=running_count(enters | ~col("had_left").eqNullSafe(False))
    )
    first, last = (
        struct(*alias_columns(seq=agg_fn("seq"), page=agg_fn("page")))
        for agg_fn in (F.min, F.max)
    )
    intervals = materialize_if_oversized(
        mentions.groupBy(*player_keys, "visit_no").agg(
            *alias_columns(
                seq=F.min("seq"),
                first=first,
                last=last,
                enters=bool_or(enters),
                leaves=bool_or(leaves),
            )
        )
    )
    intervals = ordering.backwards().scan(
        ordering.scan(intervals, previous=previous_non_null("last")),
        following=previous_non_null("first"),
    )
    return rename_project(
        intervals,
        *(*player_keys, "seq", "first", "last"),
        after=when(enters, col("first")).otherwise(col("previous")),
        until=when(leaves, col("last")).otherwise(col("following")),
    )


def _collect_candidate_intervals(intervals: DataFrame, periods: DataFrame) -> DataFrame:
    """For each team, period and page, collect the intervals that may overlap its plays into `visits`."""
    page_range = sequence(
        coalesce("after.page", "first_page"), coalesce("until.page", "last_page")
    )
    interval = struct(
        "player_id",
        *alias_columns(
            seq="first.seq", last_seq="last.seq", after="after.seq", until="until.seq"
        ),
    )
    exploded = intervals.join(periods, _PERIOD_KEYS).withColumn(
        "page", explode(page_range)
    )
    return exploded.groupBy(*_TEAM_PERIOD_KEYS, "page").agg(
        collect_list(interval).alias("visits")
    )


def _rank_fill_in_players(
    rosters: DataFrame, periods: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Rank fill-in players per team and period. The top five suffice regardless of who is already on court."""
    mentioned = rename_project(
        intervals, *_PERIOD_KEYS, "player_id", is_mentioned=lit(True)
    ).distinct()
    candidates = rosters.join(periods, "game_id").join(
        mentioned, [*_PERIOD_KEYS, "player_id"], "left"
    )
    ranked = get_top_ranked(
        candidates,
        _TEAM_PERIOD_KEYS,
        TEAM_SIZE,
        asc_nulls_first("is_mentioned"),
        desc("mentions"),
        "player_id",
    )
    ranked_ids = sort_array(collect_list(struct("place", "player_id")))["player_id"]
    return ranked.groupBy(*_TEAM_PERIOD_KEYS).agg(ranked_ids.alias("reserves"))


def _split_into_segments(team_pages: DataFrame) -> DataFrame:
    """Split each team's `plays` at every possible interval boundary, keeping the `visits` that may cover each segment."""
    segment_end = col("end")

    def may_cover_segment(interval: Column) -> Column:
        return coalesce(interval["after"] < segment_end, lit(True)) & coalesce(
            segment_end <= interval["until"], lit(True)
        )

    def is_in_segment(seq: Column) -> Column:
        return (seq <= segment_end) & coalesce(
            seq > get("ends", col("place") - 1), lit(True)
        )

    boundaries = array_compact(
        concat("visits.after", "visits.until", array(array_max("plays")))
    )
    return (
        team_pages.withColumn("ends", sort_array(array_distinct(boundaries)))
        .select("*", posexplode("ends").alias("place", "end"))
        .withColumns(
            {
                "visits": F.filter("visits", may_cover_segment),
                "plays": F.filter("plays", is_in_segment),
            }
        )
    )


def _choose_players(segments: DataFrame) -> DataFrame:
    def build_lineup(candidates: Column | str) -> Column:
        return sort_array(F.slice(array_union(candidates, "reserves"), 1, TEAM_SIZE))

    def uncertainty_key(interval: Column) -> Column:
        mention_gap = greatest(
            interval["seq"] - col("seq"), col("seq") - interval["last_seq"], lit(0)
        )
        # Among players mentioned both before and after the play, the longest interval most likely has a missed substitution.
        length = interval["last_seq"] - interval["seq"]
        return struct(
            *alias_columns(
                silence=mention_gap, length=length, player_id=interval["player_id"]
            )
        )

    candidate_count = size(array_distinct("visits.player_id"))
    repair = (
        when(candidate_count > TEAM_SIZE, "trimmed")
        .when(candidate_count == TEAM_SIZE, "none")
        .when(size("reserves") >= TEAM_SIZE, "filled")
        .otherwise("incomplete")
    )
    # The lineup varies between plays in a segment only when there are more than five candidates.
    trimmed_lineup = build_lineup(
        sort_array(transform("visits", uncertainty_key))["player_id"]
    )
    players = when(col("repair") == "trimmed", trimmed_lineup).otherwise(col("players"))
    per_play = (
        segments.withColumns(
            {"players": build_lineup("visits.player_id"), "repair": repair}
        )
        .withColumn("seq", explode_outer("plays"))
        .filter(col("seq").isNotNull())
    )
    return rename_project(
        per_play,
        "game_id",
        "seq",
        "team_id",
        "period",
        players=players,
        repair="repair",
    )
