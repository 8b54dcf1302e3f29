"""Infer the participants of each play from the action feed, without the participant feed.

Each action carries the actor's player id, and its description mentions the actor and any other players by last name.
A name is resolved to the id that appears as an actor under that name in the same game. The player lists supply names
for actors whose descriptions cannot be parsed, and resolve a name that never appears as an actor in the game if it
belongs to exactly one known player.

Players who share a name are disambiguated by team, then by not being the actor, and then by distance in `seq`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    struct,
    substring_index,
    transform,
    when,
)

from playframe.functions.text import blank_to_null
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import previous_non_null
from playframe.operators.per_game import (
    drop_copies,
    build_game_ordering,
    colocate_games,
    long_games,
    lookup_join_in_game,
    profile_feed,
    materialize_if_oversized,
)
from playframe.operators.skew import Lookup
from playframe.plans.timeline import SLOTS, clean_actions
from playframe.storage.parquet import materialize

# Keywords that make up the shot type in a description.
_SHOT_WORDS = "Alley Oop|Bank|Driving|Dunk|Fadeaway|Floating|Hook|Jump|Layup|Pullup|Reverse|Shot|Step Back|Tip"
# Supported description formats. Each regex has three capture groups, one per participant slot.
_DESCRIPTION_PATTERNS = (
    rf"(?:MISS )?(.+?)(?: (?:{_SHOT_WORDS}))* from -?\d+ ft(?:, fed by (.+))?()",
    r"(?:MISS )?(.+?) (?:takes the rebound|at the line.*|gives it away.*|STEAL|BLOCK)()()",
    r"(?=.* replaces (.+))(.+?) replaces .+()",
    r"(.+?) jumps against (.+?)(?:, ball to (.+))?",
    r".+? by (.+)()()",
)
# The actor's slot index for play types that share participant slots with the preceding play.
_ACTOR_SLOTS = {"Steal": 1, "Block": 2}
_NOTE_SEPARATOR = " | "


def _normalize_name(name: Column) -> Column:
    """Trim and lowercase a name, converting blanks to null."""
    return lower(blank_to_null(name))


def get_known_last_names(
    player_list: DataFrame, player_records: DataFrame
) -> DataFrame:
    """Return distinct (`player_id`, `name`) pairs. The last name is everything after a full name's first word."""
    last_name = regexp_extract(blank_to_null(col("full_name")), r"(?U)\s+(.+)", 1)
    list_names = rename_project(
        player_list, player_id="id", name=_normalize_name(last_name)
    )
    record_names = rename_project(
        player_records, player_id="person_id", name=_normalize_name(col("last_name"))
    )
    return (
        list_names.union(record_names).filter(col("player_id") != 0).dropna().distinct()
    )


def _extract_names(text: Column, pattern: str) -> Column:
    return when(
        text.rlike(pattern),
        array(*(regexp_extract(text, pattern, group) for group in (1, 2, 3))),
    )


def _extract_mentions(actions: DataFrame) -> DataFrame:
    """Explode each action into one row for its actor (with `player_id`, if known) and one per other `name` mentioned."""
    text = substring_index("description", _NOTE_SEPARATOR, 1)
    names = coalesce(
        *(_extract_names(text, rf"\A{pattern}\z") for pattern in _DESCRIPTION_PATTERNS)
    )
    is_actor = coalesce("place", lit(0)) == 0
    actor_slot = coalesce(
        *(
            when(col("type") == play_type, slot)
            for play_type, slot in _ACTOR_SLOTS.items()
        ),
        lit(0),
    )
    # An assister or incoming substitute is a teammate, the second jumper is an opponent, and the receiver can be either.
    is_teammate = when(is_actor | ~text.contains(" jumps against "), True).when(
        col("place") == 1, False
    )
    mentions = rename_project(
        actions.select("*", posexplode_outer(names).alias("place", "name")),
        *("game_id", "seq", "action_number", "team_id", "person_id"),
        is_actor=is_actor,
        slot=when(is_actor, actor_slot).otherwise(col("place")),
        name=_normalize_name(col("name")),
        player_id=when(is_actor, col("person_id")),
        is_teammate=is_teammate,
    )
    return mentions.filter(col("is_actor") | col("name").isNotNull())


def _look_up(
    mentions: DataFrame, lookup: Lookup, join_key: str, needed_by: DataFrame
) -> DataFrame:
    """Left join `lookup` on `join_key`, covering at least the mentions in `needed_by`.

    A large lookup table is joined to the distinct (game, key) pairs first, so the mentions stay partitioned by game.
    """
    if lookup.is_small or long_games(mentions):
        return lookup.join(mentions, [join_key], "left", spread_by=["game_id", "seq"])
    distinct_keys = materialize(needed_by.select("game_id", join_key).distinct())
    return lookup_join_in_game(
        mentions,
        lookup.join(distinct_keys, [join_key], spread_by=["game_id"]),
        join_key,
    )


def _join_known_names(mentions: DataFrame, known_names: DataFrame) -> DataFrame:
    """Fill a missing `name` by player id, and add `sole_bearer`, the fallback id for a name unique to one player."""
    known_names = materialize(known_names)
    name_by_id = Lookup.of(
        known_names.groupBy("player_id").agg(F.min("name").alias("listed_name"))
    )
    name_counts = known_names.groupBy("name").agg(
        *alias_columns(sole_bearer=F.min("player_id"), bearers=count("*"))
    )
    id_by_unique_name = Lookup.of(
        name_counts.filter(col("bearers") == 1).drop("bearers")
    )
    if not (name_by_id.is_small and id_by_unique_name.is_small):
        # Each large lookup adds a pass over the mentions, so materialize them to avoid reparsing the descriptions.
        mentions = materialize(mentions)
    enriched = _look_up(
        mentions,
        name_by_id,
        "player_id",
        needed_by=mentions.filter(col("name").isNull()),
    )
    enriched = _look_up(
        enriched,
        id_by_unique_name,
        "name",
        needed_by=mentions.filter(col("player_id").isNull()),
    )
    return enriched.withColumn("name", coalesce("name", "listed_name")).drop(
        "listed_name"
    )


def _resolve_mentions_in_game(mentions: DataFrame) -> DataFrame:
    """Fill a missing `player_id` from the previous and next actors with the same name, per game and per team."""
    is_identified = col("player_id").isNotNull() & col("name").isNotNull()
    identified_actor = when(is_identified, struct("player_id", "team_id", "seq"))
    candidate_cols = []
    for partition_cols in (["name"], ["name", "team_id"]):
        ordering = build_game_ordering(mentions, *partition_cols, by=("seq", "slot"))
        for scan_order in (ordering, ordering.backwards()):
            candidate_cols.append(f"sighting{len(candidate_cols)}")
            mentions = materialize_if_oversized(
                scan_order.scan(
                    mentions,
                    **{candidate_cols[-1]: previous_non_null(identified_actor)},
                )
            )

    def build_sort_key(candidate: Column) -> Column:
        is_wrong_team = (
            (candidate["team_id"] == col("team_id")) != col("is_teammate")
        ).eqNullSafe(True)
        matches_actor = candidate["player_id"].eqNullSafe(col("person_id"))
        distance = F.abs(candidate["seq"].cast("long") - col("seq"))
        return struct(
            is_wrong_team,
            matches_actor,
            distance,
            candidate["player_id"].alias("player_id"),
        )

    best_match_id = array_min(
        transform(array_compact(array(*candidate_cols)), build_sort_key)
    )["player_id"]
    non_actor_id = nullif(best_match_id, col("person_id"))
    return mentions.withColumn("player_id", coalesce("player_id", non_actor_id)).drop(
        *candidate_cols
    )


def recover_participants(actions: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the player ids in the three participant slots of each distinct action; null if empty or unresolved.

    A steal or block shares its slots with the turnover or shot that has the same action number.
    """
    mentions = _join_known_names(
        _extract_mentions(drop_copies(clean_actions(profile_feed(actions)))),
        known_names,
    )
    resolved = _resolve_mentions_in_game(
        materialize_if_oversized(colocate_games(mentions))
    )
    # Put each action with a null action number in its own group, so it shares no slots.
    resolved = resolved.withColumn(
        "alone", when(col("action_number").isNull(), col("seq"))
    )
    resolved_id = coalesce("player_id", "sole_bearer")
    slot_aggs = {
        f"{name}_id": F.min(when(col("slot") == slot, resolved_id))
        for slot, name in enumerate(SLOTS)
    }
    with_slots = build_game_ordering(resolved, "action_number", "alone").overall(
        resolved, **slot_aggs
    )
    return with_slots.filter("is_actor").select("game_id", "seq", *slot_aggs)
