"""Player roles: events in long format, with one row per event, player and role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    get,
    lit,
    posexplode,
)

from playframe.plans.details import SLOT_ROLES, detail_name
from playframe.plans.timeline import SLOTS

_ROLES_BY_TYPE = {
    play_type: [role and f"{detail_name(play_type)}_{role}" for role in slot_roles]
    for play_type, slot_roles in SLOT_ROLES.items()
}
ROLES = [role for roles in _ROLES_BY_TYPE.values() for role in roles if role]

# Below this many mentions, a player's role distribution is mostly noise.
MIN_MENTIONS = 50


def explode_event_roles(
    events: DataFrame, and_alone: Column | None = None
) -> DataFrame:
    """Explode events to one row per participant, with `player_id` and a `role` such as `shot_assisted_by`.

    Events matching the `and_alone` condition get one extra row in which both columns are null.
    """
    role_map = create_map(
        *(lit(item) for entry in _ROLES_BY_TYPE.items() for item in entry)
    )
    players, keep_condition = (
        col("players"),
        col("player_id").isNotNull() & col("role").isNotNull(),
    )
    if and_alone is not None:
        players = array(*(get(players, slot) for slot in range(len(SLOTS))), lit(None))
        keep_condition |= (col("slot") == len(SLOTS)) & and_alone
    exploded = events.select("*", posexplode(players).alias("slot", "player_id"))
    return (
        exploded.withColumn("role", get(role_map[col("type")], "slot"))
        .filter(keep_condition)
        .drop("slot")
    )


def count_player_roles(
    events: DataFrame, min_mentions: int = MIN_MENTIONS
) -> DataFrame:
    """Count roles for each player with at least `min_mentions` mentions. `counts` follows the order of `ROLES`."""
    counts = array(*(count_if(col("role") == role) for role in ROLES))
    players = (
        explode_event_roles(events)
        .groupBy("player_id")
        .agg(count("*").alias("mentions"), counts.alias("counts"))
    )
    return players.filter(col("mentions") >= min_mentions)
