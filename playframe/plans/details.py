"""The nine detail structs of a play. The role of each participant slot depends on the play type."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, struct, when

from playframe.functions.plays import (
    free_throw_sequence,
    get_participant_at_slot,
    shot_angle,
    shot_distance,
    shot_location,
)
from playframe.operators.columns import alias_columns

# Role of the player in each slot, by play type. Steals and blocks reuse the slots
# of the associated turnover or shot.
SLOT_ROLES = {
    "Block": ("on", None, "by"),
    "Free Throw": ("by",),
    "Foul": ("by", "on"),
    "Jump Ball": ("player1", "player2", "recovered_by"),
    "Rebound": ("by",),
    "Shot": ("by", "assisted_by"),
    "Steal": ("stolen_from", "by"),
    "Substitution": ("out", "in"),
    "Turnover": ("by", "recovered_by"),
}


def detail_name(play_type: str) -> str:
    """Return the detail column name for a play type, e.g. `free_throw` for `Free Throw`."""
    return play_type.lower().replace(" ", "_")


def player_in_role(play_type: str, role: str) -> Column:
    """Return the player with the given role in an event of the given play type."""
    return get_participant_at_slot("players", SLOT_ROLES[play_type].index(role))


def _player_columns_by_role(play_type: str, *roles: str) -> dict[str, Column]:
    return {role: player_in_role(play_type, role) for role in roles}


def build_detail_columns() -> list[Column]:
    """Build one struct column per play type from event columns. Each is null for rows of other types.

    A shot or free throw counts as made if the score increased, regardless of the feed's label.
    """
    sub_type = col("sub_type")
    is_made = col("points") > 0
    coordinates = col("x_legacy"), col("y_legacy")
    attempt, total_attempts = free_throw_sequence(sub_type)
    jump_ball_players = array(
        *_player_columns_by_role("Jump Ball", "player1", "player2").values()
    )
    fields_by_type = {
        "Block": _player_columns_by_role("Block", "by", "on"),
        "Free Throw": {"attempt": attempt, "of": total_attempts, "made": is_made},
        "Foul": _player_columns_by_role("Foul", "by", "on"),
        "Jump Ball": {
            "players": jump_ball_players,
            **_player_columns_by_role("Jump Ball", "recovered_by"),
        },
        # The feed does not distinguish offensive from defensive rebounds; the `rebound_kinds` job derives the type.
        "Rebound": {
            **_player_columns_by_role("Rebound", "by"),
            "type": lit(None).cast("string"),
        },
        "Shot": {
            "points": col("shot_value"),
            "made": is_made,
            "type": sub_type,
            "location": shot_location(*coordinates),
            "distance": shot_distance(*coordinates),
            "angle": shot_angle(*coordinates),
            **_player_columns_by_role("Shot", "by", "assisted_by"),
        },
        "Steal": _player_columns_by_role("Steal", "by", "stolen_from"),
        "Substitution": _player_columns_by_role("Substitution", "in", "out"),
        "Turnover": {
            **_player_columns_by_role("Turnover", "by", "recovered_by"),
            "type": sub_type,
        },
    }
    return [
        when(col("type") == play_type, struct(*alias_columns(**fields))).alias(
            detail_name(play_type)
        )
        for play_type, fields in fields_by_type.items()
    ]
