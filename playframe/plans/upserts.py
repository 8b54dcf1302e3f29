"""Upsert newer records into the stored games and players tables.

Upserts write only changed rows. They are idempotent and safe to retry after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from playframe.operators.columns import rename_project
from playframe.operators.ranking import get_latest_per_key
from playframe.plans.games import GAMES_SCHEMA, TIE_BREAKERS, settled_games
from playframe.plans.players import PLAYERS_SCHEMA
from playframe.storage.parquet import materialize
from playframe.storage.versions import KeyedTable


def open_games_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the games table: one row per completed game, with its fetch timestamp."""
    return KeyedTable(
        spark, path, f"{GAMES_SCHEMA}, fetched_at timestamp_ntz", ["game_id"]
    )


def open_players_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the players table: one profile per player, with its fetch timestamp."""
    return KeyedTable(
        spark, path, f"{PLAYERS_SCHEMA}, fetched_at timestamp_ntz", ["player_id"]
    )


def upsert_games(table: KeyedTable, game_log: DataFrame) -> None:
    """Insert new games from a raw game log and update corrected ones. Rows are never deleted.

    Existing and incoming records are ranked by the same total order, so the order of upserts does not matter.
    """
    incoming = settled_games(game_log)
    if table.exists():
        incoming = materialize(incoming)
        existing = table.lookup(incoming.select("game_id"))
        candidates = existing.withColumn("new", lit(False)).unionByName(
            incoming.withColumn("new", lit(True))
        )
        incoming = get_latest_per_key(
            candidates, ["game_id"], *TIE_BREAKERS, "new"
        ).filter("new")
    table.upsert(incoming)


def upsert_players(table: KeyedTable, profiles: DataFrame) -> DataFrame:
    """Upsert one profile per player, replacing an existing profile only if `fetched_at` is strictly newer.

    Returns the `outcome` for each incoming `player_id`: inserted, updated or kept.
    """
    profiles = materialize(profiles)
    existing = rename_project(
        table.lookup(profiles.select("player_id")), "player_id", stored_at="fetched_at"
    )
    outcome = (
        when(col("stored_at").isNull(), "inserted")
        .when(col("fetched_at") > col("stored_at"), "updated")
        .otherwise("kept")
    )
    with_outcome = profiles.join(existing, "player_id", "left").withColumn(
        "outcome", outcome
    )
    table.upsert(with_outcome.filter(col("outcome") != "kept"))
    return with_outcome.select("player_id", "outcome")
