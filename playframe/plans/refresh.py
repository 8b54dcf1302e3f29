"""Incremental refresh of the stored plays table, rebuilding only new or refetched games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from playframe.operators.columns import alias_columns, rename_project
from playframe.plans.plays import PLAYS_SCHEMA, decode_feeds, build_typed_plays
from playframe.sources.requests import ACTIONS, PARTICIPANTS, requested_game
from playframe.sources.responses import get_game_responses
from playframe.storage.folders import create_marker, list_names
from playframe.storage.parquet import materialize_measured
from playframe.storage.versions import KeyedTable

_FETCH_TIME_COLUMNS = {
    ACTIONS: "actions_fetched_at",
    PARTICIPANTS: "participants_fetched_at",
}
_DOCUMENT_KEY = ["game_id", "endpoint"]


class PlaysStore:
    """Maintains three tables under one path, written in the following order.

        documents   the latest response per game and feed, so a batch may contain just one of the feeds
        plays       the typed plays
        sources     the fetch timestamps of the documents each game's plays were built from

    A game is rebuilt if its document timestamps differ from those in `sources`. Only games with a document written
    since the last completed refresh, checkpointed by a marker in `refreshed`, are compared. If a refresh is
    interrupted at any point, the next one picks up the same games, and replacing a game's plays is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, wait_for_both_feeds: bool = False
    ):
        documents_schema = (
            "game_id string, endpoint string, fetched_at timestamp_ntz, body string"
        )
        sources_schema = "game_id string, actions_fetched_at timestamp_ntz, participants_fetched_at timestamp_ntz"
        self.documents = KeyedTable(
            spark, f"{path}/documents", documents_schema, _DOCUMENT_KEY
        )
        self.plays = KeyedTable(spark, f"{path}/plays", PLAYS_SCHEMA, ["game_id"])
        self.sources = KeyedTable(spark, f"{path}/sources", sources_schema, ["game_id"])
        self._spark = spark
        self._markers = f"{path}/refreshed"
        self._last_refreshed = max(
            map(int, list_names(spark, self._markers)), default=0
        )
        self._needed_feeds = (
            [ACTIONS, PARTICIPANTS] if wait_for_both_feeds else [ACTIONS]
        )

    def refresh(self, batch: DataFrame) -> int:
        """Ingest a batch of responses, which may arrive out of order, and return the number of games rebuilt."""
        self._keep_newer_documents(batch)
        stale_games, metrics = materialize_measured(
            self._stale_games(), games=count("*")
        )
        if metrics["games"]:
            documents = self.documents.lookup(
                stale_games.select("game_id")
            ).repartition("game_id")
            feeds = (
                documents.filter(col("endpoint") == feed)
                for feed in (ACTIONS, PARTICIPANTS)
            )
            self.plays.upsert(
                build_typed_plays(*decode_feeds(*feeds)), keys=stale_games
            )
            self.sources.upsert(stale_games)
        self._last_refreshed = self.documents.version()
        create_marker(self._spark, f"{self._markers}/{self._last_refreshed}")
        return metrics["games"]

    def summary(self) -> DataFrame:
        """Return totals for each stored game, with the fetch timestamps of its source documents."""
        totals = alias_columns(
            plays=count("*"), points=F.sum("points"), credited_shots=count("shot.by")
        )
        return (
            self.plays.read()
            .groupBy("game_id")
            .agg(*totals)
            .join(self.sources.read(), "game_id", "left")
        )

    def compact(self) -> None:
        """Compact each table's accumulated changes into a new snapshot."""
        for table in (self.documents, self.plays, self.sources):
            table.compact()

    def _keep_newer_documents(self, batch: DataFrame) -> None:
        actions, participants = (
            get_game_responses(batch, feed).withColumn("endpoint", lit(feed))
            for feed in (ACTIONS, PARTICIPANTS)
        )
        requested_game_ids = rename_project(
            batch, game_id=requested_game(col("request_key"))
        )
        self.documents.upsert_newer(
            actions.unionByName(participants), "fetched_at", keys=requested_game_ids
        )

    def _stale_games(self) -> DataFrame:
        fetch_time_aggs = {
            name: F.max(when(col("endpoint") == feed, col("fetched_at")))
            for feed, name in _FETCH_TIME_COLUMNS.items()
        }
        changed_game_ids = self.documents.written_after(self._last_refreshed).select(
            "game_id"
        )
        document_times = (
            self.documents.lookup(changed_game_ids)
            .groupBy("game_id")
            .agg(*alias_columns(**fetch_time_aggs))
        )
        ready_games = document_times.dropna(
            subset=[_FETCH_TIME_COLUMNS[feed] for feed in self._needed_feeds]
        )
        source_times = rename_project(
            self.sources.lookup(changed_game_ids),
            "game_id",
            built_from=struct(*fetch_time_aggs),
        )
        is_up_to_date = struct(*fetch_time_aggs).eqNullSafe(col("built_from"))
        return (
            ready_games.join(source_times, "game_id", "left")
            .filter(~is_up_to_date)
            .drop("built_from")
        )
