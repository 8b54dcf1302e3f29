"""Live season standings maintained from a stream of game log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, explode, struct
from pyspark.sql.streaming import DataStreamWriter

from playframe.functions.games import game_complete, season_from_id
from playframe.operators.columns import alias_columns
from playframe.storage.parquet import materialize
from playframe.storage.versions import KeyedTable
from playframe.streaming.live_table import LiveTable, build_foreach_batch_writer


class LiveStandings(LiveTable):
    """Maintain standings from the latest result per game and team, tracking every season it was assigned to.

    Each micro-batch upserts the changed results and recomputes only the affected seasons, so a correction
    retracts the previous result even if it moves the game to another season.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        results_schema = "game_id string, team_id bigint, season bigint, won boolean"
        standings_schema = "season bigint, team_id bigint, wins bigint, losses bigint"
        self.results = KeyedTable(
            spark, f"{path}/results", results_schema, ["season", "game_id", "team_id"]
        )
        self.standings = KeyedTable(
            spark, f"{path}/standings", standings_schema, ["season", "team_id"]
        )

    def follow(self, game_log_df: DataFrame) -> DataStreamWriter:
        completed_df = game_log_df.filter(game_complete(col("wl"))).withColumns(
            {"season": season_from_id(col("season_id")), "won": col("wl") == "W"}
        )
        latest_result = F.max(struct("fetched_at", "won", "season"))
        results_df = (
            completed_df.dropna(subset=["team_id", "season"])
            .groupBy("game_id", "team_id")
            .agg(*alias_columns(counted=latest_result, seasons=collect_set("season")))
            .select("*", "counted.season", "counted.won")
        )
        return build_foreach_batch_writer(results_df, self.apply, "update")

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert one micro-batch of results and recompute the standings for the affected seasons."""
        batch_df = materialize(batch_df)
        affected_keys_df = batch_df.withColumn("season", explode("seasons"))
        self.results.upsert(batch_df, keys=affected_keys_df)
        win_loss_aggs = alias_columns(
            wins=count_if("won"), losses=count_if(~col("won"))
        )
        seasons_df = affected_keys_df.select("season").distinct()
        recomputed_df = (
            self.results.lookup(seasons_df)
            .groupBy("season", "team_id")
            .agg(*win_loss_aggs)
        )
        self.standings.replace(
            self.standings.read()
            .join(seasons_df, "season", "left_anti")
            .unionByName(recomputed_df)
        )

    def read(self) -> DataFrame:
        return self.standings.read()

    def compact(self) -> None:
        self.results.compact()
