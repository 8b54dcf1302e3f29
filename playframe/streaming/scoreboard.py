"""A live scoreboard maintained from a stream of game actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    col,
    floor,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playframe.functions.plays import parse_score
from playframe.operators.columns import alias_columns, rename_project
from playframe.plans.timeline import SIDES
from playframe.storage.versions import KeyedTable
from playframe.streaming.live_table import LiveTable, build_foreach_batch_writer

# Number of bit positions in a Spark bitmap.
_BITMAP_SIZE = 32_768


class Scoreboard(LiveTable):
    """Track the latest state of each game from duplicated and out-of-order actions.

    Every aggregate is a max or a bitmap union, so it is idempotent and order-independent. The state therefore
    holds one row per game rather than one per action; only a game that overflows one bitmap needs multiple rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "game_id string, stretch bigint, actions bigint, last struct<seq: int, period: bigint, clock: string>, "
            "home struct<seq: int, score: bigint>, away struct<seq: int, score: bigint>"
        )
        self.games = KeyedTable(spark, f"{path}/games", schema, ["game_id", "stretch"])

    def follow(self, actions_df: DataFrame) -> DataStreamWriter:
        score_cols = {side: parse_score(col(f"score_{side}")) for side in SIDES}
        latest_scores = {
            side: F.max(
                when(col(side).isNotNull(), struct("seq", col(side).alias("score")))
            )
            for side in SIDES
        }
        action_count = bitmap_count(bitmap_construct_agg(pmod("seq", _BITMAP_SIZE)))
        games_df = (
            actions_df.withColumns(score_cols)
            .groupBy("game_id", floor(col("seq") / _BITMAP_SIZE).alias("stretch"))
            .agg(
                *alias_columns(
                    actions=action_count,
                    last=F.max(struct("seq", "period", "clock")),
                    **latest_scores,
                )
            )
        )
        return build_foreach_batch_writer(games_df, self.games.upsert, "update")

    def read(self) -> DataFrame:
        latest_aggs = (F.max(name).alias(name) for name in ("last", *SIDES))
        games_df = (
            self.games.read()
            .groupBy("game_id")
            .agg(F.sum("actions").alias("actions"), *latest_aggs)
        )
        score_cols = {side: f"{side}.score" for side in SIDES}
        last_action_cols = {
            "last_seq": "last.seq",
            "period": "last.period",
            "clock": "last.clock",
        }
        return rename_project(
            games_df, "game_id", "actions", **last_action_cols, **score_cols
        )

    def compact(self) -> None:
        self.games.compact()
