"""Jobs that flatten each of the plays table's nine detail structs into its own table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from playframe.plans.details import SLOT_ROLES, detail_name
from playframe.plans.plays import flatten_plays, build_typed_plays
from playframe.rules.effects import build_value_mapping
from playframe.sources.tables import read_feeds


def _build_detail_table(
    spark: SparkSession, data_dir: str, play_type: str
) -> DataFrame:
    plays = build_typed_plays(*read_feeds(spark, data_dir)).filter(
        col("type") == play_type
    )
    return flatten_plays(plays.select("game_id", "seq", detail_name(play_type)))


def detail_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by type and by which detail struct, if any, is populated."""
    populated_names = (
        when(col(name).isNotNull(), name) for name in map(detail_name, SLOT_ROLES)
    )
    plays = build_typed_plays(*read_feeds(spark, data_dir)).withColumn(
        "detail", coalesce(*populated_names)
    )
    return build_value_mapping(plays, "type", "detail")


def block_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every block, with blocker and shooter."""
    return _build_detail_table(spark, data_dir, "Block")


def free_throw_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every free throw, with its attempt number and whether it was made."""
    return _build_detail_table(spark, data_dir, "Free Throw")


def foul_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every foul and violation, with the offender and the fouled player."""
    return _build_detail_table(spark, data_dir, "Foul")


def jump_ball_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every jump ball, with both jumpers and the receiver."""
    return _build_detail_table(spark, data_dir, "Jump Ball")


def rebound_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rebound, with the rebounder."""
    return _build_detail_table(spark, data_dir, "Rebound")


def shot_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every shot, with value, outcome, geometry, shooter and passer."""
    return _build_detail_table(spark, data_dir, "Shot")


def steal_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every steal, with the players who stole and lost the ball."""
    return _build_detail_table(spark, data_dir, "Steal")


def substitution_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every substitution, with the incoming and outgoing players."""
    return _build_detail_table(spark, data_dir, "Substitution")


def turnover_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every turnover, with its type and the players who lost and recovered the ball."""
    return _build_detail_table(spark, data_dir, "Turnover")
