"""Data quality jobs that report invalid, inconsistent or missing stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playframe.plans.timeline import build_timeline
from playframe.quality import game_log, plays, responses
from playframe.quality.values import STRICT_COLUMNS, find_unparsable_rows
from playframe.sources.tables import read_feeds, read_table
from playframe.storage.parquet import write_table


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each column layout an endpoint has returned and how it differs from the most common one."""
    return responses.detect_header_drift(read_table(spark, data_dir, "responses"))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each refetched action document changed."""
    return responses.feed_revisions(read_table(spark, data_dir, "responses"))


def parse_failures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine the archived rows that would fail a strict load, and count them by invalid value."""
    tables = {name: read_table(spark, data_dir, name) for name in STRICT_COLUMNS}
    quarantine = write_table(
        find_unparsable_rows(tables), output, partition_by=["table_name"]
    )
    return quarantine.groupBy("table_name", "column_name", "raw_value").agg(
        count("*").alias("row_count")
    )


def game_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag games that the home-side filter would drop or duplicate, and games with conflicting results."""
    return game_log.game_log_audit(read_table(spark, data_dir, "game_log"))


def result_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the refetches that changed a game's winner."""
    return game_log.result_corrections(read_table(spark, data_dir, "game_log"))


def final_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each game's last play-by-play score against the game log."""
    actions = read_table(spark, data_dir, "play_actions")
    log = read_table(spark, data_dir, "game_log")
    return game_log.final_score_check(actions, log)


def play_by_play_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds are archived for each game expected to have play-by-play data."""
    return game_log.play_by_play_coverage(
        read_table(spark, data_dir, "game_log"), *read_feeds(spark, data_dir)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two play-by-play feeds for each game."""
    return plays.feed_reconciliation(*read_feeds(spark, data_dir))


def scoring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actions whose action type is inconsistent with the running score."""
    return plays.scoring_audit(
        build_timeline(read_table(spark, data_dir, "play_actions"))
    )


def play_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the actions per game that arrived out of order by game clock or action number."""
    return plays.play_order_audit(read_table(spark, data_dir, "play_actions"))


def unknown_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players referenced in plays who are missing from the player list or have no profile."""
    table_names = "play_participants", "player_list", "player_records"
    return plays.unknown_players(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
