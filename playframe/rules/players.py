"""Jobs for inspecting the transformation rules of the players table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playframe.functions import dates, players, text
from playframe.operators import columns
from playframe.rules.effects import build_value_mapping
from playframe.sources.tables import read_table


def _read_player_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_records")


def rename_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pass-through columns of each player record, renamed to match the profile schema."""
    column_mapping = {
        "player_id": "person_id",
        "college": "school",
        "country": "country",
    }
    return columns.rename_project(
        _read_player_records(spark, data_dir), "fetched_at", **column_mapping
    )


def player_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the profile name built from each distinct first and last name."""
    name = players.player_name(col("first_name"), col("last_name"))
    return build_value_mapping(
        _read_player_records(spark, data_dir), "first_name", "last_name", name=name
    )


def parse_birthday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each distinct raw birthdate is parsed."""
    return build_value_mapping(
        _read_player_records(spark, data_dir),
        "birthdate",
        birthday=dates.parse_birthday(col("birthdate")),
    )


def height_inches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct raw height converted to inches."""
    return build_value_mapping(
        _read_player_records(spark, data_dir),
        "height",
        inches=players.height_inches(col("height")),
    )


def parse_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct raw weight parsed as an integer number of pounds."""
    return build_value_mapping(
        _read_player_records(spark, data_dir),
        "weight",
        pounds=text.parse_integer(col("weight")),
    )


def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each distinct raw position parsed into an array."""
    return build_value_mapping(
        _read_player_records(spark, data_dir),
        "position",
        positions=players.player_positions(col("position")),
    )


def years_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the career span derived from each distinct first and last season."""
    career_span = players.years_active(col("from_year"), col("to_year"))
    return build_value_mapping(
        _read_player_records(spark, data_dir),
        "from_year",
        "to_year",
        years_active=career_span,
    )


def player_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the draft struct built from each distinct draft year and pick."""
    draft = players.player_draft(col("draft_year"), col("draft_number"))
    return build_value_mapping(
        _read_player_records(spark, data_dir), "draft_year", "draft_number", draft=draft
    )


def league_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which raw league flag values are parsed as true."""
    return build_value_mapping(
        _read_player_records(spark, data_dir),
        "nba_flag",
        is_nba=players.league_flag(col("nba_flag")),
    )
