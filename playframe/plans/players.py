"""Build typed player profiles and their version history from raw player records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playframe.functions.dates import truncate_to_minute, parse_birthday
from playframe.functions.players import (
    height_inches,
    league_flag,
    player_draft,
    player_name,
    player_positions,
    years_active,
)
from playframe.functions.text import parse_integer
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import Ordering, previous_non_null
from playframe.operators.ranking import get_latest_per_key

PLAYERS_SCHEMA = (
    "player_id bigint, name array<string>, college string, birthday date, country string, height bigint, "
    "weight bigint, positions array<string>, years_active array<bigint>, "
    "draft struct<year: string, position: string>, is_nba boolean"
)


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the most recently fetched raw record for each player."""
    return get_latest_per_key(records, ["person_id"])


def build_player_profiles(
    records: DataFrame, *extra_columns: str, strict: bool = False
) -> DataFrame:
    """Build one typed profile per record, with `extra_columns` from the record appended.

    Unparseable heights, weights and birthdates become null. With `strict`, an unparseable birthdate fails the job.
    """
    return rename_project(
        records,
        player_id="person_id",
        name=player_name(col("first_name"), col("last_name")),
        college="school",
        birthday=parse_birthday(col("birthdate"), strict=strict),
        country="country",
        height=height_inches(col("height")),
        weight=parse_integer(col("weight")),
        positions=player_positions(col("position")),
        years_active=years_active(col("from_year"), col("to_year")),
        draft=player_draft(col("draft_year"), col("draft_number")),
        is_nba=league_flag(col("nba_flag")),
        **{name: name for name in extra_columns},
    )


def flatten_players(profiles: DataFrame) -> DataFrame:
    """Flatten the `draft` struct into `draft_year` and `draft_position` columns."""
    draft_index = profiles.columns.index("draft")
    draft_columns = alias_columns(
        draft_year="draft.year", draft_position="draft.position"
    )
    return profiles.select(
        *profiles.columns[:draft_index],
        *draft_columns,
        *profiles.columns[draft_index + 1 :],
    )


def build_profile_history(records: DataFrame) -> DataFrame:
    """Return every version of each player's raw record with its validity interval (SCD Type 2).

    Consecutive fetches with identical profile columns form one version. `valid_to` is null for the current version.
    """
    records = records.withColumnRenamed("person_id", "player_id")
    profile_columns = [
        name for name in records.columns if name not in ("player_id", "fetched_at")
    ]
    ordering = Ordering(
        ["player_id"], ["fetched_at"], block=truncate_to_minute(col("fetched_at"))
    ).fitted(records)
    deduplicated = ordering.drop_copies(ordering.thin_piles(records))
    versions = (
        ordering.number_runs(deduplicated, profile_columns, "version")
        .groupBy("player_id", "version", *profile_columns)
        .agg(*alias_columns(fetched_at=F.min("fetched_at"), fetches=count("*")))
    )
    with_valid_to = ordering.backwards().scan(
        versions, valid_to=previous_non_null("fetched_at")
    )
    validity_columns = col("fetched_at").alias("valid_from"), "valid_to"
    return with_valid_to.select(
        "player_id", "version", *validity_columns, "fetches", *profile_columns
    )
