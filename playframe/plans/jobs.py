"""Jobs that build and update the games, plays and players tables.

Tables are written with nested structs and returned flattened.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from playframe.functions.games import has_play_by_play
from playframe.operators.per_game import drop_copies
from playframe.operators.ranking import get_latest_per_key
from playframe.plans import games, timeline
from playframe.plans.backfill import COUNT_COLUMNS, SEASONS_PER_STEP, SeasonArchive
from playframe.plans.export import export_archive
from playframe.plans.extract import Extractor
from playframe.plans.loading import (
    find_empty_responses,
    plan_requests,
    find_pending_requests,
)
from playframe.plans.players import (
    flatten_players,
    get_latest_records,
    build_player_profiles,
    build_profile_history,
)
from playframe.plans.plays import (
    flatten_plays,
    build_plays_from_responses,
    build_typed_plays,
)
from playframe.plans.recovery import get_known_last_names, recover_participants
from playframe.plans.refresh import PlaysStore
from playframe.plans.upserts import (
    open_games_table,
    upsert_games,
    upsert_players,
    open_players_table,
)
from playframe.sources.decode import result_set_decode
from playframe.sources.feeds import raw_games, raw_players
from playframe.sources.requests import FIRST_YEAR, LAST_YEAR, SEASON_LISTS
from playframe.sources.responses import filter_by_endpoint, filter_valid_responses
from playframe.sources.schemas import GAME_LOG_COLUMNS
from playframe.sources.tables import Ids, read_feeds, read_ids, read_table
from playframe.storage.folders import new_scratch_path
from playframe.storage.parquet import materialize, write_table


def _read_listed_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_list").select(
        col("id").alias("player_id")
    )


def games_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Write the completed games from the stored season lists, newest first."""
    game_log = raw_games(
        read_table(spark, data_dir, "responses"), first_year, last_year, strict=strict
    )
    # Materialize first: a global sort samples its input, which would decode every response body twice.
    return write_table(
        games.sort_games_newest_first(
            materialize(games.get_completed_games(game_log, strict=strict))
        ),
        output,
    )


def plays_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    game_ids: Ids = None,
    strict: bool = False,
) -> DataFrame:
    """Write typed plays from the two feeds of all stored games, or only those in the `game_ids` table."""
    plays = build_plays_from_responses(
        read_table(spark, data_dir, "responses"),
        read_ids(spark, game_ids),
        strict=strict,
    )
    return flatten_plays(write_table(plays, output))


def players_build(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    player_ids: Ids = None,
    strict: bool = False,
) -> DataFrame:
    """Write typed profiles from stored responses for all listed players, or those in the `player_ids` table."""
    selected_ids = (
        _read_listed_player_ids(spark, data_dir)
        if player_ids is None
        else read_ids(spark, player_ids)
    )
    records = raw_players(
        read_table(spark, data_dir, "responses"), selected_ids, strict=strict
    )
    return flatten_players(
        write_table(build_player_profiles(records, strict=strict), output)
    )


def recent_plays(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    count: int = 30,
    strict: bool = False,
) -> DataFrame:
    """Write typed plays for the latest completed games in the stored responses."""
    responses = read_table(spark, data_dir, "responses")
    completed_games = materialize(
        games.get_completed_games(raw_games(responses, strict=strict), strict=strict)
    )
    latest_games = games.latest_games(completed_games, count)
    return flatten_plays(
        write_table(
            build_plays_from_responses(responses, latest_games, strict=strict), output
        )
    )


def archive_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode the stored responses into the four flat tables used by the audits, statistics and models."""
    return export_archive(
        read_table(spark, data_dir, "responses"),
        output or new_scratch_path(spark, "archive"),
    )


def game_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    game_ids: Ids = None,
) -> DataFrame:
    """Export both raw feeds and all participant profiles for the selected games, and return the manifest.

    If no `game_ids` table is given, export all completed games from seasons with play-by-play data.
    """
    responses = read_table(spark, data_dir, "responses")
    selected_games = read_ids(spark, game_ids)
    if selected_games is None:
        selected_games = games.get_completed_games(raw_games(responses)).filter(
            has_play_by_play(col("season"))
        )
    return Extractor(responses, output or new_scratch_path(spark, "extract")).games(
        selected_games
    )


def games_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the completed games from the archived game log, newest first."""
    completed_games = games.get_completed_games(
        read_table(spark, data_dir, "game_log"), strict=strict
    )
    return write_table(games.sort_games_newest_first(completed_games), output)


def plays_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write typed plays from the two archived feeds."""
    return flatten_plays(
        write_table(
            build_typed_plays(*read_feeds(spark, data_dir), strict=strict), output
        )
    )


def players_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write one typed profile per archived player, using the latest record."""
    records = get_latest_records(read_table(spark, data_dir, "player_records"))
    return flatten_players(
        write_table(build_player_profiles(records, strict=strict), output)
    )


def league_games_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed games in which both teams are in the team list."""
    completed_games = games.get_completed_games(read_table(spark, data_dir, "game_log"))
    return games.filter_league_games(
        completed_games, read_table(spark, data_dir, "team_list")
    )


def score_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running home and away scores, score changes and points for each action."""
    scored_actions = timeline.build_timeline(
        read_table(spark, data_dir, "play_actions")
    )
    return scored_actions.select(
        "game_id", "seq", "home", "away", "home_change", "away_change", "points"
    )


def attach_participants(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Join each action to its three participant slots from the participant feed."""
    actions, participants = read_feeds(spark, data_dir)
    joined_df = timeline.attach_participants(
        drop_copies(actions), participants, strict=strict
    )
    return joined_df.select("game_id", "seq", "action_number", "players", "candidates")


def participant_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each action's three participant slots from its description, without the participant feed."""
    last_names = get_known_last_names(
        read_table(spark, data_dir, "player_list"),
        read_table(spark, data_dir, "player_records"),
    )
    return recover_participants(read_table(spark, data_dir, "play_actions"), last_names)


def request_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """List all requests needed for a full load."""
    responses = read_table(spark, data_dir, "responses")
    return plan_requests(
        responses, _read_listed_player_ids(spark, data_dir), first_year, last_year
    )


def pending_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Write the fetch queue: planned requests that have no valid response yet."""
    planned_requests = request_plan(
        spark, data_dir, first_year=first_year, last_year=last_year
    )
    return write_table(
        find_pending_requests(
            planned_requests, read_table(spark, data_dir, "responses")
        ),
        output,
    )


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requests whose latest response is an error message or an empty list, with their call counts."""
    return find_empty_responses(
        read_table(spark, data_dir, "responses"),
        read_table(spark, data_dir, "api_requests"),
    )


def games_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert all stored season lists into a games table, initializing it from the archived game log if needed."""
    table = open_games_table(spark, output or new_scratch_path(spark, "games"))
    if not table.exists():
        upsert_games(table, read_table(spark, data_dir, "game_log"))
    season_lists = filter_valid_responses(
        filter_by_endpoint(read_table(spark, data_dir, "responses"), SEASON_LISTS)
    )
    upsert_games(
        table, result_set_decode(season_lists, GAME_LOG_COLUMNS, name_of=lower)
    )
    if compact:
        table.compact()
    return table.read()


def players_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert the stored profiles into a players table, initializing it from the archived records if needed."""
    table = open_players_table(spark, output or new_scratch_path(spark, "players"))
    if not table.exists():
        archived_records = get_latest_records(
            read_table(spark, data_dir, "player_records")
        )
        table.replace(build_player_profiles(archived_records, "fetched_at"))
    fetched_records = raw_players(read_table(spark, data_dir, "responses")).dropna(
        subset=["person_id"]
    )
    latest_records = get_latest_per_key(
        fetched_records, ["person_id"], "request_key", "seq"
    )
    outcomes = upsert_players(
        table, build_player_profiles(latest_records, "fetched_at")
    )
    if compact:
        table.compact()
    return flatten_players(
        table.read().join(outcomes, "player_id", "left").fillna({"outcome": "kept"})
    )


def season_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    seasons_per_step: int = SEASONS_PER_STEP,
) -> DataFrame:
    """Backfill games and plays partitioned by season, resuming any interrupted run, and return the manifest."""
    archive = SeasonArchive(
        spark, output or new_scratch_path(spark, "seasons"), first_year, last_year
    )
    archive.publish(
        read_table(spark, data_dir, "game_log"),
        *read_feeds(spark, data_dir),
        seasons_per_step,
    )
    return (
        archive.manifest.read()
        .filter(col("game_rows") > 0)
        .select("season", *COUNT_COLUMNS)
    )


def player_profile_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every version of each archived profile with its validity interval (SCD Type 2)."""
    history = write_table(
        build_profile_history(read_table(spark, data_dir, "player_records")), output
    )
    version_columns = "valid_from", "valid_to", "fetches"
    return history.select(
        "player_id", "version", *version_columns, "weight", "position", "to_year"
    )


def plays_update(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Update a stored plays table from a batch of responses and return its per-game totals."""
    store = PlaysStore(spark, output or new_scratch_path(spark, "plays"))
    store.refresh(read_table(spark, data_dir, "responses"))
    if compact:
        store.compact()
    return store.summary()
