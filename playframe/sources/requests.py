"""Requests to the stats API. A request is identified by an endpoint and a key that encodes its parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    format_string,
    lit,
    regexp_extract,
    sort_array,
    substring,
    transform,
    when,
)

SEASON_LISTS = "leaguegamefinder"
PARTICIPANTS = "playbyplayv2"
ACTIONS = "playbyplayv3"
PROFILES = "commonplayerinfo"

REQUEST_KEY_COLUMNS = ["endpoint", "request_key"]
FETCH_KEY_COLUMNS = [*REQUEST_KEY_COLUMNS, "fetched_at"]

# Range of season start years covered by a full load.
FIRST_YEAR = 1983
LAST_YEAR = 2025

# Setting both period bounds to 0 requests the whole game.
_GAME_KEY_PREFIX = "EndPeriod=0&GameID="
_GAME_KEY_SUFFIX = "&StartPeriod=0"


def build_request_key(params: Column) -> Column:
    """Build a request key of sorted `name=value` pairs joined by `&`, skipping pairs with a null name or value."""
    non_null_params = F.filter(
        params, lambda pair: pair["name"].isNotNull() & pair["value"].isNotNull()
    )
    formatted_params = transform(
        sort_array(non_null_params),
        lambda pair: concat_ws("=", pair["name"], pair["value"]),
    )
    return concat_ws("&", formatted_params)


def game_key(game_id: Column) -> Column:
    """Build a game's request key, which is the same for both play-by-play feeds."""
    return concat(lit(_GAME_KEY_PREFIX), game_id, lit(_GAME_KEY_SUFFIX))


def requested_game(request_key: Column) -> Column:
    """Extract the game ID from a key built by `game_key`, or return null for any other key."""
    pattern = rf"(?s)\A{_GAME_KEY_PREFIX}(.*){_GAME_KEY_SUFFIX}\z"
    return when(request_key.rlike(pattern), regexp_extract(request_key, pattern, 1))


def player_key(player_id: Column) -> Column:
    """Build the request key for a player's profile."""
    return concat(lit("PlayerID="), player_id.cast("string"))


def _season_names(year: Column) -> tuple[Column, Column]:
    """Return the API's names for a year's regular season (1999-00) and postseason (1999)."""
    return format_string("%d-%02d", year, (year + 1) % 100), year.cast("string")


def build_season_range(
    spark: SparkSession, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return one `season` row per year in an inclusive range, or no rows if the range is reversed."""
    return spark.range(first_year, last_year + 1, numPartitions=1).toDF("season")


def build_season_keys(seasons: DataFrame) -> DataFrame:
    """Return two rows per `season`, with the `kind` and `request_key` of its regular season and postseason."""
    regular_key, postseason_key = (
        concat(lit("Season="), name) for name in _season_names(col("season"))
    )
    keys = create_map(
        lit("regular_season"), regular_key, lit("postseason"), postseason_key
    )
    return seasons.select("season", explode(keys).alias("kind", "request_key"))


def requested_season(request_key: Column) -> Column:
    """Extract the start year of the `Season` parameter, ignoring other parameters; null if missing or invalid."""
    season_name = regexp_extract(
        request_key, r"(?:\A|&)Season=([0-9]{4}(?:-[0-9]{2})?)(?:&|\z)", 1
    )
    year = substring(season_name, 1, 4).try_cast("long")
    return when(season_name.isin(*_season_names(year)), year)
