"""Streaming jobs. Each processes all available input and returns its table, or runs until stopped if `every` is set.

Checkpoints are stored under `output`, so a later run with the same directory processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from playframe.plans.plays import flatten_plays
from playframe.sources.tables import stream_table
from playframe.storage.folders import new_scratch_path
from playframe.streaming.feed_join import FeedJoinTable
from playframe.streaming.live_table import LiveTable
from playframe.streaming.responses import LatestResponses, FetchHealth, LivePlays
from playframe.streaming.scoreboard import Scoreboard
from playframe.streaming.standings import LiveStandings


def _run_live_table(
    kind: type[LiveTable],
    streams: list[DataFrame],
    output: str | None,
    every: str | None,
    compact: bool,
) -> DataFrame:
    spark = streams[0].sparkSession
    table = kind(spark, output or new_scratch_path(spark, "stream"))
    table.run(*streams, every=every)
    if compact:
        table.compact()
    return table.read()


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    compact: bool = False
) -> DataFrame:
    """Maintain the latest valid response for each request and quarantine invalid bodies."""
    return _run_live_table(
        LatestResponses,
        [stream_table(spark, data_dir, "responses")],
        output,
        every,
        compact,
    )


def stream_plays(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    compact: bool = False
) -> DataFrame:
    """Publish a game's plays once both feeds have arrived, and replace them when either is refetched."""
    return flatten_plays(
        _run_live_table(
            LivePlays,
            [stream_table(spark, data_dir, "responses")],
            output,
            every,
            compact,
        )
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    compact: bool = False
) -> DataFrame:
    """Monitor fetch volume and the invalid response rate per endpoint and hour."""
    return _run_live_table(
        FetchHealth,
        [stream_table(spark, data_dir, "responses")],
        output,
        every,
        compact,
    )


def stream_standings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    compact: bool = False
) -> DataFrame:
    """Maintain season standings from game log rows, handling duplicates and corrections."""
    return _run_live_table(
        LiveStandings,
        [stream_table(spark, data_dir, "game_log")],
        output,
        every,
        compact,
    )


def stream_scoreboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    compact: bool = False
) -> DataFrame:
    """Maintain a live scoreboard for every game."""
    return _run_live_table(
        Scoreboard,
        [stream_table(spark, data_dir, "play_actions")],
        output,
        every,
        compact,
    )


def stream_feed_join(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    compact: bool = False
) -> DataFrame:
    """Join actions to their participants as the two feeds arrive independently."""
    feeds = [
        stream_table(spark, data_dir, name)
        for name in ("play_actions", "play_participants")
    ]
    return _run_live_table(FeedJoinTable, feeds, output, every, compact)
