"""Export a self-contained subset of the response store: selected games and all of their participants.

    <path>/raw_plays_v2/   <path>/raw_plays_v3/   <path>/raw_players/   <path>/players/   <path>/manifest/

The manifest is written last, so its presence marks the extract as complete.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, lit

from playframe.operators.columns import rename_project
from playframe.plans.players import build_player_profiles
from playframe.plans.timeline import SLOTS
from playframe.sources.decode import actions_decode, result_set_decode
from playframe.sources.requests import (
    ACTIONS,
    PARTICIPANTS,
    PROFILES,
    game_key,
    player_key,
)
from playframe.sources.responses import get_endpoint_responses
from playframe.sources.schemas import (
    ACTION_COLUMNS,
    PARTICIPANT_COLUMNS,
    PLAYER_COLUMNS,
)
from playframe.storage.parquet import materialize, write_table


@dataclass(frozen=True)
class ExportResult:
    """The written `rows` and their manifest `entries`, one per requested ID."""

    rows: DataFrame
    entries: DataFrame


def _build_requests(
    ids: DataFrame, id_column: str, key_fn: Callable[[Column], Column]
) -> DataFrame:
    distinct_ids = (
        rename_project(ids, id=col(id_column).cast("string")).dropna().distinct()
    )
    return distinct_ids.withColumn("request_key", key_fn(col("id")))


@dataclass(frozen=True)
class Extractor:
    """Exports datasets by ID. Each export can run independently and ignores null IDs, duplicates and row order."""

    responses: DataFrame
    path: str

    def raw_plays_v2(self, game_ids: DataFrame) -> ExportResult:
        decode = partial(result_set_decode, columns=PARTICIPANT_COLUMNS)
        return self._export(
            "raw_plays_v2",
            PARTICIPANTS,
            _build_requests(game_ids, "game_id", game_key),
            decode,
        )

    def raw_plays_v3(self, game_ids: DataFrame) -> ExportResult:
        decode = partial(actions_decode, columns=ACTION_COLUMNS)
        return self._export(
            "raw_plays_v3",
            ACTIONS,
            _build_requests(game_ids, "game_id", game_key),
            decode,
        )

    def raw_players(self, player_ids: DataFrame) -> ExportResult:
        decode = partial(result_set_decode, columns=PLAYER_COLUMNS)
        return self._export(
            "raw_players",
            PROFILES,
            _build_requests(player_ids, "player_id", player_key),
            decode,
        )

    def players(self, player_ids: DataFrame) -> ExportResult:
        def decode_profiles(responses: DataFrame) -> DataFrame:
            return build_player_profiles(
                result_set_decode(responses, PLAYER_COLUMNS), "request_key"
            )

        return self._export(
            "players",
            PROFILES,
            _build_requests(player_ids, "player_id", player_key),
            decode_profiles,
        )

    def games(self, game_ids: DataFrame) -> DataFrame:
        """Write all four tables for the given games, then write and return the manifest."""
        game_ids = materialize(game_ids.select("game_id"))
        participants = self.raw_plays_v2(game_ids)
        slot_ids = participants.rows.select(
            explode(array(*(f"{slot}_id" for slot in SLOTS))).alias("player_id")
        )
        player_ids = materialize(slot_ids.filter(col("player_id") != 0).distinct())
        exports = (
            participants,
            self.raw_plays_v3(game_ids),
            self.raw_players(player_ids),
            self.players(player_ids),
        )
        return write_table(
            reduce(DataFrame.union, (export.entries for export in exports)),
            f"{self.path}/manifest",
        )

    def _export(
        self,
        dataset: str,
        endpoint: str,
        requests: DataFrame,
        decode: Callable[[DataFrame], DataFrame],
    ) -> ExportResult:
        # Responses are read twice because empty ones still have a fetch time. Materialize to validate them only once.
        responses = materialize(
            get_endpoint_responses(
                self.responses, endpoint, requests.select("request_key")
            )
        )
        written_df = write_table(
            decode(responses.drop("fetched_at")), f"{self.path}/{dataset}"
        )
        row_counts = written_df.groupBy("request_key").agg(
            count("*").alias("row_count")
        )
        response_stats = responses.select("request_key", "fetched_at").join(
            row_counts, "request_key", "left"
        )
        entries = requests.join(response_stats, "request_key", "left").fillna(
            {"row_count": 0}
        )
        return ExportResult(
            written_df,
            entries.select(
                lit(dataset).alias("dataset"), "id", "row_count", "fetched_at"
            ),
        )
