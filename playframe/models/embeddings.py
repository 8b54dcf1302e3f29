"""Dense player embeddings learned from play-by-play sequences.

Skip-gram embeddings factorise the pointwise mutual information (PMI) matrix of items and their contexts
(Levy and Goldberg, 2014). This module computes that matrix once and factorises it with alternating least squares
(ALS), so training iterations never rescan the plays and no single machine has to hold all the vectors.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from playframe.analytics.roles import explode_event_roles
from playframe.analytics.sequences import play_token
from playframe.functions.numbers import l2_norm
from playframe.functions.plays import get_participant_at_slot
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import previous_non_null
from playframe.operators.per_game import build_game_ordering
from playframe.operators.skew import salted_join
from playframe.storage.parquet import materialize, materialize_measured

# Player and context IDs are assigned within this many hash buckets of roughly equal size.
_NUM_ID_BUCKETS = 4_096
# ALS needs a positive entry for every player and context. Each has a non-negative entry before this shift.
_SHIFT = 1e-6
DEFAULT_NUM_BLOCKS = 4


def count_player_contexts(events: DataFrame) -> DataFrame:
    """Return the `count` of mentions for each `player_id` and `context`.

    A mention's contexts are the player's own action, the previous and next plays, and the actors of those plays.
    The action captures playing style, while the actors capture player co-occurrence. `own` flags the action
    context, which every mention has.
    """
    play = struct(
        *alias_columns(token=play_token(), actor=get_participant_at_slot("players", 0))
    )
    plays = events.filter(col("type").isNotNull()).withColumn("play", play)
    ordering = build_game_ordering(plays)
    plays = ordering.backwards().scan(
        ordering.scan(plays, before=previous_non_null("play")),
        after=previous_non_null("play"),
    )
    neighbour_cols = "before", "after"

    def encode_context(*parts: Column | str) -> Column:
        return to_json(array(*parts))

    contexts = array(
        encode_context("role", lit("own"), "play.token", "sub_type"),
        *(
            encode_context("role", lit(side), f"{side}.token")
            for side in neighbour_cols
        ),
        *(col(f"{side}.actor").cast("string") for side in neighbour_cols),
    )
    return (
        explode_event_roles(plays)
        .select("player_id", posexplode(contexts).alias("kind", "context"))
        .filter(col("context").isNotNull())
        .groupBy("player_id", "context", (col("kind") == 0).alias("own"))
        .count()
    )


def train_player_embeddings(
    events: DataFrame,
    dimensions: int = 16,
    iterations: int = 6,
    seed: int = 0,
    blocks: int = DEFAULT_NUM_BLOCKS,
) -> DataFrame:
    """Return `mentions` and a unit-length `embedding` for each player mentioned in a play.

    Players with similar styles or co-occurring players get similar embeddings. `blocks` sets the ALS parallelism.
    Like the seed, it affects the random initialisation, so it is never adjusted automatically.
    """
    counts, metrics = materialize_measured(
        count_player_contexts(events), all=F.sum("count"), pairs=count("*")
    )
    mentions = F.sum(when(col("own"), col("count")))
    players = _aggregate_with_int_ids(
        counts, "player_id", "number", player_count=F.sum("count"), mentions=mentions
    )
    if not metrics["pairs"]:
        return rename_project(
            players, "player_id", "mentions", embedding=array().cast("array<double>")
        )

    als = ALS(
        rank=dimensions, maxIter=iterations, implicitPrefs=True, seed=seed
    ).setNumBlocks(blocks)
    factors = als.fit(
        _compute_weighted_pmi(counts, players, metrics["all"])
    ).userFactors

    vectors = rename_project(
        factors, number="id", vector=col("features").cast("array<double>")
    )
    unit_vector = transform("vector", lambda value: value / col("length"))
    player_vectors = players.join(
        vectors.withColumn("length", l2_norm("vector")), "number"
    )
    return materialize(
        rename_project(player_vectors, "player_id", "mentions", embedding=unit_vector)
    )


def _compute_weighted_pmi(
    counts: DataFrame, players: DataFrame, total_count: int
) -> DataFrame:
    """Compute PMI weighted by sqrt(count). ALS treats the sign as preference and the magnitude as confidence."""
    contexts = _aggregate_with_int_ids(
        counts, "context", "item", context_count=F.sum("count")
    )
    pairs = salted_join(counts, contexts, ["context"], spread_by=["player_id"])
    pairs = salted_join(
        pairs, players, ["player_id"], spread_by=["context"], key_counts_from=counts
    )
    lift = col("count") / col("player_count") * total_count / col("context_count")
    return rename_project(
        pairs, "item", user="number", rating=(log(lift) + _SHIFT) * sqrt("count")
    )


def _aggregate_with_int_ids(
    counts: DataFrame, key: str, id_col: str, **aggregations: Column
) -> DataFrame:
    """Aggregate by `key` and add a unique 32-bit integer ID in `id_col`, as ALS requires."""
    bucket = pmod(F.hash(key), _NUM_ID_BUCKETS)
    int_id = (
        row_number().over(Window.partitionBy(bucket).orderBy(key)) * _NUM_ID_BUCKETS
        + bucket
    )
    return materialize(
        counts.groupBy(key)
        .agg(*alias_columns(**aggregations))
        .withColumn(id_col, int_id)
    )
