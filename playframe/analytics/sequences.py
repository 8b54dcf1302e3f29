"""Sequences (n-grams) of consecutive plays."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, col, concat, count, when

from playframe.operators.ordered import previous_non_null
from playframe.operators.per_game import build_game_ordering, materialize_if_oversized
from playframe.storage.parquet import materialize_measured


def play_token() -> Column:
    """Return the play type, suffixed with '+' for scoring plays."""
    return concat("type", when(col("points") > 0, "+").otherwise(""))


def collect_recent_tokens(timeline: DataFrame, token: Column, length: int) -> DataFrame:
    """For each play with a token, collect the game's last `length` tokens into `tokens`, left-padded with nulls."""
    plays = materialize_if_oversized(
        timeline.select("game_id", "seq", token.alias("back_0")).dropna()
    )
    ordering = build_game_ordering(plays)
    for lag in range(1, length):
        plays = ordering.scan(
            plays, **{f"back_{lag}": previous_non_null(f"back_{lag - 1}")}
        )
    lag_columns = (f"back_{lag}" for lag in reversed(range(length)))
    return plays.select("game_id", "seq", array(*lag_columns).alias("tokens"))


def find_frequent_sequences(
    timeline: DataFrame, length: int = 4, min_share: float = 0.002
) -> DataFrame:
    """Find play type sequences that account for at least `min_share` of all sequences of that length.

    Play types have low cardinality, so partial aggregation leaves a few thousand rows per task and no sketch is needed.
    """
    ngrams = collect_recent_tokens(timeline, col("type"), length).filter(
        col("tokens")[0].isNotNull()
    )
    by_pattern = ngrams.groupBy(array_join("tokens", ">").alias("pattern"))
    counts, metrics = materialize_measured(
        by_pattern.agg(count("*").alias("occurrences")), all=F.sum("occurrences")
    )
    return counts.filter(
        col("occurrences")
        >= math.ceil(Fraction(str(min_share)) * (metrics["all"] or 0))
    )
