"""A second-order Markov model of play types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from playframe.analytics.sequences import play_token, collect_recent_tokens
from playframe.storage.parquet import materialize

_CONTEXT_COLUMNS = ["first_token", "second_token"]


def fit_next_play_model(timeline: DataFrame) -> DataFrame:
    """Estimate the probability of each observed `next_token` given the previous two, with add-one smoothing."""
    token_cols = (
        col("tokens")[i].alias(name)
        for i, name in enumerate([*_CONTEXT_COLUMNS, "next_token"])
    )
    trigrams = collect_recent_tokens(timeline, play_token(), 3).groupBy(*token_cols)
    counts = materialize(trigrams.agg(count("*").alias("observations")))
    # The first two plays of a game have no full context, but their tokens are part of the vocabulary.
    vocabulary_size = counts.select("next_token").distinct().count()
    context_totals = counts.groupBy(*_CONTEXT_COLUMNS).agg(
        F.sum("observations").alias("in_context")
    )
    probability = (col("observations") + 1) / (col("in_context") + vocabulary_size)
    return counts.join(context_totals, _CONTEXT_COLUMNS).select(
        *counts.columns, probability.alias("probability")
    )
