"""Top-N rows per group.

Spark applies these limits both before and after the shuffle, so even a key with a billion rows
shuffles only the top rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key in the given sort order."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], *tiebreakers: str
) -> DataFrame:
    """Return the latest row for each key by `fetched_at`, breaking ties by `tiebreakers` ascending, nulls last."""
    return get_first_per_key(
        rows, keys, desc("fetched_at"), *map(asc_nulls_last, tiebreakers)
    )


def get_top_ranked(
    rows: DataFrame, keys: Sequence[str], max_rank: int, *order: Column | str
) -> DataFrame:
    """Return each key's rows ranked up to `max_rank`, with the rank as `place`. Ties share a rank and are all kept."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= max_rank)
