"""Union result sets by position under a single header, to expose the column misalignment this can cause."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, lit, min_by, when

from playframe.functions.documents import parse_first_result_set, quote_json_literals
from playframe.operators.columns import rename_project
from playframe.sources.decode import explode_entries
from playframe.storage.parquet import write_table


class PositionalUnionResult(NamedTuple):
    """Rows as `cells` arrays, split into those matching the length of `header` (`stacked`) and the rest (`set_aside`)."""

    header: list[str]
    stacked: DataFrame
    set_aside: DataFrame

    def cell(self, name: str) -> Column:
        """Return the cell at the position of `name` in the common header, or null if `name` is not in it."""
        return get("cells", self.header.index(name) if name in self.header else -1)


def union_result_sets_by_position(
    responses: DataFrame, output: str | None = None
) -> PositionalUnionResult:
    """Write all result set rows using the header of the smallest `request_key`, partitioned by `outcome`."""
    quoted_df = responses.withColumn("body", quote_json_literals(col("body")))
    result_sets = quoted_df.select(
        "request_key", parse_first_result_set(col("body")).alias("set")
    )
    headers = col("set.headers")
    rows = col("set.rowSet")
    is_complete = headers.isNotNull() & rows.isNotNull()
    common_header = (
        result_sets.agg(min_by(headers, when(is_complete, col("request_key")))).first()[
            0
        ]
        or []
    )
    classified_df = rename_project(
        explode_entries(result_sets, when(is_complete, rows), "request_key", headers),
        "request_key",
        "seq",
        cells="entry",
        same_header=col("headers") == lit(common_header).cast("array<string>"),
        outcome=when(array_size("entry") == len(common_header), "stacked").otherwise(
            "set_aside"
        ),
    )
    written_df = write_table(classified_df, output, partition_by=["outcome"])
    outcome = col("outcome")
    return PositionalUnionResult(
        common_header,
        written_df.filter(outcome == "stacked"),
        written_df.filter(outcome == "set_aside"),
    )
