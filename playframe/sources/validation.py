"""Response validation and quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, get, when

from playframe.functions.documents import (
    parse_action_document,
    parse_first_result_set,
    json_kind,
    build_action_schema,
)
from playframe.sources.requests import ACTIONS
from playframe.sources.responses import deduplicate_fetches
from playframe.storage.parquet import write_table


def envelope_row_count(
    endpoint: Column, body: Column, *, need_headers: bool = False
) -> Column:
    """Return the number of rows in the endpoint's response envelope, or null if the row array is missing."""
    action_count = array_size(
        parse_action_document(body, build_action_schema(["actionNumber"]))["actions"]
    )
    result_sets = array(parse_first_result_set(body))
    if need_headers:
        result_sets = F.filter(
            result_sets, lambda result_set: result_set["headers"].isNotNull()
        )
    return (
        when(endpoint == ACTIONS, action_count)
        .otherwise(array_size(get(result_sets, 0)["rowSet"]))
        .cast("long")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `status` (not_json, json_null, no_envelope, empty or ok) and the envelope's `row_count`."""
    body_kind = col("_kind")
    row_count = col("row_count")
    row_count_expr = when(
        body_kind == "value",
        envelope_row_count(col("endpoint"), col("body"), need_headers=True),
    )
    status = (
        when(body_kind.isNull(), "not_json")
        .when(body_kind == "null", "json_null")
        .when(row_count.isNull(), "no_envelope")
        .when(row_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        responses.withColumn("_kind", json_kind(col("body")))
        .withColumn("row_count", row_count_expr)
        .select(*responses.columns, status.alias("status"), "row_count")
    )


def quarantine_responses(responses: DataFrame, output: str | None = None) -> DataFrame:
    """Write deduplicated fetches with their body and status, partitioned by disposition, and return them all.

    Fetches with an envelope go to `<output>/disposition=accepted`, the rest to `disposition=quarantined`.
    """
    disposition = when(col("status").isin("ok", "empty"), "accepted").otherwise(
        "quarantined"
    )
    classified_df = classify_responses(deduplicate_fetches(responses)).withColumn(
        "disposition", disposition
    )
    return write_table(classified_df, output, partition_by=["disposition"])
