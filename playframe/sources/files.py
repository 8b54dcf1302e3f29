"""Read and import JSON files that each contain one response, laid out as

    <folder>/<endpoint>/<fetch time>_<percent-encoded request key>.json

with a fetch time such as 2025-01-31T18-15-00.000000. If the name has no valid timestamp, the file's
modification time is used. Names too long for the file system are split across subfolders: each segment
except the last ends with a plus sign, and the next segment starts with one.
"""

from datetime import datetime
from urllib.parse import quote, unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    convert_timezone,
    count_if,
    element_at,
    lit,
    regexp_extract,
    replace,
    split,
    struct,
    translate,
    try_url_decode,
    try_validate_utf8,
    when,
)

from playframe.functions.documents import is_valid_body
from playframe.functions.numbers import sum_if
from playframe.operators.columns import alias_columns, rename_project
from playframe.sources.validation import envelope_row_count
from playframe.storage.folders import list_first_subfolders
from playframe.storage.parquet import rebalance_for_write, write_table

_FILE_NAME_PATTERN = r"(?s)\A(?:([0-9-]{10})T([0-9.-]+)_)?(.*)\.json\z"
_CONTINUATION_MARKER = "+/+"
_PATH_SEGMENT_LENGTH = 200
# Observed metrics do not support grouping, so each endpoint needs its own aggregate expressions.
_MAX_OBSERVED_ENDPOINTS = 32
_COUNT_COLUMNS = ("files", "bytes", "valid_files", "data_rows")
_TOTALS_SCHEMA = pa.schema(
    {"endpoint": pa.string(), **dict.fromkeys(_COUNT_COLUMNS, pa.int64())}
)


def response_file_path(endpoint: str, request_key: str, fetched_at: datetime) -> str:
    """Return the path a fetcher should write a response to, relative to the root folder."""
    name = f"{fetched_at:%Y-%m-%dT%H-%M-%S.%f}_{quote(request_key, safe='')}"
    segments = (
        name[start : start + _PATH_SEGMENT_LENGTH]
        for start in range(0, len(name), _PATH_SEGMENT_LENGTH)
    )
    return f"{quote(endpoint, safe='')}/{_CONTINUATION_MARKER.join(segments)}.json"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one response per file, with its size in `bytes`. The body is null if the file is not valid UTF-8."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    segments = split(replace("path", lit(_CONTINUATION_MARKER), lit("")), "/")
    day, time, key = (
        regexp_extract(element_at(segments, -1), _FILE_NAME_PATTERN, group)
        for group in (1, 2, 3)
    )
    modified_at = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    filename_timestamp = concat_ws(" ", day, translate(time, "-", ":")).try_cast(
        "timestamp_ntz"
    )
    return rename_project(
        reader.load(folder),
        endpoint=coalesce(
            try_url_decode(element_at(segments, -2)), element_at(segments, -2)
        ),
        request_key=coalesce(try_url_decode(key), key),
        fetched_at=coalesce(filename_timestamp, modified_at),
        body=try_validate_utf8(col("content").cast("string")),
        bytes="length",
    )


def _build_file_aggregates(condition: Column) -> list[Column]:
    """Build the aggregate expressions for files that match `condition`."""
    is_valid_match = condition & col("valid")
    return alias_columns(
        files=count_if(condition),
        bytes=sum_if(condition, "bytes"),
        valid_files=count_if(is_valid_match),
        data_rows=sum_if(is_valid_match, "data_rows"),
    )


def import_response_files(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Import a folder of response files into Parquet, reading each once, and return totals per endpoint.

    `<output>/valid=true` is a response table partitioned by endpoint. Invalid files go to a sibling partition.
    Totals are collected as observed metrics during the write. The output is read back only for endpoints that
    are nested deeper in the folder or exceed the limit on observed endpoints.
    """
    files = read_response_files(spark, folder).withColumn(
        "valid", is_valid_body(col("body"))
    )
    endpoint = col("endpoint")
    data_rows = when(col("valid"), envelope_row_count(endpoint, col("body")))
    expected_endpoints = sorted(
        set(
            map(
                unquote_plus,
                list_first_subfolders(spark, folder, _MAX_OBSERVED_ENDPOINTS),
            )
        )
    )
    endpoint_metrics = array(
        *(
            struct(
                lit(name).alias("endpoint"), *_build_file_aggregates(endpoint == name)
            )
            for name in expected_endpoints
        )
    )
    is_other_endpoint = ~endpoint.isin(expected_endpoints).eqNullSafe(True)

    observation = Observation()
    counted_df = rebalance_for_write(files, "endpoint").withColumn(
        "data_rows", data_rows
    )
    observed_df = counted_df.observe(
        observation,
        *alias_columns(expected=endpoint_metrics, others=count_if(is_other_endpoint)),
    )
    written_df = write_table(
        observed_df.drop("data_rows"), output, partition_by=["valid", "endpoint"]
    )

    metrics = observation.get
    rows = [row.asDict() for row in metrics["expected"] if row.files]
    totals = spark.createDataFrame(pa.Table.from_pylist(rows, _TOTALS_SCHEMA))
    if not metrics["others"]:
        return totals
    other_files = written_df.filter(is_other_endpoint).withColumn(
        "data_rows", data_rows
    )
    return totals.union(
        other_files.groupBy("endpoint").agg(*_build_file_aggregates(lit(True)))
    )
