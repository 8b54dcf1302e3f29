"""Detect schema drift and content changes in API responses across fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    col,
    count,
    count_distinct,
    desc,
    least,
    lit,
    posexplode_outer,
    sort_array,
    stack,
    struct,
    when,
)

from playframe.functions.dates import truncate_to_minute
from playframe.functions.documents import (
    parse_action_document,
    parse_first_headers,
    is_valid_body,
    may_contain_result_set,
    build_action_schema,
)
from playframe.operators.columns import alias_columns, rename_project
from playframe.operators.ordered import Ordering, previous_non_null
from playframe.operators.ranking import get_first_per_key
from playframe.sources.decode import explode_entries
from playframe.sources.requests import ACTIONS, FETCH_KEY_COLUMNS
from playframe.sources.responses import filter_by_endpoint, filter_valid_responses
from playframe.sources.schemas import ACTION_FIELDS
from playframe.storage.parquet import materialize

_ACTIONS_PER_DOCUMENT = 500


def detect_header_drift(responses: DataFrame) -> DataFrame:
    """Return each header layout per endpoint, with the columns added or missing relative to the most common one."""
    candidates = filter_valid_responses(
        responses.filter(may_contain_result_set(col("body")))
    )
    layouts = materialize(
        rename_project(
            candidates, *FETCH_KEY_COLUMNS, headers=parse_first_headers(col("body"))
        )
        .groupBy("endpoint", array_join("headers", ",").alias("layout"))
        .agg(
            count_distinct("request_key", "fetched_at").alias("fetches"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.min("headers").alias("names"),
        )
        .filter(col("names").isNotNull())
    )
    most_common = get_first_per_key(layouts, ["endpoint"], desc("fetches"), "layout")
    baseline = rename_project(most_common, "endpoint", usual=struct("layout", "names"))
    return rename_project(
        layouts.join(baseline, "endpoint"),
        *layouts.drop("names").columns,
        is_usual=col("layout") == col("usual.layout"),
        added=sort_array(array_except("names", "usual.names")),
        missing=sort_array(array_except("usual.names", "names")),
    )


def _pair_consecutive_versions(fetches: DataFrame) -> DataFrame:
    """Pair each refetched action list (`newer`) with the request's previous one (`older`, fetched at `previous_at`)."""
    fetch_order = Ordering(
        ["request_key"], ["fetched_at"], block=truncate_to_minute(col("fetched_at"))
    )
    fetch_order = fetch_order.fitted(fetches, _ACTIONS_PER_DOCUMENT)
    deduplicated = fetch_order.drop_copies(fetch_order.thin_piles(fetches))
    # Most games are fetched only once, so filter them out before parsing.
    with_fetch_range = fetch_order.overall(
        deduplicated, first=F.min("fetched_at"), last=F.max("fetched_at")
    )
    refetched = with_fetch_range.filter(col("first") < col("last"))

    body = col("body")
    parsed_actions = when(
        is_valid_body(body),
        parse_action_document(body, build_action_schema(ACTION_FIELDS.values()))[
            "actions"
        ],
    )
    versions = explode_entries(
        refetched, array_compact(array(parsed_actions)), "request_key", "fetched_at"
    )
    paired = fetch_order.scan(
        versions,
        previous_at=previous_non_null("fetched_at"),
        older=previous_non_null("entry"),
    )
    return paired.filter(col("previous_at").isNotNull()).withColumnRenamed(
        "entry", "newer"
    )


def feed_revisions(responses: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed actions in each refetched document relative to its previous version.

    The two lists are compared as multisets, so an edited action counts as one removed and one added.
    """
    revision_keys = "request_key", "fetched_at", "previous_at"
    occurrence_counts = {
        side: count(when(col("side") == side, col("place")))
        for side in ("newer", "older")
    }
    unchanged_count = F.sum(least("newer", "older"))
    return (
        _pair_consecutive_versions(filter_by_endpoint(responses, ACTIONS))
        .select(
            *revision_keys,
            stack(lit(2), lit("newer"), "newer", lit("older"), "older").alias(
                "side", "actions"
            ),
        )
        # Use an outer explode to keep revisions where both lists are empty.
        .select(
            *revision_keys, "side", posexplode_outer("actions").alias("place", "action")
        )
        .groupBy(*revision_keys, "action")
        .agg(*alias_columns(**occurrence_counts))
        .groupBy(*revision_keys)
        .agg(
            *alias_columns(
                unchanged=unchanged_count,
                added=F.sum("newer") - unchanged_count,
                removed=F.sum("older") - unchanged_count,
            )
        )
    )
