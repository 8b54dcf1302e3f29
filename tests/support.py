"""Shared test assertions and helpers."""

import math
import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from playframe.definitions import build_definition_query
from playframe.sources.schemas import TABLE_SCHEMAS
from playframe.storage import versions


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(name)
        return pa.table(connection.sql(sql))


def get_reference_rows(data_dir: str, name: str) -> list[dict[str, Any]]:
    """Run the named reference SQL query and return its rows as dicts."""
    return run_sql(data_dir, build_definition_query(name)).to_pylist()


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance because summation order can vary."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    for left, right in zip(
        _to_sorted_tuples(actual_table), _to_sorted_tuples(expected_table)
    ):
        assert all(
            map(_values_match, left, right)
        ), f"{left} where {right} was expected"
    assert actual_table.num_rows == expected_table.num_rows


def assert_matches_reference(actual: DataFrame, data_dir: str, name: str) -> None:
    """Assert that `actual` matches the result of the named reference SQL query."""
    assert_same_rows(actual, run_sql(data_dir, build_definition_query(name)))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in Spark sort order."""
    selected_df = df.select(*columns) if columns else df
    aliases = [f"c{index}" for index in range(len(selected_df.columns))]
    return [
        tuple(row) for row in selected_df.toDF(*aliases).orderBy(*aliases).collect()
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows read by the Parquet scans in its plan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        (executed_df := df.select("*")).collect()
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written by its stages."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    action()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, sc.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of queries and writes run in the block. The yielded list is populated on exit."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    plans: list[str] = []
    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    with settings(spark, {"spark.sql.ui.explainMode": "simple"}):
        yield plans
    descriptions = (
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_execution_id
    )
    plans.extend(plan.partition("== Initial Plan ==")[0] for plan in descriptions)


@contextmanager
def stopping_at_commit(number: int) -> Iterator[None]:
    """Inject and expect a failure at commit `number` (1-based), after its files are written but before its commit marker."""
    side_effects = [mock.DEFAULT] * (number - 1) + [RuntimeError("stopped on purpose")]
    with mock.patch.object(
        versions,
        "create_marker",
        wraps=versions.create_marker,
        side_effect=side_effects,
    ):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
