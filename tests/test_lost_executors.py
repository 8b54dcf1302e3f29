"""Tests that iterative jobs return the same result when executor state is lost after every step."""

import pytest

from playframe.catalog import JOBS
from playframe.storage import parquet
from tests.support import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Remove all cached blocks and shuffle output, as Spark does when an executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("assist_pagerank", {"iterations": 3}),
        ("teammate_distance", {}),
        ("adjusted_plus_minus", {}),
    ],
)
def test_job_recovers_from_lost_cache_and_shuffle_files(
    spark, messy_dir, monkeypatch, name, options
):
    expected = JOBS[name](spark, messy_dir, **options).toArrow()
    original_append_files = parquet.append_files
    written_paths = []

    def append_then_lose_executor(df, path, partition_by):
        original_append_files(df, path, partition_by)
        simulate_executor_loss(spark)
        written_paths.append(path)

    monkeypatch.setattr(parquet, "append_files", append_then_lose_executor)
    assert_same_rows(JOBS[name](spark, messy_dir, **options), expected)
    assert len(written_paths) > 2
