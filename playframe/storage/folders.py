"""File system helpers for directories, marker files and per-run scratch space."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import islice

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def _resolve_hadoop_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def list_first_subfolders(
    spark: SparkSession, folder: str, max_entries: int
) -> list[str]:
    """Return the subdirectory names among the first `max_entries` entries, or an empty list if `folder` is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, folder)
    entries = (
        islice(file_system.listStatus(hadoop_path), max_entries)
        if file_system.exists(hadoop_path)
        else []
    )
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file. It cannot be partially written, so it is safe to use as a commit marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    file_system.create(hadoop_path, False).close()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives them: `spark.checkpoint.dir`.

    A session on one machine may leave it unset. It then gets Spark's own working folder, which goes with it.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


@cache
def _get_run_folder(context: SparkContext, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/playframe-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(context, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch directory, which is on shared storage and deleted on exit."""
    path = f"{_get_run_folder(spark.sparkContext, get_shared_folder(spark))}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch paths this thread allocates inside the block and delete them when it exits."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
            file_system.delete(hadoop_path, True)
