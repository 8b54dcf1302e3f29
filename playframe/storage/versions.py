"""Versioned tables: each write goes to a new directory and is committed by creating a marker file.

An interrupted job leaves a directory with no marker. Readers ignore it and the next attempt uses a new
version number, so no step relies on an atomic rename. Each table supports only one writer at a time.

Compaction is tiered: every eight changes are merged into one version, as are every eight of those, and so
on. After n changes, both the number of live directories and the amortized cost of a change are O(log n).
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from playframe.storage.folders import create_marker, exists, list_names
from playframe.storage.parquet import create_empty_table, build_key_filter

MERGE_WIDTH = 8
# Parquet skips data a page at a time, so small pages reduce read amplification for lookups.
_PAGE_SIZE_OPTIONS = {"parquet.page.row.count.limit": 1_000}

VersionKind = Literal["snapshot", "change", "merge"]


class VersionLog:
    """Commit log for the versions under `path`: a full snapshot followed by changes and merged changes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        # Merge depth (compaction level) of each live version; None for a snapshot.
        self._depths: dict[int, int | None] = {}

    def folder(self, number: int, part: str = "rows") -> str:
        return f"{self._path}/{part}/version={number}"

    def live(self) -> list[int]:
        """Return the latest committed snapshot, then all later committed versions not superseded by a merge."""
        if not self._is_current():
            self._depths = {}
            for marker in list_names(self._spark, f"{self._path}/complete"):
                number, kind = marker.split(".")
                self._note(int(number), kind)
        return list(self._depths)

    def due_for_merging(self) -> list[int]:
        """Return the last `MERGE_WIDTH` live versions if they have the same merge depth, otherwise an empty list."""
        candidates = self.live()[-MERGE_WIDTH:]
        return (
            candidates
            if len(candidates) == MERGE_WIDTH
            and self._depths[candidates[0]] == self._depths[candidates[-1]]
            else []
        )

    def read(
        self, versions: Sequence[int], schema: str, part: str = "rows"
    ) -> DataFrame:
        """Read one part of the given versions, including the `version` partition column."""
        schema = f"{schema}, version int"
        if not versions:
            return create_empty_table(self._spark, schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._path}/{part}"
        )
        return reader.parquet(*(self.folder(number, part) for number in versions))

    def write(
        self, rows: DataFrame, number: int, sort_by: Sequence[str], part: str = "rows"
    ) -> None:
        """Write one part of a version, sorted within partitions to speed up lookups."""
        rows.sortWithinPartitions(*sort_by).write.options(**_PAGE_SIZE_OPTIONS).parquet(
            self.folder(number, part)
        )

    @contextmanager
    def writing(self, kind: VersionKind) -> Iterator[int]:
        """Yield an unused version number and commit that version if the block exits without an error."""
        number = max(self.live(), default=0) + 1
        while exists(self._spark, self.folder(number)):
            number += 1
        yield number
        create_marker(self._spark, f"{self._path}/complete/{number:09d}.{kind}")
        self._note(number, kind)

    def _is_current(self) -> bool:
        """Check that no write has started since the latest cached version, without listing the full history."""
        latest_version = max(self._depths, default=0)
        return exists(self._spark, self.folder(latest_version)) and not exists(
            self._spark, self.folder(latest_version + 1)
        )

    def _note(self, number: int, kind: str) -> None:
        if kind == "snapshot":
            self._depths = {number: None}
        elif kind == "merge":
            self._depths[number] = 1 + max(
                self._depths.pop(version)
                for version in list(self._depths)[-MERGE_WIDTH:]
            )
        else:
            self._depths[number] = 0


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for the affected keys.

    Writes are idempotent, and their cost scales with the size of the change rather than the table.
    Reads filter out rows superseded by a later change; `compact` removes that overhead.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._versions = VersionLog(spark, path)
        self._schema = schema
        self._keys = list(keys)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions.live())

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self._versions.live(), default=0)

    def written_after(self, version: int) -> DataFrame:
        """Return the rows of all live versions after `version`, including rows that have since been superseded."""
        return self._versions.read(
            [number for number in self._versions.live() if number > version],
            self._schema,
        )

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self._rows_of(self._versions.live())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df`, whose columns must be a prefix of the table's key."""
        return (
            self._rows_of(self._versions.live(), build_key_filter(keys_df))
            if self.exists()
            else self.read()
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents with `rows`."""
        with self._versions.writing("snapshot") as number:
            self._write_rows(rows, number)

    def upsert(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Atomically insert `rows`, replacing any existing rows with the same keys.

        If given, `keys` must include every key in `rows`. Any additional keys in it are deleted.
        """
        if not self.exists():
            self.replace(rows)
            return
        with self._versions.writing("change") as number:
            self._write_rows(rows, number)
            changed_keys = (
                self._versions.read([number], self._schema) if keys is None else keys
            )
            self._versions.write(
                changed_keys.select(*self._keys), number, self._keys, "keys"
            )
        while versions_to_merge := self._versions.due_for_merging():
            with self._versions.writing("merge") as number:
                self._write_rows(
                    self._rows_of(versions_to_merge).repartitionByRange(*self._keys),
                    number,
                )
                changed_keys = self._versions.read(
                    versions_to_merge, self._schema, "keys"
                ).select(*self._keys)
                self._versions.write(
                    changed_keys.repartitionByRange(*self._keys).distinct(),
                    number,
                    self._keys,
                    "keys",
                )

    def upsert_newer(
        self, rows: DataFrame, timestamp_col: str, keys: DataFrame
    ) -> None:
        """Upsert the rows that have a new key or a later `timestamp_col` than the stored row.

        `rows` must be unique per key. `keys` is passed to `lookup`; it must include every key in `rows`
        and should be cheap to compute.
        """
        existing_df = self.lookup(keys).select(
            *self._keys, col(timestamp_col).alias("stored_time")
        )
        is_newer = col("stored_time").isNull() | (
            col(timestamp_col) > col("stored_time")
        )
        self.upsert(rows.join(existing_df, self._keys, "left").filter(is_newer))

    def compact(self) -> None:
        """Compact all changes into a new snapshot. Older version directories are then unused and can be expired."""
        if len(self._versions.live()) > 1:
            self.replace(self.read())

    def _rows_of(
        self,
        versions: list[int],
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the given versions, dropping rows superseded by a later version in the list."""
        rows = key_filter(self._versions.read(versions, self._schema))
        columns = rows.drop("version").columns
        if len(versions) > 1:
            changed_keys = key_filter(
                self._versions.read(versions[1:], self._schema, "keys")
            )
            latest_key_versions = changed_keys.groupBy(*self._keys).agg(
                F.max("version").alias("replaced_in")
            )
            rows = rows.join(latest_key_versions, self._keys, "left")
            rows = rows.filter(
                col("replaced_in").isNull() | (col("version") == col("replaced_in"))
            )
        return rows.select(*columns)

    def _write_rows(self, rows: DataFrame, number: int) -> None:
        self._versions.write(
            rows.to(StructType.fromDDL(self._schema)), number, self._keys
        )
