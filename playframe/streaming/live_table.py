"""Base class and helpers for streaming jobs, each of which stores its tables and checkpoint in one directory."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playframe.storage.folders import scratch_scope

# State is never evicted, so use RocksDB to keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_foreach_batch_writer(
    rows: DataFrame, process_batch: Callable[[DataFrame], object], mode: str = "append"
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` on each micro-batch and then deletes the batch's scratch files."""

    def process_and_clean_up(batch: DataFrame, _: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch)

    return rows.writeStream.outputMode(mode).foreachBatch(process_and_clean_up)


class LiveTable(ABC):
    """A persisted table maintained by a streaming query."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._progress = f"{path}/progress"

    @abstractmethod
    def follow(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the table from its input streams."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the table into one snapshot. Call between runs; a running query merges recent changes itself."""

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Process all data that has arrived since the last checkpoint, then return.

        If `every` is set to a trigger interval such as "1 minute", keep running until stopped.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        query = self._start(
            self.follow(*streams)
            .option("checkpointLocation", self._progress)
            .trigger(**trigger)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with state store defaults, set only temporarily as it copies the session config on start."""
        conf = self._spark.conf
        missing_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
        for key in missing_keys:
            conf.set(key, _STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in missing_keys:
                conf.unset(key)
