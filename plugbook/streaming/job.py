"""Base class for streaming jobs, providing a file source, checkpointing and exactly-once micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plugbook.settings import session_defaults
from plugbook.sources.folder import (
    STRICT_READ_OPTIONS,
    require_existing_path,
    literal_path,
)
from plugbook.sources.keyed_table import KeyedTable
from plugbook.sources.table import BatchMarker, Table

# Use RocksDB to keep state on disk rather than on the heap, unless the session overrides these settings.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class StreamJob(ABC):
    """A streaming job that reads from a source folder and writes its checkpoint and output to `folder`.

    On restart, Spark replays the last uncommitted micro-batch. Every job's `apply` either detects the
    replay by its batch marker or is idempotent, so no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, max_files_per_batch: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.read_options = STRICT_READ_OPTIONS | {"recursiveFileLookup": True}
        if max_files_per_batch:
            self.read_options["maxFilesPerTrigger"] = max_files_per_batch

    @abstractmethod
    def stream(self, source: str) -> DataFrame:
        """Return the streaming DataFrame over the files that arrive in `source`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, mark: BatchMarker) -> None:
        """Apply one micro-batch from `stream` to the stored output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output. Other applications should read it through `Table` instead."""

    def start(self, source: str, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"), or with `availableNow` if omitted."""
        writer = (
            self.stream(literal_path(require_existing_path(self.spark, source).path))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._apply_marked)
        )
        # A query captures the session config at start, so the defaults only need to be set for this call.
        with session_defaults(self.spark, STATE_DEFAULTS):
            return writer.start()

    def catch_up(self, source: str) -> None:
        """Process everything that has arrived since the last run, and stop."""
        self.start(source).awaitTermination()

    def read_parquet(self, source: str, schema: StructType) -> DataFrame:
        return (
            self.spark.readStream.options(**self.read_options)
            .schema(schema)
            .parquet(source)
        )

    def keyed_table(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        """Open the job's keyed table `name`, creating it if it does not exist."""
        return KeyedTable(
            Table.create(self.spark, f"{self.folder}/{name}", schema), keys
        )

    def _apply_marked(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs are only unique within a checkpoint, so qualify them with that checkpoint's query ID.
        query_id = self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        self.apply(batch_df, BatchMarker(f"stream {query_id}", batch_id))
