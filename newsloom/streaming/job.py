"""Base classes and idempotent sinks for streaming jobs, run continuously or as a catch-up."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from newsloom.schemas import PULLED_RECORD_SCHEMA
from newsloom.session import default_settings
from newsloom.sources.landing import MAX_BATCH_BYTES
from newsloom.sources.table import Table

# Keep state on executor disks rather than on the heap, and checkpoint only the changelog.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark launches one task per new file in a micro-batch just to look up its size.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_record_stream(
    spark: SparkSession, input_path: str, max_bytes_per_batch: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream pulled records from Parquet files found recursively under ``input_path``."""
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": max_bytes_per_batch}
    reader = spark.readStream.schema(PULLED_RECORD_SCHEMA).options(**options)
    return reader.parquet(input_path, recursiveFileLookup=True)


def batch_tag(batch_id: int) -> str:
    """Return the write tag that tables use to detect a replayed micro-batch."""
    return f"batch{batch_id}"


class StreamJob(ABC):
    """Base class for a streaming query and its persisted output.

    The checkpoint and output share a folder because they are only valid together. No job sets a
    watermark: records can arrive months late and must still count, so state is never evicted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output of all micro-batches processed so far."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query, with an optional trigger such as ``processingTime``."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with default_settings(self.spark, _ROCKSDB_STATE_STORE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        parallelism = self.spark.sparkContext.defaultParallelism
        with default_settings(self.spark, {_LISTING_PARALLELISM_KEY: str(parallelism)}):
            self.start(stream, availableNow=True).awaitTermination()

    def table(self, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        """Return a table stored under the job's folder."""
        return Table(self.spark, f"{self.folder}/{name}", schema, key)


class RecordStreamJob(StreamJob):
    """Base class for jobs that consume pulled records. ``fields`` lists the columns a job reads."""

    fields: tuple[str, ...]

    @property
    def inbox(self) -> str:
        """The input folder where the job's records arrive as Parquet files."""
        return f"{self.folder}/inbox"


def append_to(table: Table, stream: DataFrame) -> DataStreamWriter:
    """Return a writer that appends each micro-batch to ``table`` exactly once."""
    return stream.writeStream.foreachBatch(partial(store_batch, Table.append, table))


def upsert_into(table: Table, aggregated_stream: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts the groups updated by each micro-batch into ``table``."""
    writer = aggregated_stream.writeStream.outputMode("update")
    return writer.foreachBatch(partial(store_batch, Table.upsert, table))


def store_batch(write: Callable, table: Table, batch: DataFrame, batch_id: int) -> None:
    """Write a micro-batch idempotently.

    A replayed batch goes to the noop sink, because Spark only commits state if it is evaluated.
    """
    tag = batch_tag(batch_id)
    if table.has_write(tag):
        batch.write.format("noop").mode("append").save()
    else:
        write(table, batch, tag)
