"""The landing zone: JSON documents in one subfolder per feed, with site lists in ``info``.

The file id is the numeric suffix of the file name, ignoring underscores, so both ``page_17.json``
and ``articles_20240416_000503.json`` work. When files conflict, the higher id is treated as newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    url_encode,
    xxhash64,
)

from newsloom.schemas import LONG, TEXT, struct_of
from newsloom.sources.files import Location
from newsloom.sources.table import empty_table

INFO = "info"
DOCUMENT_SCHEMA = struct_of(file_id=LONG, feed=TEXT, file_name=TEXT, body=TEXT)

# Maximum total size of new files per micro-batch, regardless of the backlog.
MAX_BATCH_BYTES = 32 * 2**30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_NUMBER_PATTERN = r"((?<=_)-)?\d[\d_]*(?=\.json$)"


class Landing:
    """Reads and writes whole documents in parallel on the executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.location = Location(spark, folder)

    def read(self, feed: str | None = None, name_prefix: str = "") -> DataFrame:
        """Read one feed or all subfolders, one row per document: file_id, feed, file_name, body."""
        folder = self.location / feed if feed else self.location
        if not folder.exists():
            return empty_table(self.spark, DOCUMENT_SCHEMA)
        return _load_documents(self.spark.read, folder, name_prefix)

    def read_stream(
        self, feed: str | None = None, max_bytes_per_batch: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Return the same rows as ``read`` as a streaming DataFrame, processing each file once."""
        folder = self.location / feed if feed else self.location
        folder.make_folder()
        options = {"maxFileAge": "36500d", "maxBytesPerTrigger": max_bytes_per_batch}
        return _load_documents(self.spark.readStream.options(**options), folder, "")

    def write(
        self, documents: DataFrame, name_prefix: str = "", if_empty: str = "\n"
    ) -> int:
        """Write each (file_id, feed, body) row to its own file and return the file count.

        Spark's writers cannot set file names, so tasks write the files directly. Task retries are
        idempotent because each name depends only on the row and a file is visible only once
        complete. Null or empty bodies are replaced with ``if_empty``, since Spark skips zero-byte
        files on read and they would never be quarantined.
        """
        body = coalesce(nullif("body", lit("")), lit(if_empty))
        return self._write(
            documents.withColumns({"body": body, "ends": lit(True)}), name_prefix
        )

    def write_in_pieces(
        self, feed: str, file_id: int, chunks_df: DataFrame, name_prefix: str = ""
    ) -> None:
        """Write a single file of any size from (sequence number, text) chunks, in sequence order.

        One task must write the whole file, but it holds only a few chunks in memory at a time.
        """
        sentinel_df = self.spark.sql("SELECT CAST(NULL AS long), ''")
        ordered_df = chunks_df.union(sentinel_df).toDF("number", "body").repartition(1)
        ordered_df = ordered_df.sortWithinPartitions(asc_nulls_last("number"))
        file_columns = {
            "feed": lit(feed),
            "file_id": lit(file_id),
            "ends": isnull("number"),
        }
        self._write(ordered_df.withColumns(file_columns), name_prefix)

    def _write(self, chunks_df: DataFrame, name_prefix: str) -> int:
        file_name = concat(lit(f"{name_prefix}page_"), col("file_id"), lit(".json"))
        subfolder = _escape_feed_folder(col("feed"))
        files_df = chunks_df.select(
            subfolder.alias("sub"), file_name.alias("name"), "body", "ends"
        )
        counts_df = files_df.mapInArrow(
            _make_file_writer(self.location.uri), "files long"
        )
        return counts_df.agg(F.sum("files")).first()[0] or 0


def _load_documents(reader, folder: Location, name_prefix: str) -> DataFrame:
    files_df = reader.load(
        folder.uri,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=f"{name_prefix}*.json",
    )
    file_name = substring_index("path", "/", -2)
    file_id = replace(
        regexp_extract(file_name, _FILE_NUMBER_PATTERN, 0), lit("_")
    ).try_cast("long")
    feed = try_url_decode(regexp_extract(file_name, "^~?([^/]*)", 1))
    return files_df.select(
        coalesce(file_id, xxhash64(file_name)).alias("file_id"),
        feed.alias("feed"),
        file_name.alias("file_name"),
        col("content").cast("string").alias("body"),
    )


def _escape_feed_folder(feed: Column) -> Column:
    """Escape a feed name to prevent path traversal and hidden folder names."""
    return regexp_replace(url_encode(feed), r"^(?!\p{Alnum})", "~")


def _make_file_writer(folder_uri: str):
    """Build the ``mapInArrow`` writer. It is self-contained, so executors need only PyArrow."""
    scheme, _, path = folder_uri.partition(":")
    target_uri = {"file": path, "s3a": f"s3:{path}"}.get(scheme, folder_uri)

    def write_files(batches):
        import uuid

        import pyarrow as pa
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(target_uri)
        stream = None
        for batch in batches:
            for subfolder in batch["sub"].unique():
                file_system.create_dir(f"{root}/{subfolder}")
            for subfolder, file_name, body, is_last_chunk in zip(*batch.columns):
                if stream is None:
                    temp_path = f"{root}/{subfolder}/.{uuid.uuid4().hex}.part"
                    stream = file_system.open_output_stream(temp_path)
                stream.write(body.as_buffer())
                if is_last_chunk.as_py():
                    stream.close()
                    stream = None
                    file_system.move(temp_path, f"{root}/{subfolder}/{file_name}")
            yield pa.record_batch({"files": [batch["ends"].true_count]})

    return write_files
