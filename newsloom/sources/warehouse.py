"""Star schema warehouse tables and a read-only source for plain Parquet inputs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newsloom.schemas import (
    FACT_BODY_SCHEMA,
    FEEDS,
    INPUT_TABLE_SCHEMAS,
    INT,
    LONG,
    STAR_TABLE_SCHEMAS,
    TEXT,
    Feed,
    struct_of,
)
from newsloom.sources.files import Location
from newsloom.sources.table import KeyFilter, PartitionSpec, Table

# Input rejected during a load. Rows come from a landed file (file_id, plus pos unless the whole
# file was unreadable) or from a pull (record_no); ``content`` is the file or the record as JSON.
QUARANTINE_SCHEMA = struct_of(
    feed=TEXT, file_id=LONG, pos=INT, record_no=LONG, reason=TEXT, id=LONG, content=TEXT
)
QUARANTINE_KEY = ("feed", "file_id", "pos", "record_no", "reason")

MONTH_PARTITION_SPEC = PartitionSpec(
    "published_month",
    "nvl2(published_at, format_string('%04d-%02d', year(published_at), month(published_at)),"
    " 'undated')",
)


class Tables(ABC):
    """Base class for data sources that read tables by name."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""

    def feed_facts(self, feed: Feed) -> DataFrame:
        """Read a feed's fact table, replacing its id column with ``feed`` and ``id``."""
        return _to_feed_facts(self.read(feed.fact_table), feed)

    def facts(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return the union of the fact tables. A filter on ``feed`` scans only that feed's table."""
        return reduce(DataFrame.unionByName, map(self.feed_facts, feeds))

    def create_views(self) -> None:
        """Register each star schema table as a temporary view of the same name."""
        for name in STAR_TABLE_SCHEMAS:
            self.read(name).createOrReplaceTempView(name)


def _to_feed_facts(fact_table_df: DataFrame, feed: Feed) -> DataFrame:
    key_columns = lit(feed.name).alias("feed"), col(feed.id_column).alias("id")
    return fact_table_df.select(*key_columns, *FACT_BODY_SCHEMA.names)


def to_fact_table_rows(facts_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter to one feed and restore its fact table's id column. The inverse of ``feed_facts``."""
    feed_df = facts_df.filter(col("feed") == feed.name)
    return feed_df.withColumnRenamed("id", feed.id_column).drop("feed")


class ParquetDataset(Tables):
    """A read-only folder with one ``<name>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )


class Warehouse(Tables):
    """Two dimension tables, three fact tables and a quarantine table under one root folder.

    ``months`` limits fact table reads to those publication months, such as '2024-03' or 'undated'.
    """

    def __init__(
        self, spark: SparkSession, folder: str, months: Sequence[str] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.months = months

    def exists(self) -> bool:
        """Return whether the warehouse folder contains any star schema table."""
        return any(map(Location(self.spark, self.folder).holds, STAR_TABLE_SCHEMAS))

    def table(self, name: str) -> Table:
        """Return a writable dimension or fact table, keyed by its first column."""
        schema = STAR_TABLE_SCHEMAS[name]
        partition_spec = (
            MONTH_PARTITION_SPEC if "published_at" in schema.names else None
        )
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            schema.names[:1],
            partition_spec,
        )

    def read(self, name: str) -> DataFrame:
        table = self.table(name)
        return table.read(parts=self.months if table.layout else None)

    def facts_among(self, key_filter: KeyFilter) -> DataFrame:
        """Read ``facts`` with a (feed, id) filter pushed down to each commit before merging."""

        def read_feed_facts(feed: Feed) -> DataFrame:
            def filter_commit(commit_df: DataFrame) -> DataFrame:
                return to_fact_table_rows(
                    key_filter(_to_feed_facts(commit_df, feed)), feed
                )

            return _to_feed_facts(
                self.table(feed.fact_table).read(only=filter_commit), feed
            )

        return reduce(DataFrame.unionByName, map(read_feed_facts, FEEDS))

    @property
    def quarantine(self) -> Table:
        """The table of files and records rejected during loads, with their rejection reasons."""
        return Table(
            self.spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA, QUARANTINE_KEY
        )


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Open a folder as a warehouse if it contains one, otherwise as a plain Parquet dataset.

    An existing ``Tables``, such as a database, is returned unchanged.
    """
    if isinstance(source, Tables):
        return source
    warehouse = Warehouse(spark, source)
    return warehouse if warehouse.exists() else ParquetDataset(spark, source)
