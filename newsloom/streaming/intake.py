"""Streaming ingestion jobs for new files, item versions, publishers and daily delivery counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from newsloom.functions.timestamps import is_late
from newsloom.jobs.loading import load_sources, upsert_pages
from newsloom.operators.dimensions import keys_by_name, build_new_members
from newsloom.operators.facts import LoadSettings
from newsloom.operators.pages import parse_page_entries, filter_parsed_records
from newsloom.operators.versions import distinct_records
from newsloom.schemas import (
    DATE,
    INT,
    ITEM_KEY,
    LONG,
    RECORD_SCHEMA,
    TEXT,
    UTC,
    struct_of,
)
from newsloom.sources.landing import INFO, Landing
from newsloom.sources.table import Table
from newsloom.sources.warehouse import Warehouse
from newsloom.sources.workspace import scratch
from newsloom.streaming.job import (
    RecordStreamJob,
    StreamJob,
    append_to,
    batch_tag,
    store_batch,
    upsert_into,
)


class PageIngestionJob(StreamJob):
    """Appends records from landed pages to a table. The checkpoint tracks processed files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        origin_schema = struct_of(file_id=LONG, pos=INT, feed=TEXT)
        self.records = self.table(
            "records", StructType([*origin_schema, *RECORD_SCHEMA])
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return append_to(
            self.records, filter_parsed_records(parse_page_entries(stream))
        )

    def result(self) -> DataFrame:
        return self.records.read()


class SiteLoader(StreamJob):
    """Loads publishers from the info documents that landed since the last run."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.folder}/_bookmark/sites")
        self.warehouse = warehouse

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        return self.warehouse.read("dim_news_source")

    def _load(self, documents: DataFrame, _batch_id: int) -> None:
        with scratch():
            load_sources(documents, self.warehouse)


class PageLoader(StreamJob):
    """Incremental daily load: each run reads only the files that landed since the previous run.

    Each item converges to its latest valid version, regardless of how pages are split across runs.
    """

    def __init__(self, landing: Landing, warehouse: Warehouse, settings: LoadSettings):
        super().__init__(warehouse.spark, f"{warehouse.folder}/_bookmark")
        self.landing = landing
        self.warehouse = warehouse
        self.settings = settings
        origin_schema = struct_of(
            feed=TEXT, id=LONG, updated_at=UTC, file_id=LONG, pos=INT
        )
        self.origins = self.table("origins", origin_schema, ITEM_KEY)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def result(self) -> DataFrame:
        return self.warehouse.facts()

    def _load(self, pages: DataFrame, _batch_id: int) -> None:
        """Load pending publishers, then upsert the pages.

        Publishers use a separate checkpoint so that every landed publisher list is loaded first.
        """
        SiteLoader(self.warehouse).catch_up(self.landing.read_stream(INFO))
        with scratch():
            upsert_pages(pages, self.warehouse, self.settings, self.origins)


class VersionChangeFeed(RecordStreamJob):
    """Emits each item version exactly once, even with duplicate or late deliveries."""

    fields = (*ITEM_KEY, "updated_at", "record_no")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = self.table(
            "versions", struct_of(feed=TEXT, id=LONG, updated_at=UTC, record_no=LONG)
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records_with_id = stream.filter(col("id").isNotNull()).select(*self.fields)
        return append_to(
            self.versions, records_with_id.dropDuplicates([*ITEM_KEY, "updated_at"])
        )

    def result(self) -> DataFrame:
        return self.versions.read()


class DailyDeliveryCounts(RecordStreamJob):
    """Counts on-time and late deliveries per feed and publication date."""

    fields = ("record_no", "feed", "pulled_at", "published_at")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self.table(
            "days",
            struct_of(
                feed=TEXT,
                published_day=DATE,
                on_time=LONG,
                late=LONG,
                last_pulled_at=UTC,
            ),
            key=["feed", "published_day"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        late = is_late(col("pulled_at"), col("published_at"))
        counts = (
            stream.filter(col("published_at").isNotNull())
            .transform(distinct_records, "feed", "pulled_at", "published_at")
            .groupBy("feed", col("published_at").cast("date").alias("published_day"))
            .agg(
                count_if(~late).alias("on_time"),
                count_if(late).alias("late"),
                F.max("pulled_at").alias("last_pulled_at"),
            )
        )
        return upsert_into(self.days, counts)

    def result(self) -> DataFrame:
        return self.days.read()


class SourceRegistry(RecordStreamJob):
    """Assigns each new publisher a surrogate key in ``dimension`` when its first record arrives."""

    fields = ("record_no", "news_site", "pulled_at")

    def __init__(self, spark: SparkSession, folder: str, dimension: Table):
        super().__init__(spark, folder)
        self.dimension = dimension
        self.sites = self.table(
            "sites",
            struct_of(name=TEXT, records=LONG, first_pulled_at=UTC),
            key=["name"],
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        site_stats = (
            stream.filter(col("news_site").isNotNull())
            .transform(distinct_records, "news_site", "pulled_at")
            .groupBy(col("news_site").alias("name"))
            .agg(
                count("*").alias("records"), F.min("pulled_at").alias("first_pulled_at")
            )
        )
        return site_stats.writeStream.outputMode("update").foreachBatch(self._register)

    def result(self) -> DataFrame:
        return self.sites.read().join(
            keys_by_name(self.dimension.read(), "source_id"), "name"
        )

    def _register(self, changed_sites: DataFrame, batch_id: int) -> None:
        store_batch(Table.upsert, self.sites, changed_sites, batch_id)
        known_sites = self.dimension.read()
        batch_sites = self.sites.written_by(batch_tag(batch_id))
        if not batch_sites.join(known_sites, "name", "left_anti").isEmpty():
            self.dimension.append(build_new_members(known_sites, batch_sites))
