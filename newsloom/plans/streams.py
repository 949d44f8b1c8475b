"""Streaming jobs, backfilled from the history in ``data_dir``. Each returns its stored result.

After the backfill, ``out_dir`` contains the checkpoint and input directory, so the job can resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsloom.jobs.setup import copy_missing_tables
from newsloom.operators.facts import LoadSettings
from newsloom.plans.loads import archived_site_lists, restore
from newsloom.sources.landing import Landing
from newsloom.sources.warehouse import ParquetDataset, Warehouse
from newsloom.sources.workspace import resolve_output_folder
from newsloom.streaming.backfill import backfill_pages, backfill_records
from newsloom.streaming.intake import (
    DailyDeliveryCounts,
    PageIngestionJob,
    PageLoader,
    SourceRegistry,
    VersionChangeFeed,
)
from newsloom.streaming.live_tables import (
    StreamingFactUpsert,
    StreamingTopicCounts,
    WeeklyMentions,
)


def incremental_page_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest landed pages incrementally, processing each file exactly once."""
    job = PageIngestionJob(spark, resolve_output_folder(spark, out_dir, "stream"))
    pages = ParquetDataset(spark, data_dir).read("raw_pages")
    records = backfill_pages(
        job, pages, Landing(spark, f"{job.folder}/landing"), waves=2
    )
    return records.select(
        "file_id", "pos", "feed", "id", "news_site", "published_at", "updated_at"
    )


def incremental_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the warehouse incrementally, processing only new pages on each run."""
    dataset = ParquetDataset(spark, data_dir)
    landing_zone, warehouse = restore(dataset, archived_site_lists(dataset), out_dir)
    job = PageLoader(landing_zone, warehouse, LoadSettings.read(dataset))
    return backfill_pages(job, dataset.read("raw_pages"), landing_zone, waves=2)


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest loadable version of each item into a fact table."""
    dataset = ParquetDataset(spark, data_dir)
    job = StreamingFactUpsert(
        spark,
        resolve_output_folder(spark, out_dir, "stream"),
        dataset,
        LoadSettings.read(dataset),
    )
    return backfill_records(job, dataset.read("feed_records"))


def stream_month_topic_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count items per feed, month and topic, using only the latest version of each item."""
    dataset = ParquetDataset(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "stream")
    job = StreamingTopicCounts(
        spark, folder, dataset.read("topic_rules"), dataset.read("dim_topic")
    )
    return backfill_records(job, dataset.read("feed_records"))


def stream_distinct_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a deduplicated change feed with one row per item version."""
    job = VersionChangeFeed(spark, resolve_output_folder(spark, out_dir, "stream"))
    return backfill_records(job, ParquetDataset(spark, data_dir).read("feed_records"))


def stream_register_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each ingested publisher with its surrogate key, assigning new keys on arrival."""
    dataset = ParquetDataset(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir, "stream"))
    copy_missing_tables(dataset, warehouse, ["dim_news_source"])
    job = SourceRegistry(spark, warehouse.folder, warehouse.table("dim_news_source"))
    existing_sources = dataset.read("dim_news_source").select(
        "source_id", lit(False).alias("is_new")
    )
    return (
        backfill_records(job, dataset.read("feed_records"))
        .join(existing_sources, "source_id", "left")
        .fillna(True)
        .select("name", "source_id", "is_new", "records", "first_pulled_at")
    )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count on-time and late deliveries per feed and publication date."""
    job = DailyDeliveryCounts(spark, resolve_output_folder(spark, out_dir, "stream"))
    return backfill_records(job, ParquetDataset(spark, data_dir).read("feed_records"))


def stream_entity_mentions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the items that mention each known person, organisation and place per week."""
    dataset = ParquetDataset(spark, data_dir)
    job = WeeklyMentions(
        spark,
        resolve_output_folder(spark, out_dir, "stream"),
        dataset.read("gazetteer"),
    )
    return backfill_records(job, dataset.read("feed_records"))
