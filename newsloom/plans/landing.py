"""Queries that write to and read from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size

from newsloom.analytics import landing_health
from newsloom.jobs import landing
from newsloom.jobs.pruning import prune_pages
from newsloom.operators import pages
from newsloom.operators.facts import get_unreadable_files
from newsloom.operators.paging import paginate_feeds
from newsloom.sources.landing import Landing
from newsloom.sources.table import publish
from newsloom.sources.warehouse import ParquetDataset, Warehouse
from newsloom.sources.workspace import materialize, resolve_output_folder


def land_feed_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_size: int = landing.PAGE_SIZE,
) -> DataFrame:
    """Write each feed as JSON pages, newest first, save feed totals and return the page list."""
    out_dir = resolve_output_folder(spark, out_dir, "pages")
    records = ParquetDataset(spark, data_dir).read("feed_records")
    landed_pages = landing.land_feed_pages(
        records, Landing(spark, f"{out_dir}/landing"), page_size
    )
    landed_pages = publish(landed_pages, f"{out_dir}/landed_pages")
    publish(
        landed_pages.groupBy("feed").agg(F.sum("records").alias("records")),
        f"{out_dir}/feed_totals",
    )
    return landed_pages


def land_site_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an info document listing every publisher in the feed records to the landing zone."""
    landing_zone = Landing(
        spark, f"{resolve_output_folder(spark, out_dir, 'sites')}/landing"
    )
    return landing.land_site_list(
        ParquetDataset(spark, data_dir).read("feed_records"), landing_zone
    )


def feed_page(
    spark: SparkSession, data_dir: str, offset: int = 0, limit: int = landing.PAGE_SIZE
) -> DataFrame:
    """Return one page of items per feed, newest first."""
    return paginate_feeds(
        ParquetDataset(spark, data_dir).read("feed_records"), offset, limit
    )


def parse_feed_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all landed pages into typed records and quarantine unreadable files."""
    entries = materialize(
        pages.parse_page_entries(ParquetDataset(spark, data_dir).read("raw_pages")),
        "entries",
    )
    quarantine = Warehouse(
        spark, resolve_output_folder(spark, out_dir, "parse")
    ).quarantine
    quarantine.append_missing(get_unreadable_files(entries))
    count_columns = {
        "launch_count": array_size("launches"),
        "event_count": array_size("events"),
    }
    return (
        pages.filter_parsed_records(entries)
        .withColumns(count_columns)
        .drop("launches", "events")
    )


def prune_landed_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy pages with an item's latest version to a new landing zone; return per-page outcomes."""
    folder = resolve_output_folder(spark, out_dir, "pruned")
    return prune_pages(ParquetDataset(spark, data_dir).read("raw_pages"), folder)


def landing_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per file and in total; flag malformed files, duplicates and name collisions."""
    return landing_health.compute_page_stats(
        ParquetDataset(spark, data_dir).read("raw_pages")
    )


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields, type mismatches and undeclared fields in the landed records."""
    return landing_health.detect_schema_drift(
        ParquetDataset(spark, data_dir).read("raw_pages")
    )


def missed_pull_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a feed's daily ingestion produced no readable records."""
    return landing_health.find_ingestion_gaps(
        ParquetDataset(spark, data_dir).read("raw_pages")
    )
