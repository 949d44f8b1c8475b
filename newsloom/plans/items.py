"""Queries on ingested items: versions, publishers, authors and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.analytics import coverage, publishers
from newsloom.operators import versions
from newsloom.sources.table import publish
from newsloom.sources.warehouse import ParquetDataset
from newsloom.sources.workspace import resolve_output_folder


def latest_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each item, with its delivery count and first pull time."""
    content_cols = (
        "title",
        "url",
        "news_site",
        "summary",
        "published_at",
        "updated_at",
    )
    return versions.summarize_deliveries(
        _records(spark, data_dir), "record_no", *content_cols
    )


def item_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each item's full revision history, with validity intervals and change flags."""
    history_df = versions.build_revision_history(_records(spark, data_dir))
    return publish(
        history_df, f"{resolve_output_folder(spark, out_dir, 'history')}/item_history"
    )


def source_first_to_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which publishers are first to publish shared headlines, and how far the others lag."""
    return publishers.compute_lead_lag_stats(_records(spark, data_dir))


def source_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score publishers with PageRank, based on who republishes their headlines."""
    return publishers.compute_site_pagerank(_records(spark, data_dir))


def source_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing text, missing dates, late-arriving items and publishing gaps per publisher."""
    return publishers.compute_feed_health(_records(spark, data_dir))


def source_listing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify publishers as active, listed but inactive, delisted or never listed."""
    info_files_df = ParquetDataset(spark, data_dir).read("info_files")
    return publishers.get_listing_status(_records(spark, data_dir), info_files_df)


def author_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's publication statistics and latest social media accounts."""
    return coverage.build_author_directory(_records(spark, data_dir))


def launch_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the breadth and duration of coverage for each launch and event."""
    return coverage.compute_link_coverage(_records(spark, data_dir))


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into threads: connected components linked by shared launches and events."""
    return coverage.story_threads(_records(spark, data_dir))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetDataset(spark, data_dir).read("feed_records")
