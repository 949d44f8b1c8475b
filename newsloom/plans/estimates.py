"""Approximate queries that use single-pass estimates to avoid a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.analytics import estimates
from newsloom.sources.table import publish
from newsloom.sources.warehouse import ParquetDataset, open_tables
from newsloom.sources.workspace import resolve_output_folder


def approx_distinct_keywords(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly keyword sketches and use them to estimate distinct keywords per topic."""
    sketches_df = estimates.keyword_sketches(open_tables(spark, data_dir).facts())
    published_df = publish(
        sketches_df,
        f"{resolve_output_folder(spark, out_dir, 'sketches')}/keyword_sketches",
    )
    return estimates.estimate_distinct_keywords(published_df)


def approx_items_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct items per publisher without first deduplicating the feed records."""
    return estimates.estimate_items_per_source(
        ParquetDataset(spark, data_dir).read("feed_records")
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent summary terms to identify stop word candidates."""
    dataset = ParquetDataset(spark, data_dir)
    return estimates.find_frequent_terms(
        dataset.read("feed_records"), dataset.read("stop_words")
    )


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of title, URL and summary length for each feed."""
    return estimates.estimate_length_quantiles(
        ParquetDataset(spark, data_dir).read("feed_records")
    )
