"""Data quality checks that detect potential data loss before a load or report runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.operators import constraints, dimensions
from newsloom.operators.facts import LoadSettings, describe
from newsloom.operators.folding import fold, normalize_item_summaries
from newsloom.operators.topics import with_topic
from newsloom.operators.versions import get_latest_items
from newsloom.schemas import ITEM_KEY_ID_FIRST, ITEM_KEY
from newsloom.sources.warehouse import ParquetDataset, open_tables


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that appear more than once in a fact table."""
    return constraints.find_duplicate_keys(open_tables(spark, data_dir).facts())


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source and topic keys with no dimension row. Reports exclude the affected facts."""
    tables = open_tables(spark, data_dir)
    return constraints.find_orphan_keys(
        tables.facts(), tables.read("dim_news_source"), tables.read("dim_topic")
    )


def unmatched_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose rule-assigned topic is missing from the topic dimension."""
    dataset = ParquetDataset(spark, data_dir)
    return (
        normalize_item_summaries(dataset.read("feed_records"))
        .transform(with_topic, ITEM_KEY, dataset.read("topic_rules"))
        .transform(dimensions.with_topic_id, dataset.read("dim_topic"))
        .filter(col("topic_id").isNull())
        .select(*ITEM_KEY, "topic", "rule_no")
    )


def unmatched_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site names missing from the source dimension and suggest a likely key for each."""
    dataset = ParquetDataset(spark, data_dir)
    items = get_latest_items(dataset.read("feed_records"), "news_site", "published_at")
    return dimensions.find_unmatched_sites(items, dataset.read("dim_news_source"))


def length_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values too long for their fact column, which a load's policy truncates or rejects."""
    dataset = ParquetDataset(spark, data_dir)
    return (
        get_latest_items(dataset.read("feed_records"), "title", "url", "summary")
        .transform(fold, "title", "summary")
        .transform(describe, ITEM_KEY_ID_FIRST, LoadSettings.read(dataset))
        .transform(constraints.overlong_values)
    )
