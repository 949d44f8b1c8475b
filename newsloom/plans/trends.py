"""Trend queries over the fact tables. ``data_dir`` is a folder of Parquet tables or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.analytics import entity_network, keyword_trends, topic_trends
from newsloom.sources.warehouse import open_tables


def topic_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's monthly share of items, with prior-month and prior-year comparisons."""
    tables = open_tables(spark, data_dir)
    return topic_trends.compute_share_trend(tables.facts(), tables.read("dim_topic"))


def forecast_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's item count for the next twelve months from trend and seasonality."""
    tables = open_tables(spark, data_dir)
    return topic_trends.forecast_volume(tables.facts(), tables.read("dim_topic"))


def top_sources_per_topic(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the top news sources for each topic across all feeds."""
    tables = open_tables(spark, data_dir)
    return topic_trends.top_sources(
        tables.facts(), tables.read("dim_topic"), tables.read("dim_news_source"), limit
    )


def distinctive_topic_keywords(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the keywords most overrepresented in each topic relative to the corpus."""
    tables = open_tables(spark, data_dir)
    return keyword_trends.find_distinctive_keywords(
        tables.facts(), tables.read("dim_topic"), limit
    )


def trending_keywords(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the keywords with the highest month-over-month growth for each month."""
    return keyword_trends.find_trending_keywords(
        open_tables(spark, data_dir).facts(), limit
    )


def top_entities_by_month(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each month's top people, organisations and places by item count."""
    return entity_network.top_by_month(open_tables(spark, data_dir).facts(), limit)


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for entity pairs."""
    return entity_network.compute_cooccurrence(open_tables(spark, data_dir).facts())


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score entities by their centrality in the co-occurrence graph."""
    return entity_network.compute_centrality(open_tables(spark, data_dir).facts())
