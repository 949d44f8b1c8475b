"""Dimension surrogate keys: lookup by name, key generation and name deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from newsloom.functions.text import normalize_for_matching
from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.operators.ordering import with_row_number


def keys_by_name(
    dimension: DataFrame, id_column: str, name_alias: str = "name"
) -> DataFrame:
    """Return the minimum id per non-null name, so duplicate names cannot cause join fan-out."""
    named_members = dimension.filter(col("name").isNotNull())
    return named_members.groupBy(col("name").alias(name_alias)).agg(
        F.min(id_column).alias(id_column)
    )


def with_topic_id(rows: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Add ``topic_id`` by exact match on ``topic``, or null if unmatched."""
    return lookup(
        rows, broadcast_if_small(keys_by_name(dim_topic, "topic_id", "topic")), "topic"
    )


def with_source_id(rows: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Add ``source_id`` by exact match on ``news_site``, or null if unmatched."""
    keys = keys_by_name(dim_source, "source_id", "news_site")
    return lookup(rows, broadcast_if_small(keys), "news_site")


def build_new_members(dimension: DataFrame, names: DataFrame) -> DataFrame:
    """Build (key, name) rows for new names, assigning keys in name order after the current max."""
    key = dimension.columns[0]
    new_names = (
        names.select("name").dropna().distinct().join(dimension, "name", "left_anti")
    )
    max_key = coalesce(dimension.agg(F.max(key)).scalar(), lit(0))
    ranked = with_row_number(new_names, [], ["name"], "rank")
    return ranked.select((max_key + col("rank")).alias(key), "name")


def with_canonical_source_id(dim_source: DataFrame) -> DataFrame:
    """Add ``kept_id``: the minimum id for the source's name, or its own id if the name is null."""
    canonical_ids = keys_by_name(dim_source, "source_id").withColumnRenamed(
        "source_id", "kept_id"
    )
    joined = lookup(dim_source, canonical_ids, "name")
    return joined.withColumn("kept_id", coalesce("kept_id", "source_id"))


def find_unmatched_sites(items: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Return each feed's unmatched site names, with a suggested source by normalised name."""
    sites = items.groupBy("feed", "news_site").agg(
        count("*").alias("items"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )
    unmatched = with_source_id(sites, dim_source).filter(col("source_id").isNull())
    suggested_sources = (
        dim_source.withColumn("simple", normalize_for_matching(col("name")))
        .filter(col("simple") != "")
        .groupBy("simple")
        .agg(F.min("source_id").alias("likely_source_id"))
    )
    normalized = unmatched.withColumn(
        "simple", normalize_for_matching(col("news_site"))
    )
    return lookup(normalized, suggested_sources, "simple").drop("source_id", "simple")
