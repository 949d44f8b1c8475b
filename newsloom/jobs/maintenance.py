"""Maintenance jobs for warehouse tables. Each result is audited before it is published.

``source`` may be the warehouse itself: a write never modifies the files that it is reading.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, rtrim

from newsloom.concurrency import map_concurrently
from newsloom.operators.constraints import require_row_count, require_unique
from newsloom.operators.dimensions import with_canonical_source_id, with_topic_id
from newsloom.operators.folding import normalize_item_summaries
from newsloom.operators.joins import broadcast_if_small, lookup, salted_lookup
from newsloom.operators.topics import with_topic
from newsloom.operators.versions import latest_facts
from newsloom.schemas import FEEDS, ITEM_KEY, Feed
from newsloom.sources.warehouse import Tables, Warehouse, to_fact_table_rows
from newsloom.sources.workspace import materialize

# Columns that databases with fixed-width text types return padded with spaces.
_PADDED_COLUMNS = ("title", "key_words", "entities")


def compact_facts(source: Tables, warehouse: Warehouse) -> None:
    """Deduplicate facts by id, trim trailing spaces and partition by publication month."""

    def compact_feed(feed: Feed) -> None:
        facts = latest_facts(source.feed_facts(feed))
        facts = to_fact_table_rows(
            facts.withColumns({name: rtrim(name) for name in _PADDED_COLUMNS}), feed
        )
        audit = partial(require_unique, key=feed.id_column)
        warehouse.table(feed.fact_table).replace(facts, lay_out=True, audit=audit)

    map_concurrently(warehouse.spark, FEEDS, compact_feed)


def reclassify_facts(
    source: Tables, warehouse: Warehouse, records: DataFrame, topic_rules: DataFrame
) -> DataFrame:
    """Reassign fact topics by applying the current rules to each item's latest summary.

    Returns the number of rows per feed, old topic and new topic.
    """
    classified = with_topic(normalize_item_summaries(records), ITEM_KEY, topic_rules)
    topics = with_topic_id(classified, source.read("dim_topic")).select(
        *ITEM_KEY, col("topic_id").alias("found")
    )
    updated = salted_lookup(
        source.facts(), materialize(topics, "topics"), ITEM_KEY
    ).withColumns(
        {"old_topic_id": col("topic_id"), "topic_id": coalesce("found", "topic_id")}
    )
    _rewrite_facts(source, warehouse, updated)
    transitions = updated.groupBy(
        "feed", "old_topic_id", col("topic_id").alias("new_topic_id")
    )
    return transitions.agg(count("*").alias("row_count"))


def merge_duplicate_sources(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Remap facts to the lowest key for each publisher name and remove the duplicate sources.

    Facts are rewritten before the dimension, so a failure in between leaves no orphaned foreign
    keys. Returns each original source with its canonical key and fact row counts before and after.
    """
    source_mapping = with_canonical_source_id(source.read("dim_news_source"))
    is_canonical = col("kept_id") == col("source_id")
    original_facts = source.facts()
    duplicates = source_mapping.filter(~is_canonical).select("source_id", "kept_id")
    remapped_facts = lookup(
        original_facts, broadcast_if_small(duplicates), "source_id"
    ).withColumn("source_id", coalesce("kept_id", "source_id"))
    _rewrite_facts(source, warehouse, remapped_facts)
    warehouse.table("dim_news_source").replace(source_mapping.filter(is_canonical))

    def count_by_source(facts: DataFrame, count_col: str) -> DataFrame:
        return facts.groupBy("source_id").agg(count("*").alias(count_col))

    return (
        source_mapping.join(
            count_by_source(original_facts, "rows_before"), "source_id", "left"
        )
        .join(count_by_source(warehouse.facts(), "rows_after"), "source_id", "left")
        .fillna(0, ["rows_before", "rows_after"])
    )


def _rewrite_facts(source: Tables, warehouse: Warehouse, facts: DataFrame) -> None:
    """Overwrite each fact table, provided its row count is unchanged."""

    def rewrite_feed(feed: Feed) -> None:
        check_row_count = partial(
            require_row_count, expected=source.read(feed.fact_table).count()
        )
        warehouse.table(feed.fact_table).replace(
            to_fact_table_rows(facts, feed), audit=check_row_count
        )

    map_concurrently(warehouse.spark, FEEDS, rewrite_feed)
