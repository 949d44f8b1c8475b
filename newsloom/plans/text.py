"""Text analysis of ingested records: ASCII folding, topics, keywords and named entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from newsloom.functions.text import join_list
from newsloom.operators import english_names, entities, keywords, topics
from newsloom.operators.folding import (
    fold,
    normalize_item_summaries,
    normalize_record_summaries,
    normalize_row_summaries,
)
from newsloom.operators.versions import distinct_records
from newsloom.schemas import ITEM_KEY, NO_ENTITIES, NO_KEYWORDS
from newsloom.sources.table import publish
from newsloom.sources.warehouse import ParquetDataset
from newsloom.sources.workspace import resolve_output_folder

_RECORD_KEY = ("record_no",)


def fold_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the title and summary of each record to ASCII."""
    records = distinct_records(
        ParquetDataset(spark, data_dir).read("feed_records"), "title", "summary"
    )
    return fold(records, "title", "summary")


def classify_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic of each record and the rule that assigned it."""
    dataset = ParquetDataset(spark, data_dir)
    summaries = normalize_row_summaries(dataset.read("feed_records"))
    return (
        topics.with_topic(summaries, _RECORD_KEY, dataset.read("topic_rules"))
        .drop("summary")
        .distinct()
    )


def classify_topic_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record using whole-word matching and flag whether that changes its topic."""
    dataset = ParquetDataset(spark, data_dir)
    summaries = normalize_row_summaries(dataset.read("feed_records"))
    return topics.compare_whole_word_topics(
        summaries, _RECORD_KEY, dataset.read("topic_rules")
    ).distinct()


def topic_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items each rule matches, classifies, and classifies by a partial-word match."""
    dataset = ParquetDataset(spark, data_dir)
    items = normalize_item_summaries(dataset.read("feed_records"))
    return topics.audit_rules(items, ITEM_KEY, dataset.read("topic_rules"))


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sorted, distinct terms of each record's summary, excluding stop words."""
    dataset = ParquetDataset(spark, data_dir)
    records = normalize_record_summaries(dataset.read("feed_records"))
    return keywords.with_keywords(
        records, _RECORD_KEY, dataset.read("stop_words")
    ).select(
        "record_no",
        join_list(col("keywords"), NO_KEYWORDS).alias("key_words"),
        size("keywords").alias("keyword_count"),
    )


def corpus_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and store the vocabulary of all items, with index, counts and IDF for later scoring."""
    dataset = ParquetDataset(spark, data_dir)
    vocabulary = (
        normalize_item_summaries(dataset.read("feed_records"))
        .transform(keywords.fit_vocabulary, dataset.read("stop_words"))
        .transform(keywords.index_vocabulary)
        .select("term", "term_index", "items", "occurrences", "idf")
    )
    return publish(
        vocabulary, f"{resolve_output_folder(spark, out_dir, 'corpus')}/vocabulary"
    )


def keywords_tfidf_top(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` terms of each item by TF-IDF score."""
    dataset = ParquetDataset(spark, data_dir)
    items = normalize_item_summaries(dataset.read("feed_records"))
    return keywords.get_top_terms(items, dataset.read("stop_words"), limit)


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's known people, organisations and places, in the fact table format."""
    dataset = ParquetDataset(spark, data_dir)
    summaries = normalize_row_summaries(dataset.read("feed_records"))
    return entities.with_entities(
        summaries, _RECORD_KEY, dataset.read("gazetteer")
    ).select(
        "record_no",
        join_list(col("names"), NO_ENTITIES).alias("entities"),
        size("names").alias("entity_count"),
    )


def extract_entities_by_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named entities using English grammar rules, without a gazetteer or training data.

    If a text does not indicate an entity's type, it is inferred from mentions in other records.
    """
    records = normalize_record_summaries(
        ParquetDataset(spark, data_dir).read("feed_records")
    )
    return english_names.with_recognised_names(records, _RECORD_KEY).select(
        "record_no", join_list(col("names"), NO_ENTITIES).alias("entities")
    )


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of known entities in each item's summary."""
    dataset = ParquetDataset(spark, data_dir)
    return entities.mentions(
        normalize_item_summaries(dataset.read("feed_records")),
        dataset.read("gazetteer"),
    )


def gazetteer_candidates(
    spark: SparkSession, data_dir: str, min_items: int = 3
) -> DataFrame:
    """Find recurring names that are missing from the gazetteer."""
    dataset = ParquetDataset(spark, data_dir)
    items = normalize_item_summaries(dataset.read("feed_records"), "news_site")
    return entities.find_unknown_names(
        items, dataset.read("gazetteer"), dataset.read("stop_words"), min_items
    )
