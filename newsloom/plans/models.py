"""Machine learning queries. Models and their evaluation reports are saved to ``out_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode

from newsloom.functions.text import capitalised_runs, join_list
from newsloom.learning import clusters, related, tagger, title_topics, word_contexts
from newsloom.learning.neighbours import NeighbourSearch
from newsloom.operators.entities import gazetteer_agreement
from newsloom.operators.folding import (
    normalize_item_summaries,
    normalize_record_summaries,
)
from newsloom.operators.topics import with_topic
from newsloom.schemas import ITEM_KEY_ID_FIRST, NO_ENTITIES
from newsloom.sources.table import publish
from newsloom.sources.warehouse import ParquetDataset, open_tables
from newsloom.sources.workspace import materialize, resolve_output_folder

# One in this many labelled examples is held out of training for model evaluation.
HOLD_OUT_EVERY = 5


def train_entity_tagger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save an NER model, then use it to tag each word of the held-out sentences."""
    out_dir = resolve_output_folder(spark, out_dir, "tagger")
    sentences = tagger.collect_words_and_tags(
        ParquetDataset(spark, data_dir).read("tagged_sentences")
    )
    is_held_out = _is_held_out("sentence_id")
    model = publish(
        tagger.train(sentences.filter(~is_held_out)), f"{out_dir}/tagger_model"
    )
    predictions = tagger.Tagger(model).with_tags(
        sentences.filter(is_held_out), ["sentence_id"]
    )
    predictions = materialize(predictions, "tagged")
    publish(tagger.evaluate(predictions), f"{out_dir}/tagger_quality")
    index = col("index")
    return predictions.select("*", posexplode("words").alias("index", "word")).select(
        "sentence_id",
        (index + 1).alias("pos"),
        "word",
        get("tags", index).alias("tag"),
        get("predicted_tags", index).alias("predicted_tag"),
    )


def extract_entities_learned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train an NER model and extract the people, organisations and places in each record."""
    dataset = ParquetDataset(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "tagger")
    sentences = tagger.collect_words_and_tags(dataset.read("tagged_sentences"))
    model = publish(tagger.train(sentences), f"{out_dir}/tagger_model")
    summaries = normalize_record_summaries(dataset.read("feed_records"))
    predictions = tagger.Tagger(model).with_names(summaries, ["record_no"])
    capitalised_phrases = capitalised_runs(col("summary")).alias("runs")
    predictions = materialize(
        predictions.select("record_no", "names", capitalised_phrases), "recognised"
    )
    agreement = gazetteer_agreement(predictions, dataset.read("gazetteer"))
    publish(agreement, f"{out_dir}/gazetteer_agreement")
    return predictions.select(
        "record_no", join_list(col("names"), NO_ENTITIES).alias("entities")
    )


def predict_topic_from_title(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict topics for facts with no known topic, and for held-out facts to measure accuracy."""
    tables = open_tables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir, "topics")
    titles = title_topics.labelled_titles(tables.facts(), tables.read("dim_topic"))
    titles = materialize(titles, "titles")
    is_held_out = _is_held_out("id")
    model = publish(
        title_topics.train(titles.filter(~is_held_out)), f"{out_dir}/title_model"
    )
    predictions = title_topics.predict(
        titles.filter(is_held_out | col("topic_id").isNull()), model
    )
    predictions = publish(predictions, f"{out_dir}/suggested_topics")
    publish(
        title_topics.accuracy_per_topic(predictions), f"{out_dir}/title_model_accuracy"
    )
    return predictions


def cluster_unclassified_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cluster_count: int = 8,
) -> DataFrame:
    """Cluster items that match no topic rule; save each cluster's size and top-weighted terms."""
    dataset = ParquetDataset(spark, data_dir)
    items = with_topic(
        normalize_item_summaries(dataset.read("feed_records")),
        ITEM_KEY_ID_FIRST,
        dataset.read("topic_rules"),
    )
    unclassified = items.filter(col("rule_no").isNull())
    clustering = clusters.cluster_items(
        unclassified, dataset.read("stop_words"), cluster_count
    )
    publish(
        clustering.summary,
        f"{resolve_output_folder(spark, out_dir, 'clusters')}/cluster_summary",
    )
    return clustering.members


def related_items(
    spark: SparkSession,
    data_dir: str,
    limit: int = 5,
    min_similarity: float = 0.5,
    recall: float = 0.96,
) -> DataFrame:
    """Find each item's nearest neighbours across all feeds by summary similarity.

    Similarity scores are exact, and the search continues until it reaches the target ``recall``.
    """
    dataset = ParquetDataset(spark, data_dir)
    items = normalize_item_summaries(dataset.read("feed_records"))
    search = NeighbourSearch(limit, min_similarity, recall)
    return related.find_related_items(items, dataset.read("stop_words"), search)


def suggest_rule_terms(
    spark: SparkSession, data_dir: str, limit: int = 10, min_items: int = 10
) -> DataFrame:
    """Suggest new rule terms that occur in similar contexts to each topic's existing terms.

    Training has no frequency cutoff, but only words in at least ``min_items`` items are suggested.
    """
    dataset = ParquetDataset(spark, data_dir)
    items = normalize_item_summaries(dataset.read("feed_records"))
    rules = dataset.read("topic_rules")
    stop_words = dataset.read("stop_words")
    return word_contexts.suggest_terms(items, rules, stop_words, limit, min_items)


def _is_held_out(id_column: str) -> Column:
    return col(id_column) % HOLD_OUT_EVERY == 0
