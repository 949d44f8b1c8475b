"""Predict a fact's topic from its title with naive Bayes, since facts do not store a summary.

The model is a table and prediction is a join, so the vocabulary can be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    max_by,
    struct,
    when,
)

from newsloom.functions.text import fold_ascii, words
from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.operators.versions import latest_facts
from newsloom.schemas import ITEM_KEY_ID_FIRST, ITEM_KEY
from newsloom.sources.workspace import materialize

# Pseudocount of titles added to every term, distributed across topics by their priors.
_SMOOTHING = 4.0

# Added to every title, so its weights are the topic priors. No real term is empty.
_ALL_TITLES_SENTINEL = ""


def labelled_titles(facts: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Return each item's title ``terms`` and ``topic_id``, which is null if not in ``dim_topic``."""
    known_topics = dim_topic.select("topic_id", col("topic_id").alias("label"))
    terms = array_union(words(col("title")), array(lit(_ALL_TITLES_SENTINEL)))
    return (
        lookup(
            latest_facts(facts, through="title"),
            broadcast_if_small(known_topics),
            "topic_id",
        )
        .withColumn("title", fold_ascii(coalesce("title", lit(""))))
        .select(*ITEM_KEY, col("label").alias("topic_id"), terms.alias("terms"))
    )


def train(titles: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each ``term`` and ``topic_id`` pair. Unseen pairs contribute zero.

    Weights are decimals, so their sum, and hence the prediction, is independent of summation order.
    """
    counts = materialize(
        titles.filter(col("topic_id").isNotNull())
        .select(explode("terms").alias("term"), "topic_id")
        .groupBy("term", "topic_id")
        .count(),
        "title-terms",
    )
    is_prior = col("term") == _ALL_TITLES_SENTINEL
    topic_counts = counts.filter(is_prior)
    num_titles = topic_counts.agg(F.sum("count")).scalar()
    priors = topic_counts.select("topic_id", (col("count") / num_titles).alias("prior"))
    term_weight = log1p(col("count") / (_SMOOTHING * col("prior")))
    weight = when(is_prior, log("prior")).otherwise(term_weight).cast("decimal(8,5)")
    return lookup(counts, priors, "topic_id").select(
        "term", "topic_id", weight.alias("weight")
    )


def predict(titles: DataFrame, model: DataFrame) -> DataFrame:
    """Return feed, id, topic_id and ``predicted_topic_id`` (null only if the model is empty)."""
    weights = model.withColumnRenamed("topic_id", "candidate")
    best_topic = max_by("candidate", struct("score", "candidate"))
    return (
        titles.repartition(*ITEM_KEY_ID_FIRST)
        .select(*ITEM_KEY, "topic_id", explode("terms").alias("term"))
        .join(broadcast_if_small(weights), "term", "left")
        .groupBy(*ITEM_KEY_ID_FIRST, "topic_id", "candidate")
        .agg(F.sum("weight").alias("score"))
        .groupBy(*ITEM_KEY_ID_FIRST, "topic_id")
        .agg(best_topic.alias("predicted_topic_id"))
        .select(*ITEM_KEY, "topic_id", "predicted_topic_id")
    )


def accuracy_per_topic(predictions: DataFrame) -> DataFrame:
    """Return the labelled item count and prediction accuracy for each topic."""
    is_correct = col("predicted_topic_id").eqNullSafe(col("topic_id"))
    return (
        predictions.filter(col("topic_id").isNotNull())
        .groupBy("topic_id")
        .agg(count("*").alias("items"), avg(is_correct.cast("int")).alias("accuracy"))
    )
