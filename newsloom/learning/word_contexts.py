"""Suggest terms for new topic rules by distributional similarity.

A word is represented by its context words, weighted by positive pointwise mutual information (PPMI).
Levy and Goldberg, "Neural Word Embedding as Implicit Matrix Factorization" (2014), show that this is
the matrix which word2vec approximates. It needs only counts and joins, and never collects the
vocabulary on one machine. Words are compared with one centroid per topic, never with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    sqrt,
    struct,
)

from newsloom.functions.text import words
from newsloom.operators.joins import lookup
from newsloom.operators.keywords import without_stop_words
from newsloom.operators.ordering import top_per_group
from newsloom.operators.topics import with_topic
from newsloom.schemas import ITEM_KEY
from newsloom.sources.workspace import materialize

# Context window size, in terms on either side of a word.
WINDOW = 4

# Added to the observed and expected co-occurrence counts to down-weight rare pairs.
_PSEUDOCOUNT = 2

# Context counts are raised to this power to reduce PMI's bias towards rare contexts.
_CONTEXT_SMOOTHING = 0.75


def suggest_terms(
    items: DataFrame,
    rules: DataFrame,
    stop_words: DataFrame,
    limit: int = 10,
    min_items: int = 10,
) -> DataFrame:
    """For each topic, return the words whose contexts are most similar to those of its rule terms.

    A word is suggested for its best topic only. Names, codes and words already matched by a rule are
    excluded, as are words in fewer than ``min_items`` items, which are too rare to justify a rule.
    ``unclassified_items`` is the number of items without a topic that the new rule would match.
    """
    texts = materialize(
        with_topic(items, ITEM_KEY, rules)
        .withColumns(
            {
                "terms": words(col("summary")),
                "plain": regexp_extract_all(
                    "summary", lit(r"(?<!\w)[a-z][a-z]++(?!\w)"), 0
                ),
            }
        )
        .transform(without_stop_words, ITEM_KEY, "terms", stop_words)
        .select("terms", array_distinct("plain").alias("plain"), "rule_no"),
        "texts",
    )
    associations = materialize(compute_word_associations(texts), "contexts")
    vectors = _l2_normalize(associations, "term")
    seed_terms = rules.select(
        "topic", explode(words(col("term"))).alias("term")
    ).distinct()
    centroids = (
        _l2_normalize(associations.join(seed_terms, "term", "left_semi"), "term")
        .join(seed_terms, "term")
        .groupBy("topic", "context")
        .agg(F.sum("weight").alias("weight"))
        .transform(_l2_normalize, "topic")
        .withColumnRenamed("weight", "wanted")
    )
    similarity = F.round(F.sum(col("weight") * col("wanted")), 9)
    best_topics = (
        lookup(vectors, centroids, "context", "inner")
        .groupBy("term", "topic")
        .agg(similarity.alias("similarity"))
        .groupBy("term")
        .agg(F.max(struct("similarity", "topic")).alias("best"))
        .select("term", "best.*")
        .join(seed_terms.select("term"), "term", "left_anti")
        .join(_find_candidate_terms(texts, rules, min_items), "term")
    )
    return top_per_group(
        best_topics, ["topic"], [desc("similarity"), "term"], limit
    ).select("topic", "rank_no", "term", "similarity", "items", "unclassified_items")


def compute_word_associations(texts: DataFrame) -> DataFrame:
    """Return term, context and PPMI ``weight`` for pairs that co-occur more often than by chance."""
    term, context, term_count, pair_count = map(
        col, ("term", "context", "count", "together")
    )
    counts = texts.select(explode("terms").alias("term")).groupBy("term").count()
    vocabulary = materialize(counts, "vocabulary")
    smoothed_count = F.pow(term_count, _CONTEXT_SMOOTHING)
    probability = smoothed_count / vocabulary.agg(F.sum(smoothed_count)).scalar()
    context_probs = vocabulary.select(
        term.alias("context"), probability.alias("chance")
    )
    expected_count = 2 * WINDOW * term_count * col("chance")
    pmi = log((pair_count + _PSEUDOCOUNT) / (expected_count + _PSEUDOCOUNT))
    return (
        texts.select("terms", posexplode("terms").alias("index", "term"))
        .select(
            term, explode(F.slice("terms", col("index") + 2, WINDOW)).alias("context")
        )
        .filter(term != context)
        .groupBy(least(term, context).alias("a"), greatest(term, context).alias("b"))
        .agg(count("*").alias("together"))
        .selectExpr("stack(2, a, b, b, a) AS (term, context)", "together")
        .transform(lookup, vocabulary, "term")
        .transform(lookup, context_probs, "context")
        .select(term, context, pmi.alias("weight"))
        .filter(col("weight") > 0)
    )


def _l2_normalize(weights: DataFrame, owner: str) -> DataFrame:
    norms = weights.groupBy(owner).agg(sqrt(F.sum(F.pow("weight", 2))).alias("length"))
    normalized = (col("weight") / col("length")).alias("weight")
    return lookup(weights, norms, owner).select(owner, "context", normalized)


def _find_candidate_terms(
    texts: DataFrame, rules: DataFrame, min_items: int
) -> DataFrame:
    """Return words that appear in lower case in at least ``min_items`` items and match no rule."""
    term_stats = (
        texts.select(explode("plain").alias("term"), "rule_no")
        .groupBy("term")
        .agg(
            count("*").alias("items"),
            count_if(col("rule_no").isNull()).alias("unclassified_items"),
        )
        .filter(col("items") >= min_items)
    )
    classified = with_topic(
        term_stats.withColumn("summary", col("term")), ["term"], rules
    )
    return classified.filter(col("rule_no").isNull()).select(*term_stats.columns)
