"""Keyword extraction and corpus-wide TF-IDF. Inputs must have an ASCII-folded ``summary``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    log,
    posexplode_outer,
    rint,
    row_number,
    sort_array,
    sqrt,
    transform,
    when,
)

from newsloom.functions.text import words
from newsloom.operators.joins import (
    broadcast_if_small,
    lookup_elements,
    collect_if_small,
    skew_aware_lookup,
)
from newsloom.operators.ordering import with_row_number
from newsloom.schemas import ITEM_KEY_ID_FIRST, ITEM_KEY
from newsloom.sources.workspace import materialize

# Maximum number of stop words to inline in the query plan; longer lists use a join.
MAX_INLINE_STOP_WORDS = 5_000


def without_stop_words(
    rows: DataFrame, key: Sequence[str], column: str, stop_words: DataFrame
) -> DataFrame:
    """Remove stop words from a ``words`` token array, preserving order and duplicates."""
    # Only entries made of word characters can match, and those are safe to quote in SQL.
    valid_words_df = stop_words.filter(col("word").rlike(r"\A\w+\z")).select("word")
    inline_words = collect_if_small(valid_words_df, MAX_INLINE_STOP_WORDS)
    if inline_words is None:
        lookup_df = valid_words_df.distinct().select("word", "word")
        rows = lookup_elements(
            rows, key, array_distinct(column), lookup_df, into="_stop_words"
        )
        filtered_words = F.filter(
            column, lambda word: ~array_contains("_stop_words", word)
        )
    else:
        quoted_words = ", ".join(f"'{row.word}'" for row in inline_words) or "''"
        filtered_words = expr(f"filter({column}, word -> word NOT IN ({quoted_words}))")
    return rows.withColumn(column, filtered_words).drop("_stop_words")


def with_keywords(
    rows: DataFrame, key: Sequence[str], stop_words: DataFrame
) -> DataFrame:
    """Add ``keywords``: the summary's sorted, distinct words, excluding stop words."""
    return (
        rows.withColumn("keywords", words(coalesce("summary", lit(""))))
        .transform(without_stop_words, key, "keywords", stop_words)
        .withColumn("keywords", sort_array(array_distinct("keywords")))
    )


def explode_terms(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one ``term`` row per word occurrence, excluding stop words."""
    terms_df = rows.select(explode(words(col("summary"))).alias("term"))
    return _remove_stop_words(terms_df, stop_words)


def compute_term_frequencies(items: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return feed, id, term and ``tf``, the number of times the term occurs in the item.

    Counts come from run-length encoding each item's sorted words within the row. This avoids both
    a shuffle and a hash table of all items' terms.
    """

    def get_run_end_index(word: Column, index: Column) -> Column:
        return when(~word.eqNullSafe(get("sorted", index + 1)), index).otherwise(-1)

    previous_end = coalesce(get("ends", col("run") - 1), lit(-1))
    term_counts_df = (
        items.select(*ITEM_KEY, sort_array(words(col("summary"))).alias("sorted"))
        .withColumn("ends", array_remove(transform("sorted", get_run_end_index), -1))
        .select("*", posexplode_outer("ends").alias("run", "end"))
        .filter(col("end").isNotNull())
        .select(
            *ITEM_KEY,
            get("sorted", col("end")).alias("term"),
            (col("end") - previous_end).alias("tf"),
        )
    )
    return _remove_stop_words(term_counts_df, stop_words)


def build_vocabulary(term_counts_df: DataFrame, corpus_size: Column) -> DataFrame:
    """Compute each term's document frequency (``items``), total ``occurrences`` and ``idf``.

    Takes the output of ``compute_term_frequencies``. The inverse document frequency is smoothed as
    if one extra item contained every term.
    """
    return (
        term_counts_df.groupBy("term")
        .agg(count("*").alias("items"), F.sum("tf").alias("occurrences"))
        .withColumn("idf", log((1 + corpus_size) / (1 + col("items"))) + 1)
    )


def fit_vocabulary(items: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build the vocabulary of a corpus. Items with no terms still count towards the corpus size."""
    return build_vocabulary(
        compute_term_frequencies(items, stop_words), items.agg(count("*")).scalar()
    )


def index_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Add a zero-based ``term_index`` in alphabetical order."""
    numbered_df = with_row_number(vocabulary, [], ["term"], "term_index")
    return numbered_df.withColumn("term_index", col("term_index") - 1)


def score_terms(term_counts_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join term frequencies to the vocabulary and add ``score`` (TF-IDF, null if unmatched)."""
    joined_df = skew_aware_lookup(term_counts_df, vocabulary, "term", frequency="items")
    return joined_df.withColumn("score", col("tf") * col("idf"))


def get_top_terms(items: DataFrame, stop_words: DataFrame, limit: int = 5) -> DataFrame:
    """Return each item's top terms by TF-IDF, with the L2-normalized score as ``weight``.

    Term frequencies are materialized so the corpus is tokenized only once, and the vocabulary so
    that Spark knows whether it can be broadcast. Each window partition holds one summary's terms.
    """
    term_counts_df = materialize(compute_term_frequencies(items, stop_words), "terms")
    vocabulary = materialize(
        build_vocabulary(term_counts_df, items.agg(count("*")).scalar()), "vocabulary"
    )
    rank_window = Window.partitionBy(*ITEM_KEY_ID_FIRST).orderBy(
        desc("millionths"), "term"
    )
    item_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    l2_norm = sqrt(F.sum(col("score") * col("score")).over(item_window))
    ranked_df = (
        score_terms(term_counts_df, vocabulary)
        .withColumn("millionths", rint(col("score") * 1e6))
        .select(
            *ITEM_KEY,
            row_number().over(rank_window).alias("rank_no"),
            "term",
            "score",
            (col("score") / l2_norm).alias("weight"),
        )
    )
    return ranked_df.filter(col("rank_no") <= limit)


def _remove_stop_words(rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_if_small(stop_words), col("term") == col("word"), "left_anti"
    )
