"""Analytics on stored keywords: distinctive keywords per topic and trending keywords per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    log,
    when,
)

from newsloom.functions.text import split_list
from newsloom.functions.timestamps import month_start, shift_months
from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.operators.ordering import top_per_group
from newsloom.operators.versions import latest_facts
from newsloom.schemas import ITEM_KEY, NO_KEYWORDS
from newsloom.sources.workspace import materialize

# Added to every item so its count equals the item count. Safe because no real keyword is empty.
_ALL_ITEMS_SENTINEL = ""


def find_distinctive_keywords(
    facts: DataFrame, dim_topic: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top keywords per topic by pointwise KL divergence, p * ln(p / q).

    p is the fraction of the topic's items containing the keyword; q is the fraction of all items.
    """
    topics = broadcast_if_small(dim_topic)
    items = lookup(
        latest_facts(facts, through="key_words"), topics, "topic_id", "left_semi"
    )
    keywords_with_sentinel = array_append(
        coalesce(_keywords(), array()), _ALL_ITEMS_SENTINEL
    )
    counts = materialize(
        items.select("topic_id", explode(keywords_with_sentinel).alias("keyword"))
        .groupBy("topic_id", "keyword")
        .agg(count("*").alias("items"))
        .withColumn("overall", F.sum("items").over(Window.partitionBy("keyword"))),
        "keywords",
    )
    is_sentinel = col("keyword") == _ALL_ITEMS_SENTINEL
    sizes = counts.filter(is_sentinel).select(
        "topic_id",
        col("items").alias("topic_size"),
        col("overall").alias("corpus_size"),
    )
    p = col("items") / col("topic_size")
    q = col("overall") / col("corpus_size")
    scored = lookup(counts.filter(~is_sentinel), sizes, "topic_id").withColumn(
        "score", p * log(p / q)
    )
    ranked = top_per_group(
        scored, ["topic_id"], [F.round("score", 9).desc(), "keyword"], limit
    )
    return ranked.select("topic_id", "rank_no", "keyword", "items", "score")


def find_trending_keywords(
    facts: DataFrame, limit: int = 10, min_items: int = 3
) -> DataFrame:
    """Return each month's top keywords by month-over-month growth in item count."""
    counts = (
        facts.filter(col("published_at").isNotNull())
        .withColumn("month_start", month_start(col("published_at")))
        .withColumn("keyword", explode(_keywords()))
        .groupBy("month_start", "keyword")
        .agg(count_distinct(*ITEM_KEY).alias("items"))
    )
    window = Window.partitionBy("keyword").orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == shift_months(
        col("month_start"), -1
    )
    prev_month_items = when(is_consecutive, lag("items").over(window)).otherwise(0)
    trending = (
        counts.withColumn("items_before", prev_month_items)
        .withColumn("rise", (col("items") + 1) / (col("items_before") + 1))
        .filter((col("items") >= min_items) & (col("rise") > 1))
    )
    sort_order = [desc("rise"), desc("items"), "keyword"]
    return top_per_group(trending, ["month_start"], sort_order, limit).select(
        "month_start", "rank_no", "keyword", "items", "items_before", "rise"
    )


def _keywords() -> Column:
    return array_distinct(split_list(col("key_words"), NO_KEYWORDS))
