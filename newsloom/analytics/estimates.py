"""Approximate aggregates using fixed-size sketches: a single pass that shuffles only sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from newsloom.functions.text import split_list
from newsloom.functions.timestamps import month_start
from newsloom.operators.folding import normalize_row_summaries
from newsloom.operators.keywords import explode_terms
from newsloom.schemas import ITEM_KEY, NO_KEYWORDS
from newsloom.sources.workspace import materialize

# HyperLogLog with 2^13 registers: about 8 kB and a standard error of 1.2%.
_HLL_BITS = 13

# A frequent-items sketch that tracks n items has an error of at most 2.7 / n of all occurrences.
_TRACKED_TERMS = 12_000

_QUANTILE_ACCURACY = 20_000
QUANTILES_PER_MILLE = (500, 900, 990, 999)


def keyword_sketches(facts: DataFrame) -> DataFrame:
    """Return the keyword occurrence count and an HLL sketch of keywords per topic and month."""
    return (
        facts.dropna(subset=["topic_id", "published_at"])
        .withColumn("month_start", month_start(col("published_at")))
        .withColumn("keyword", explode(split_list(col("key_words"), NO_KEYWORDS)))
        .groupBy("topic_id", "month_start")
        .agg(
            count("*").alias("keyword_uses"),
            hll_sketch_agg("keyword", _HLL_BITS).alias("sketch"),
        )
    )


def estimate_distinct_keywords(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keywords per topic and month. All-time rollup rows have a null month."""
    grouping_sets = [("topic_id", "month_start"), ("topic_id",)]
    return sketches.groupingSets(grouping_sets, "topic_id", "month_start").agg(
        *_sketch_merge_aggregates()
    )


def estimate_distinct_keywords_between(
    sketches: DataFrame, start: date, end: date
) -> DataFrame:
    """Estimate distinct keywords per topic for months whose first day is in ``[start, end]``."""
    in_range = sketches.filter(col("month_start").cast("date").between(start, end))
    return in_range.groupBy("topic_id").agg(*_sketch_merge_aggregates())


def estimate_items_per_source(records: DataFrame) -> DataFrame:
    """Return the exact record count and approximate distinct item count for each site."""
    sketch = hll_sketch_agg(xxhash64(*ITEM_KEY), _HLL_BITS)
    return (
        records.filter(col("id").isNotNull())
        .groupBy("news_site")
        .agg(count("*").alias("deliveries"), hll_sketch_estimate(sketch).alias("items"))
    )


def find_frequent_terms(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Find heavy hitters: every term with at least 0.1% of all occurrences, and none below 0.05%.

    Per-task sketches are merged into one shard per shuffle partition, and the shard estimates are
    summed by term. As a share of all occurrences, the error bound is the same as for one shard.
    """
    num_shards = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_terms = expr(f"approx_top_k(term, {_TRACKED_TERMS}, {_TRACKED_TERMS})")
    sketches = (
        explode_terms(normalize_row_summaries(records), stop_words)
        .withColumn("shard", spark_partition_id() % num_shards)
        .groupBy("shard")
        .agg(top_terms.alias("leaders"), count("*").alias("total"))
    )
    sketches = materialize(sketches, "sketches")
    # Use the midpoint of the two bounds: the margin on each side exceeds the maximum sketch error.
    min_occurrences = 0.00075 * sketches.agg(F.sum("total")).scalar()
    return (
        sketches.select(inline("leaders").alias("term", "occurrences"))
        .groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter(col("occurrences") >= min_occurrences)
    )


def estimate_length_quantiles(records: DataFrame) -> DataFrame:
    """Estimate lengths at ``QUANTILES_PER_MILLE`` per feed and text column, for column sizing."""
    columns = ["title", "url", "summary"]
    lengths = records.select("feed", *(length(name).alias(name) for name in columns))
    quantiles = percentile_approx(
        "length", [n / 1000 for n in QUANTILES_PER_MILLE], _QUANTILE_ACCURACY
    )
    return (
        lengths.unpivot("feed", columns, "column_name", "length")
        .dropna(subset="length")
        .groupBy("feed", "column_name")
        .agg(
            count("*").alias("value_count"),
            F.max("length").alias("max_length"),
            map_from_arrays(lit(list(QUANTILES_PER_MILLE)), quantiles).alias(
                "estimates"
            ),
        )
        .select("*", explode("estimates").alias("per_mille", "length_estimate"))
        .select(
            "feed",
            "column_name",
            "per_mille",
            "value_count",
            "max_length",
            "length_estimate",
        )
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("keyword_uses").alias("keyword_uses"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_keywords"),
    ]
