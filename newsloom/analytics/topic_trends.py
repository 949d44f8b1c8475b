"""Topic trends: monthly share, volume forecasts and top sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
)

from newsloom.functions.timestamps import month_start, shift_months
from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.operators.ordering import top_per_group
from newsloom.schemas import ITEM_KEY
from newsloom.sources.workspace import materialize


def compute_share_trend(facts: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Return item count, share and growth for every topic in each month that has any items."""
    volumes = _monthly_volumes(facts, dim_topic)
    totals = volumes.groupBy("month_start").agg(F.sum("items").alias("all_items"))
    calendar = totals.agg(collect_list(struct("month_start", "all_items"))).scalar()
    month = col("month_start")
    items = _volume_for_month(month)
    prev_month_items = _volume_for_month(shift_months(month, -1))
    return (
        _build_topic_series(volumes, dim_topic)
        .withColumn("calendar", calendar)
        .select("*", inline("calendar"))
        .select(
            "month_start",
            "topic_id",
            col("name").alias("topic"),
            items.alias("items"),
            (items / col("all_items")).alias("share"),
            prev_month_items.alias("items_month_before"),
            _volume_for_month(shift_months(month, -12)).alias("items_year_before"),
            (try_divide(items, prev_month_items) - 1).alias("growth"),
        )
    )


def forecast_volume(
    facts: DataFrame, dim_topic: DataFrame, years: int = 3
) -> DataFrame:
    """Forecast twelve months of item counts per topic from the last ``years`` years (at least two).

    The model is a least-squares fit with one slope and an intercept per calendar month. Over whole
    years it has a closed form: the month's mean, plus a twelfth of the slope of the yearly totals
    for each year between the midpoint of the history and the forecast.
    """
    volumes = _monthly_volumes(facts, dim_topic)
    last_month = col("last_month")
    month = col("month_start")
    mean_year = (years - 1) / 2

    def yearly_total(year: int) -> Column:
        start_offset = 12 * (year - years) + 1
        return aggregate(
            sequence(lit(start_offset), lit(start_offset + 11)),
            lit(0).cast("long"),
            lambda acc, offset: acc
            + _volume_for_month(shift_months(last_month, offset)),
        )

    sum_squares = sum((year - mean_year) ** 2 for year in range(years))
    slope = (
        sum((year - mean_year) * yearly_total(year) for year in range(years))
        / sum_squares
    )
    month_mean = (
        sum(_volume_for_month(shift_months(month, -12 * (n + 1))) for n in range(years))
        / years
    )
    return (
        _build_topic_series(volumes, dim_topic)
        .withColumn("last_month", volumes.agg(F.max("month_start")).scalar())
        .filter(last_month.isNotNull())
        .withColumn("rise", slope / 12 * (years - mean_year))
        .withColumn("ahead", explode(sequence(lit(1), lit(12))))
        .withColumn("month_start", shift_months(last_month, col("ahead")))
        .select(
            "topic_id",
            "month_start",
            F.round(month_mean + col("rise"), 4).alias("forecast"),
        )
    )


def top_sources(
    facts: DataFrame, dim_topic: DataFrame, dim_source: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each topic's top publishers by item count, with their share of the topic's items."""
    source_names = dim_source.select(
        "source_id", col("name").alias("source_name")
    ).dropna()
    counts = (
        lookup(facts, broadcast_if_small(source_names), "source_id", "inner")
        .filter(col("topic_id").isNotNull())
        .groupBy("topic_id", "source_name")
        .agg(count_distinct(*ITEM_KEY).alias("items"))
    )
    totals = counts.groupBy("topic_id").agg(F.sum("items").alias("all_items"))
    return (
        top_per_group(counts, ["topic_id"], [desc("items"), "source_name"], limit)
        .join(totals, "topic_id")
        .join(dim_topic, "topic_id")
        .select(
            "topic_id",
            "rank_no",
            col("name").alias("topic"),
            "source_name",
            "items",
            (col("items") / col("all_items")).alias("share"),
        )
    )


def _monthly_volumes(facts: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Count distinct items per known topic and month. Only this step scales with the fact table."""
    volumes = (
        facts.filter(col("published_at").isNotNull())
        .groupBy("topic_id", month_start(col("published_at")).alias("month_start"))
        .agg(count_distinct(*ITEM_KEY).alias("items"))
        .join(dim_topic.select("topic_id"), "topic_id")
    )
    return materialize(volumes, "volumes")


def _build_topic_series(volumes: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Return every topic with ``series``, a map of item counts with at most one entry per month."""
    series = map_from_entries(collect_list(struct("month_start", "items")))
    per_topic = volumes.groupBy("topic_id").agg(series.alias("series"))
    return dim_topic.join(per_topic, "topic_id", "left")


def _volume_for_month(month: Column) -> Column:
    return coalesce(col("series")[month], lit(0))
