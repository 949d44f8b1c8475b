"""Publisher analytics on ingested records: lead/lag, PageRank, feed health and listing status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    nullif,
    struct,
    when,
)

from newsloom.functions.text import normalize_for_matching
from newsloom.functions.timestamps import epoch, hours_between, is_late
from newsloom.operators.graph import page_rank
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import with_neighbours
from newsloom.operators.pages import parse_site_lists
from newsloom.operators.versions import get_latest_items
from newsloom.sources.workspace import materialize


def compute_lead_lag_stats(records: DataFrame) -> DataFrame:
    """Count the shared headlines each site led and followed, with its mean lag when following."""
    lag_hours = hours_between(col("origin.published_at"), col("published_at"))
    return (
        _first_headline_publications(records)
        .filter(col("sites") > 1)
        .groupBy("news_site")
        .agg(
            count_if(lag_hours == 0).alias("led"),
            count_if(lag_hours > 0).alias("followed"),
            avg(when(lag_hours > 0, lag_hours)).alias("mean_lag_hours"),
        )
    )


def compute_site_pagerank(records: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute site PageRank, where republishing a headline adds an edge to its first publisher."""
    edges = materialize(
        _first_headline_publications(records)
        .groupBy(col("news_site").alias("src"), col("origin.news_site").alias("dst"))
        .agg(count("*").alias("weight")),
        "votes",
    )
    sites = edges.select(col("src").alias("node")).distinct()
    ranked = page_rank(sites, edges.filter(col("src") != col("dst")), iterations)
    return ranked.withColumnRenamed("node", "news_site")


def compute_feed_health(records: DataFrame) -> DataFrame:
    """Count each site's blank summaries, undated items and late items, and find its longest gap."""
    is_blank = ~coalesce(col("summary").rlike(r"[^ \t\r\n]"), lit(False))
    flagged = records.withColumns(
        {"blank": is_blank, "dated": nullif("published_at", epoch())}
    )
    items = get_latest_items(
        flagged, "news_site", "blank", "dated", first_pull=F.min("pulled_at")
    )
    counts_by_timestamp = items.groupBy("news_site", "dated").agg(
        count("*").alias("items"),
        count_if("blank").alias("blank"),
        count_if(is_late(col("first_pull"), col("dated"))).alias("late"),
    )
    zero_if_tied = when(col("dated").isNotNull() & (col("items") > 1), 0.0)
    gap_hours = coalesce(
        hours_between(col("previous.dated"), col("dated")), zero_if_tied
    )
    return (
        with_neighbours(counts_by_timestamp, ["news_site"], "dated")
        .groupBy("news_site")
        .agg(
            F.sum("items").alias("items"),
            F.sum("blank").alias("blank_summaries"),
            F.sum(when(col("dated").isNull(), col("items")).otherwise(0)).alias(
                "undated"
            ),
            F.sum("late").alias("late_items"),
            F.max("dated").alias("last_published_at"),
            F.max(gap_hours).alias("longest_gap_hours"),
        )
    )


def get_listing_status(records: DataFrame, info_documents: DataFrame) -> DataFrame:
    """Return the listing period, item count and ``status`` of each listed or publishing site.

    A site is 'unlisted' if it appears in no info document, 'delisted' if it is missing from the
    latest non-empty list, 'silent' if it is listed but has no items, and 'active' otherwise.
    """
    listings = (
        parse_site_lists(info_documents)
        .select("landed_at", explode_outer("names").alias("news_site"))
        .dropna()
        .groupBy("news_site")
        .agg(
            F.min("landed_at").alias("first_listed_at"),
            F.max("landed_at").alias("last_listed_at"),
        )
    )
    site_stats = (
        get_latest_items(records, "news_site", "published_at")
        .dropna(subset="news_site")
        .groupBy("news_site")
        .agg(
            count("*").alias("items"), F.max("published_at").alias("last_published_at")
        )
    )
    latest_listed_at = listings.agg(F.max("last_listed_at")).scalar()
    status = (
        when(col("last_listed_at").isNull(), "unlisted")
        .when(col("last_listed_at") < latest_listed_at, "delisted")
        .when(col("items") == 0, "silent")
        .otherwise("active")
    )
    return (
        listings.join(site_stats, "news_site", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def _first_headline_publications(records: DataFrame) -> DataFrame:
    """Return the first publication time per normalized headline and site.

    Each row also has the headline's earliest publication (``origin``) and site count (``sites``).
    """
    publications = (
        get_latest_items(records, "title", "news_site", "published_at")
        .dropna(subset=["title", "news_site", "published_at"])
        .withColumn("headline", normalize_for_matching(col("title")))
        .filter(col("headline") != "")
        .groupBy("headline", "news_site")
        .agg(F.min("published_at").alias("published_at"))
    )
    headlines = publications.groupBy("headline").agg(
        F.min(struct("published_at", "news_site")).alias("origin"),
        count("*").alias("sites"),
    )
    return lookup(publications, headlines, "headline")
