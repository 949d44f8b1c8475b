"""Analytics on nested record fields: authors, launch and event coverage, and story threads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    trim,
    when,
)

from newsloom.functions.text import fold_ascii
from newsloom.operators.graph import connected_components
from newsloom.operators.joins import salted_lookup
from newsloom.operators.versions import PULL_ORDER, get_latest_items
from newsloom.schemas import ITEM_KEY_ID_FIRST, ITEM_KEY, SOCIAL_NETWORKS
from newsloom.sources.workspace import materialize


def build_author_directory(records: DataFrame) -> DataFrame:
    """Return publication stats and the latest account on each network per normalized author."""
    bylines = (
        get_latest_items(records, "authors", "news_site", "published_at", *PULL_ORDER)
        .select("*", posexplode("authors").alias("place", "author"))
        .withColumn("author_key", trim(lower(fold_ascii(col("author.name")))))
        .filter(col("author_key") != "")
    )

    def build_sortable_account(network: str) -> Column:
        account = col(f"author.socials.{network}")
        sortable_account = struct(*PULL_ORDER, -col("place"), account.alias("account"))
        return when(account != "", sortable_account)

    per_item = bylines.groupBy(
        *ITEM_KEY_ID_FIRST, "author_key", "news_site", "published_at"
    ).agg(
        *(
            F.max(build_sortable_account(network)).alias(network)
            for network in SOCIAL_NETWORKS
        )
    )
    return per_item.groupBy("author_key").agg(
        count("*").alias("items"),
        count_distinct("news_site").alias("sites"),
        F.max("published_at").alias("last_published_at"),
        *(F.max(network)["account"].alias(network) for network in SOCIAL_NETWORKS),
    )


def compute_link_coverage(records: DataFrame) -> DataFrame:
    """Return item counts, site counts and the publication time range for each launch and event."""
    items = get_latest_items(
        _with_links(records), "links", "featured", "news_site", "published_at"
    )
    return (
        items.select("*", inline("links"))
        .groupBy("link_kind", "link_id")
        .agg(
            count("*").alias("items"),
            count_if("featured").alias("featured_items"),
            count_distinct("news_site").alias("sites"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def story_threads(records: DataFrame) -> DataFrame:
    """Return each item with its thread's minimum item key and size.

    A thread is a connected component of items that share launches or events. To avoid generating
    item pairs, each link is represented by its minimum item (its anchor), and only items with
    multiple anchors connect nodes. A link cited by millions of items is still a single node.
    """
    citations = materialize(
        get_latest_items(_with_links(records), "links").select(
            struct(*ITEM_KEY).alias("item"), explode_outer("links").alias("link")
        ),
        "citations",
    )
    linked = citations.filter(col("link").isNotNull())
    anchors = linked.groupBy("link").agg(F.min("item").alias("anchor"))
    item_anchors = materialize(
        salted_lookup(linked, anchors, "link")
        .groupBy("item")
        .agg(F.min("anchor").alias("node"), collect_set("anchor").alias("anchors")),
        "anchors",
    )
    roots = connected_components(
        item_anchors.select("node", explode("anchors").alias("other"))
    )
    thread = coalesce("root", "node").alias("thread")
    members = salted_lookup(item_anchors, roots, "node").select("item", thread)
    thread_sizes = members.groupBy("thread").agg(count("*").alias("thread_size"))
    unlinked = citations.filter(col("link").isNull()).select(
        "item", col("item").alias("thread"), lit(1).alias("thread_size")
    )
    return (
        salted_lookup(members, thread_sizes, "thread")
        .unionByName(unlinked)
        .select(
            "item.*",
            col("thread.feed").alias("thread_feed"),
            col("thread.id").alias("thread_id"),
            "thread_size",
        )
    )


def _with_links(records: DataFrame) -> DataFrame:
    """Add a ``links`` array of the distinct (link_kind, link_id) pairs each record references."""

    def extract_links(kind: str, ids_col: str) -> Column:
        link_ids = array_compact(coalesce(col(ids_col).cast("array<string>"), array()))
        return transform(
            array_distinct(link_ids),
            lambda link_id: struct(
                lit(kind).alias("link_kind"), link_id.alias("link_id")
            ),
        )

    links = concat(
        extract_links("launch", "launches.launch_id"),
        extract_links("event", "events.event_id"),
    )
    return records.withColumn("links", links)
