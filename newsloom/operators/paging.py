"""Feed ordering and pagination: newest first, null dates last, ties broken by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last

from newsloom.operators.ordering import top_per_group, with_row_number
from newsloom.operators.versions import get_latest_items


def rank_feed_items(records: DataFrame) -> DataFrame:
    """Return feed, id, published_at and ``pos``, the item's one-based position in its feed."""
    return with_row_number(
        get_latest_items(records, "published_at"), ["feed"], _newest_first(), "pos"
    )


def paginate_feeds(records: DataFrame, offset: int, limit: int) -> DataFrame:
    """Return up to ``limit`` items per feed, skipping the first ``offset``."""
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    items_df = get_latest_items(records, "title", "news_site", "published_at")
    top_items_df = top_per_group(
        items_df, ["feed"], _newest_first(), offset + limit, into="pos"
    )
    return top_items_df.filter(col("pos") > offset).select(
        "feed", col("pos").cast("long"), "id", "title", "news_site", "published_at"
    )


def _newest_first() -> list[Column]:
    return [desc_nulls_last("published_at"), asc("id")]
