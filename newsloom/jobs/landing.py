"""Jobs that write feed pages and the publisher list to the landing zone."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    length,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.types import ArrayType

from newsloom import __version__
from newsloom.functions.json_values import deserialize_json, serialize_json
from newsloom.operators.ordering import with_row_number
from newsloom.operators.paging import rank_feed_items
from newsloom.operators.versions import get_latest_items
from newsloom.schemas import ITEM_KEY_ID_FIRST, RECORD_SCHEMA, SITE_LIST_SCHEMA
from newsloom.sources.landing import INFO, Landing

PAGE_SIZE = 500

_SITES_PER_CHUNK = 10_000


class _LandingBatch:
    """The pages of one run, with a unique file name prefix and file ids that increase over time."""

    def __init__(self, landing: Landing):
        self._landing = landing
        self._prefix = f"{uuid.uuid4().hex[:12]}."
        self._base = int(time.time()) * 10**9

    def write(self, pages: DataFrame) -> None:
        pages_with_ids = pages.withColumn("file_id", self._base + col("page_no"))
        self._landing.write(pages_with_ids, self._prefix)

    def write_in_pieces(self, feed: str, chunks: DataFrame) -> None:
        self._landing.write_in_pieces(feed, self._base + 1, chunks, self._prefix)

    def read(self) -> DataFrame:
        return self._landing.read(name_prefix=self._prefix)

    def page_no(self) -> Column:
        return (col("file_id") - self._base).alias("page_no")


def land_feed_pages(
    records: DataFrame, landing: Landing, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write each feed's items as JSON pages, newest first, then read back and summarize each page.

    Only keys and dates are sorted; the full records are then joined in and grouped by page.
    """
    items = get_latest_items(
        records, *(name for name in RECORD_SCHEMA.names if name != "id")
    )
    positions = rank_feed_items(records).select(*ITEM_KEY_ID_FIRST, "pos")
    pages = (
        items.join(positions, list(ITEM_KEY_ID_FIRST), "left")
        .groupBy("feed", _page_number(page_size))
        .agg(
            serialize_json(_collect_by_position(struct(*RECORD_SCHEMA.names))).alias(
                "body"
            )
        )
    )
    batch = _LandingBatch(landing)
    batch.write(pages)
    landed_pages = batch.read().withColumn(
        "page", deserialize_json(col("body"), ArrayType(RECORD_SCHEMA))
    )
    return landed_pages.select(
        "feed",
        batch.page_no(),
        size("page").cast("long").alias("records"),
        element_at("page.id", 1).alias("first_id"),
        element_at("page.id", -1).alias("last_id"),
        array_max("page.published_at").alias("newest"),
        array_min("page.published_at").alias("oldest"),
        "file_name",
    )


def land_site_list(records: DataFrame, landing: Landing) -> DataFrame:
    """Write the sorted publisher names as one info document, then read them back and return them.

    The names are sorted and serialized in parallel chunks, which are then streamed into the file.
    """
    site_names = records.select("news_site").dropna().distinct()
    chunk_json = col("listed")
    separator = when(col("page_no") > 1, ",").otherwise("")
    chunks = (
        with_row_number(site_names, [], ["news_site"], "pos")
        .groupBy(_page_number(_SITES_PER_CHUNK))
        .agg(serialize_json(_collect_by_position(col("news_site"))).alias("listed"))
        .select(
            "page_no",
            concat(separator, substring(chunk_json, 2, length(chunk_json) - 2)),
        )
    )
    envelope_sql = f"""VALUES (0L, '{{"version":"{__version__}","news_sites":['), ({2**62}L, ']}}')"""
    batch = _LandingBatch(landing)
    batch.write_in_pieces(INFO, chunks.union(records.sparkSession.sql(envelope_sql)))
    sites_array = deserialize_json(col("body"), SITE_LIST_SCHEMA)["news_sites"]
    landed_sites = batch.read().select(posexplode(sites_array).alias("pos", "name"))
    return landed_sites.withColumn("pos", col("pos").cast("long") + 1)


def _page_number(page_size: int) -> Column:
    return expr(f"(pos - 1) div {page_size:d} + 1").alias("page_no")


def _collect_by_position(value: Column) -> Column:
    """Collect a page's non-null values into an array ordered by ``pos``."""
    entry = when(value.isNotNull(), struct("pos", value.alias("value")))
    return sort_array(collect_list(entry))["value"]
