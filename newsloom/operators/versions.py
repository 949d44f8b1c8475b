"""Deduplicate item versions and build their revision history.

Deduplication uses aggregates instead of windows to benefit from map-side partial aggregation: each
task shuffles only one row per item, however many times the item was delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by, struct

from newsloom.functions.text import digest
from newsloom.functions.timestamps import epoch
from newsloom.operators.ordering import with_neighbours
from newsloom.schemas import ITEM_KEY_ID_FIRST, FACT_BODY_SCHEMA, ITEM_KEY

# Sort key for an item's records: update time, with delivery order as the tiebreaker.
PULL_ORDER = ("updated_at", "record_no")


def newest(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from the latest row per key by ``order``, with nulls sorting lowest.

    Keyword arguments add aggregates computed over all rows for the key.
    """
    latest_row = max_by(struct(*columns), struct(*order)).alias("_newest")
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*key)
        .agg(latest_row, *extra_aggs)
        .select(*key, "_newest.*", *aggregates)
    )


def get_latest_items(
    records: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return feed, id and ``columns`` from each item's latest record, dropping null ids."""
    valid_df = records.filter(col("id").isNotNull())
    latest_df = newest(valid_df, ITEM_KEY_ID_FIRST, PULL_ORDER, columns, **aggregates)
    return latest_df.select(*ITEM_KEY, *columns, *aggregates)


def distinct_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select record_no and ``columns``, deduplicated. Rows sharing a record_no are identical."""
    return records.select("record_no", *columns).dropDuplicates(["record_no"])


def latest_facts(
    facts_df: DataFrame, through: str = FACT_BODY_SCHEMA.names[-1]
) -> DataFrame:
    """Return each item's latest fact row, breaking ties by the lowest values in schema order.

    Nulls always sort last. Columns after ``through`` cannot affect the earlier ones, so they are
    neither read nor returned.
    """
    columns = FACT_BODY_SCHEMA.names[: FACT_BODY_SCHEMA.names.index(through) + 1]
    sort_keys = [col("updated_at").isNull(), epoch() - col("updated_at")]
    for name in columns:
        sort_keys += [col(name).isNull(), col(name)]
    latest_df = facts_df.groupBy(*ITEM_KEY_ID_FIRST).agg(
        F.min(struct(*sort_keys)).alias("_best")
    )
    return latest_df.select(*ITEM_KEY, *(f"_best.{name}" for name in columns))


def filter_new_or_updated(
    incoming_df: DataFrame, stored_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return incoming items that are new or more recent than their stored version.

    ``replaced`` holds the ``keep`` columns of the stored version, or null for a new item.
    """
    versions_df = stored_df.select(
        *ITEM_KEY_ID_FIRST, struct(*PULL_ORDER, *keep).alias("replaced")
    )
    is_newer = struct(*PULL_ORDER) > struct(
        *(f"replaced.{name}" for name in PULL_ORDER)
    )
    return incoming_df.join(versions_df, list(ITEM_KEY_ID_FIRST), "left").filter(
        is_newer
    )


def summarize_deliveries(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``get_latest_items`` with each item's distinct delivery count and first pull time."""
    delivery_stats_df = (
        records.filter(col("id").isNotNull())
        .groupBy(*ITEM_KEY_ID_FIRST)
        .agg(
            count_distinct("record_no").alias("deliveries"),
            F.min("pulled_at").alias("first_pulled_at"),
        )
    )
    return get_latest_items(records, *columns).join(
        delivery_stats_df, list(ITEM_KEY), "left"
    )


def build_revision_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with validity intervals and change flags.

    There is one row per item and update time, with content taken from its latest delivery. Text
    columns are compared by hash to keep the shuffled rows narrow.
    """
    hashed_df = records.dropna(subset=["id", "updated_at"]).withColumns(
        {name: digest(col(name)) for name in ("title", "summary")}
    )
    versions_df = newest(
        hashed_df,
        key=[*ITEM_KEY_ID_FIRST, "updated_at"],
        order=["record_no"],
        columns=["record_no", "title", "summary"],
        first_pulled_at=F.min("pulled_at"),
    )

    def build_change_flag(name: str) -> Column:
        is_different = ~col(name).eqNullSafe(col(f"previous.{name}"))
        return (col("previous").isNotNull() & is_different).alias(f"{name}_changed")

    return with_neighbours(
        versions_df, ITEM_KEY_ID_FIRST, "updated_at", carry=["title", "summary"]
    ).select(
        *ITEM_KEY,
        col("position").cast("int").alias("version_no"),
        col("updated_at").alias("valid_from"),
        col("next.updated_at").alias("valid_to"),
        "record_no",
        "first_pulled_at",
        build_change_flag("title"),
        build_change_flag("summary"),
    )
