"""Landing zone health checks: malformed and duplicate files, schema drift, and ingestion gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    exists,
    explode,
    explode_outer,
    lead,
    lit,
    map_keys,
    struct,
    when,
)

from newsloom.functions import json_values
from newsloom.functions.text import digest
from newsloom.operators.joins import salted_lookup
from newsloom.operators.ordering import with_running_total
from newsloom.operators.pages import with_json_elements
from newsloom.schemas import RECORD_SCHEMA
from newsloom.sources.workspace import materialize


def compute_page_stats(pages: DataFrame) -> DataFrame:
    """Return each file's status, record count, feed running total and duplicate body/name flags."""
    files = materialize(
        with_json_elements(pages).select(
            "file_id",
            "feed",
            "file_name",
            "landed_at",
            digest(col("body")).alias("body"),
            array_size("elements").cast("long").alias("size"),
        ),
        "files",
    )
    arrival_order = struct("landed_at", "file_id")
    duplicate_bodies = (
        files.groupBy("feed", "body")
        .agg(F.min(arrival_order).alias("first_arrival"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicate_names = files.groupBy("file_name").count().filter(col("count") > 1)
    status = (
        when(col("size") > 0, "ok").when(col("size") == 0, "empty").otherwise("broken")
    )
    flagged = (
        files.transform(salted_lookup, duplicate_bodies, ["feed", "body"])
        .transform(salted_lookup, duplicate_names, "file_name")
        .select(
            "file_id",
            "feed",
            "landed_at",
            status.alias("status"),
            coalesce("size", lit(0)).alias("records"),
            coalesce(arrival_order > col("first_arrival"), lit(False)).alias(
                "repeated_body"
            ),
            col("count").isNotNull().alias("name_clash"),
        )
    )
    return with_running_total(
        flagged, ["feed"], ["landed_at", "file_id"], col("records"), "running_total"
    ).select(
        "file_id",
        "feed",
        "status",
        "records",
        "running_total",
        "repeated_body",
        "name_clash",
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Return the record count and first landing time per feed, top-level field and JSON type."""
    schema_fields = lit(RECORD_SCHEMA.names)
    fields = col("fields")
    records = (
        with_json_elements(pages)
        .select("feed", "landed_at", explode_outer("elements").alias("value"))
        .filter(json_values.is_object(col("value")))
        .select("feed", "landed_at", json_values.members(col("value")).alias("fields"))
    )
    json_type = coalesce(
        json_values.json_type_of(fields[col("field_name")]), lit("missing")
    )
    return (
        records.withColumn(
            "field_name", explode(array_union(map_keys(fields), schema_fields))
        )
        .groupBy("feed", "field_name", json_type.alias("json_kind"))
        .agg(
            array_contains(schema_fields, col("field_name")).alias("declared"),
            count("*").alias("records"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )


def find_ingestion_gaps(pages: DataFrame) -> DataFrame:
    """Return the date ranges in which a feed landed no records, with the file count for each.

    Each feed is checked from its first file to the latest file of any feed, so feeds that have
    stopped delivering are also reported. The window functions run on one row per feed and day.
    """
    has_records = coalesce(exists("elements", json_values.is_object), lit(False))
    daily_stats = (
        with_json_elements(pages)
        .groupBy("feed", col("landed_at").cast("date").alias("day"))
        .agg(bool_or(has_records).alias("delivered"), count("*").alias("files"))
    )
    last_landing_date = pages.agg(F.max("landed_at").cast("date")).scalar()
    feed_window = Window.partitionBy("feed")
    last_delivery = F.max(when(col("delivered"), col("day"))).over(
        feed_window.orderBy("day")
    )
    next_delivery = lead("last_delivery").over(feed_window.orderBy("last_delivery"))
    gap_file_count = when(col("delivered"), 0).otherwise(col("files"))
    return (
        daily_stats.withColumn("last_delivery", last_delivery)
        .groupBy("feed", "last_delivery")
        .agg(
            coalesce(date_add("last_delivery", 1), F.min("day")).alias("first_day"),
            F.sum(gap_file_count).alias("useless_files"),
        )
        .withColumn("last_day", coalesce(date_sub(next_delivery, 1), last_landing_date))
        .withColumn("days", datediff("last_day", "first_day") + 1)
        .filter(col("days") > 0)
        .select("feed", "first_day", "last_day", "days", "useless_files")
    )
