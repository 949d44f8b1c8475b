"""Parse raw JSON documents from the landing zone into typed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer, transform, when
from pyspark.sql.types import StructType

from newsloom.functions import json_values
from newsloom.schemas import RECORD_SCHEMA, SITE_LIST_SCHEMA


def parse_page_entries(
    pages_df: DataFrame, fields: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Parse pages in a single pass, returning both parsed records and malformed pages.

    A page that is a valid JSON array yields one row per object, with file_id, pos (one-based), feed
    and the selected fields. Any other page yields one row with its raw text in ``unreadable_body``.
    """
    parsed_df = with_json_elements(pages_df)
    is_malformed = col("elements").isNull()
    entries_df = parsed_df.select(
        "file_id",
        "feed",
        when(is_malformed, col("body")).alias("unreadable_body"),
        "elements",
    ).select("*", posexplode_outer("elements").alias("index", "value"))
    value = col("value")
    is_entry = json_values.is_object(value) | col("unreadable_body").isNotNull()
    return entries_df.filter(is_entry).select(
        "file_id",
        (col("index") + 1).alias("pos"),
        "feed",
        *json_values.extract_typed_fields(
            value, StructType([RECORD_SCHEMA[name] for name in fields])
        ),
        "unreadable_body",
    )


def filter_parsed_records(entries_df: DataFrame) -> DataFrame:
    """Keep only the successfully parsed records from ``parse_page_entries``."""
    return entries_df.filter(col("pos").isNotNull()).drop("unreadable_body")


def parse_site_lists(documents_df: DataFrame) -> DataFrame:
    """Parse site ``names`` from info documents; non-object bodies go to ``unreadable_body``."""
    sites_field = SITE_LIST_SCHEMA["news_sites"]
    parsed_df = json_values.with_parsed_json(documents_df, into="value")
    raw_sites = json_values.elements(json_values.member(col("value"), sites_field.name))
    names = transform(
        raw_sites,
        lambda site: json_values.strict_cast(site, sites_field.dataType.elementType),
    )
    return parsed_df.select(
        *(name for name in documents_df.columns if name != "body"),
        names.alias("names"),
        when(~json_values.is_object(col("value")), col("body")).alias(
            "unreadable_body"
        ),
    )


def with_json_elements(pages_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``elements``, which is null unless the body is one valid JSON array."""
    parsed_df = json_values.with_parsed_json(pages_df, into="elements")
    return parsed_df.withColumn("elements", json_values.elements(col("elements")))
