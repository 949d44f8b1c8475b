"""Jobs that initialize a warehouse from existing tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring

from newsloom.concurrency import map_concurrently, together
from newsloom.operators.constraints import fit_lengths, length_violation, with_violation
from newsloom.operators.facts import filter_valid_rows
from newsloom.operators.versions import latest_facts
from newsloom.schemas import (
    DIMENSIONS,
    FEEDS,
    MAX_NAME_LENGTH,
    STAR_TABLE_SCHEMAS,
    Feed,
)
from newsloom.sources.table import Table
from newsloom.sources.warehouse import Tables, Warehouse, to_fact_table_rows


def copy_missing_tables(
    source: Tables, warehouse: Warehouse, table_names: Sequence[str] = DIMENSIONS
) -> None:
    """Copy the given tables unchanged, skipping those that already exist in the warehouse."""

    def copy_if_missing(name: str) -> None:
        table = warehouse.table(name)
        if not table.exists():
            table.replace(source.read(name))

    map_concurrently(warehouse.spark, table_names, copy_if_missing)


def create_star_schema(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Load all five tables, enforcing key and length constraints, and return reconciliation counts.

    Dimensions are written first and facts are validated against them. Invalid rows go to
    ``rejected/<table>`` with their reason; valid rows are deduplicated to the latest row per id.
    """

    def load_dimension(name: str) -> DataFrame:
        validated = source.read(name).withColumn(
            "reason", length_violation("name", MAX_NAME_LENGTH)
        )
        canonical_name = F.min(substring("name", 1, MAX_NAME_LENGTH)).alias("name")
        deduplicated = (
            filter_valid_rows(validated)
            .groupBy(STAR_TABLE_SCHEMAS[name].names[0])
            .agg(canonical_name)
        )
        return _write_table_and_rejects(
            source, warehouse, name, validated, deduplicated
        )

    def load_facts(feed: Feed) -> DataFrame:
        dimensions = warehouse.read("dim_news_source"), warehouse.read("dim_topic")
        validated = with_violation(source.feed_facts(feed), *dimensions)
        deduplicated = to_fact_table_rows(
            fit_lengths(latest_facts(filter_valid_rows(validated))), feed
        )
        return _write_table_and_rejects(
            source, warehouse, feed.fact_table, validated, deduplicated
        )

    row_counts = map_concurrently(warehouse.spark, DIMENSIONS, load_dimension)
    row_counts += map_concurrently(warehouse.spark, FEEDS, load_facts)
    return reduce(DataFrame.unionByName, row_counts)


def _write_table_and_rejects(
    source: Tables,
    warehouse: Warehouse,
    name: str,
    validated: DataFrame,
    deduplicated: DataFrame,
) -> DataFrame:
    """Write a table and its rejected rows, and return one row of reconciliation counts."""
    rejects = Table(
        warehouse.spark, f"{warehouse.folder}/rejected/{name}", validated.schema
    )
    rows_read, rows_rejected, rows_written = together(
        warehouse.spark,
        source.read(name).count,
        partial(rejects.replace, validated.filter(col("reason").isNotNull())),
        partial(warehouse.table(name).replace, deduplicated),
    )
    return warehouse.read(name).select(
        lit(name).alias("table_name"),
        lit(rows_read).cast("long").alias("rows_read"),
        lit(rows_rejected).cast("long").alias("rows_rejected"),
        lit(rows_read - rows_rejected - rows_written)
        .cast("long")
        .alias("rows_duplicate"),
        count("*").alias("rows_stored"),
    )
