"""Checks for primary key, foreign key and length constraints, which Parquet does not enforce."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    left,
    length,
    lit,
    rtrim,
    struct,
    substring,
    to_json,
    when,
)

from newsloom.functions.text import digest
from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.schemas import FACT_BODY_SCHEMA, FACT_MAX_LENGTHS, ITEM_KEY


class ConstraintError(ValueError):
    """Raised when rows violate a warehouse constraint. None of the rows are published."""


class LengthPolicy(Enum):
    """How a load handles strings that exceed their column's maximum length."""

    CUT = "cut"
    FAIL = "fail"


def find_duplicate_keys(facts: DataFrame) -> DataFrame:
    """Return duplicate keys with their total (``copies``) and distinct (``variants``) row counts."""
    non_text_columns = [
        name for name in FACT_BODY_SCHEMA.names if name not in FACT_MAX_LENGTHS
    ]
    text_hash = digest(to_json(struct(*FACT_MAX_LENGTHS)))
    variant_counts = facts.groupBy(*ITEM_KEY, *non_text_columns, text_hash).count()
    return (
        variant_counts.groupBy(*ITEM_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
        .filter(col("copies") > 1)
    )


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise ``ConstraintError`` if ``key`` has duplicate values."""
    duplicate = rows.groupBy(key).count().filter(col("count") > 1).first()
    if duplicate:
        raise ConstraintError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times"
        )


def require_row_count(rows: DataFrame, expected: int) -> None:
    """Raise ``ConstraintError`` unless there are exactly ``expected`` rows."""
    actual = rows.count()
    if actual != expected:
        raise ConstraintError(f"expected {expected} rows, found {actual}")


def find_orphan_keys(
    facts: DataFrame, dim_source: DataFrame, dim_topic: DataFrame
) -> DataFrame:
    """Return foreign key values, including null, that match no dimension row, with row counts."""
    checks = [
        struct(
            lit(column).alias("column_name"),
            col(column).alias("key_value"),
            _is_known(column).alias("is_known"),
        )
        for column in ("source_id", "topic_id")
    ]
    return (
        _mark_known_keys(facts, dim_source, dim_topic)
        .select(*ITEM_KEY, inline(array(*checks)))
        .filter(~col("is_known"))
        .groupBy("feed", "column_name", "key_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("items"),
            F.min("id").alias("first_id"),
        )
    )


def with_violation(
    facts: DataFrame, dim_source: DataFrame, dim_topic: DataFrame
) -> DataFrame:
    """Add ``reason``: the row's first foreign key or length violation, or null if it has none."""
    key_violations = [
        when(col(column).isNotNull() & ~_is_known(column), f"unknown_{column}")
        for column in ("source_id", "topic_id")
    ]
    length_violations = [
        length_violation(name, limit) for name, limit in FACT_MAX_LENGTHS.items()
    ]
    flagged = _mark_known_keys(facts, dim_source, dim_topic)
    return flagged.select(
        *facts.columns, coalesce(*key_violations, *length_violations).alias("reason")
    )


def length_violation(column: str, max_length: int) -> Column:
    """Return a reason if the value is too long, else null. Ignores trailing spaces, as SQL does."""
    return when(length(rtrim(column)) > max_length, f"{column}_too_long")


def overlong_values(facts: DataFrame) -> DataFrame:
    """Return one row per value over its column's limit, with its length and truncated value."""
    values = [
        struct(
            lit(name).alias("column_name"),
            lit(limit).alias("max_length"),
            col(name).alias("value"),
        )
        for name, limit in FACT_MAX_LENGTHS.items()
    ]
    return (
        facts.select(*ITEM_KEY, inline(array(*values)))
        .withColumn("actual_length", length("value"))
        .filter(col("actual_length") > col("max_length"))
        .withColumn("cut_value", left("value", "max_length"))
        .drop("value")
    )


def fit_lengths(facts: DataFrame, policy: LengthPolicy = LengthPolicy.CUT) -> DataFrame:
    """Enforce length limits by truncating values, or by raising before anything is written."""
    if policy is LengthPolicy.FAIL:
        violation = overlong_values(facts).drop("cut_value").first()
        if violation:
            raise ConstraintError(
                f"{violation.column_name} of {violation.feed} {violation.id} has {violation.actual_length}"
                f" characters; the column holds {violation.max_length}"
            )
        return facts
    return facts.withColumns(
        {name: substring(name, 1, n) for name, n in FACT_MAX_LENGTHS.items()}
    )


def _mark_known_keys(
    facts: DataFrame, dim_source: DataFrame, dim_topic: DataFrame
) -> DataFrame:
    for column, dimension in (("source_id", dim_source), ("topic_id", dim_topic)):
        keys = dimension.select(column, lit(True).alias(f"_has_{column}"))
        facts = lookup(facts, broadcast_if_small(keys), column)
    return facts


def _is_known(column: str) -> Column:
    return col(f"_has_{column}").isNotNull()
