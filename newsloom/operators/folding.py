"""ASCII folding of text columns, the first step of all text analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.functions.text import fold_ascii
from newsloom.operators.versions import distinct_records, get_latest_items


def fold(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace the given columns with their ASCII-folded values."""
    return rows.withColumns({name: fold_ascii(col(name)) for name in columns})


def normalize_item_summaries(records: DataFrame, *columns: str) -> DataFrame:
    """Return feed, id, the ASCII-folded summary and ``columns`` from each item's latest record."""
    return fold(get_latest_items(records, "summary", *columns), "summary")


def normalize_record_summaries(records: DataFrame) -> DataFrame:
    """Return record_no and the ASCII-folded summary of each distinct record."""
    return fold(distinct_records(records, "summary"), "summary")


def normalize_row_summaries(records: DataFrame) -> DataFrame:
    """Return record_no and the ASCII-folded summary of every row, without deduplicating.

    Use this for steps whose output is cheaper to shuffle than the text.
    """
    return fold(records.select("record_no", "summary"), "summary")
