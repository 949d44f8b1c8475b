"""Shared conventions and helpers for operators on document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from newsloom.operators.joins import broadcast_if_small
from newsloom.sources.workspace import materialize

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 bytes of ``text``, the input format of the array kernels."""
    return docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))


def estimate_num_partitions(docs: DataFrame, bytes_per_partition: int) -> int:
    """Estimate the partition count needed to stay within the size limit and use every core."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        -(-total_bytes // bytes_per_partition),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in the single-column ``excluded_keys``, with a null-safe anti join.

    Texts are shuffled only if the key list is too large to broadcast.
    """
    keys_df = broadcast_if_small(materialize(excluded_keys, "unwanted"))
    return docs.join(keys_df, key.eqNullSafe(keys_df[0]), "left_anti")
