"""Filter documents using the results of a deduplication step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count

from newsloom.llm.documents import exclude_keys
from newsloom.operators.joins import broadcast_if_small
from newsloom.sources.workspace import materialize


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, canonical_id_col: str
) -> DataFrame:
    """Return one row of ``docs`` for each id in the ``canonical_id_col`` column of ``groups``.

    ``groups`` must have one row per row of ``docs``. Only the few canonical documents that have
    duplicate rows are shuffled to drop the extra copies.
    """
    is_canonical = bool_or(col("doc_id").eqNullSafe(col(canonical_id_col))).alias(
        "stays"
    )
    decisions = groups.groupBy("doc_id").agg(is_canonical, count("*").alias("copies"))
    duplicates = materialize(
        decisions.filter(~col("stays") | (col("copies") > 1)), "duplicates"
    )
    unique_docs = exclude_keys(docs, docs["doc_id"], duplicates.select("doc_id"))
    repeated_ids = broadcast_if_small(duplicates.filter("stays"))
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"].eqNullSafe(repeated_ids["doc_id"]), "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"]))
