"""Skew-resistant exact deduplication that never sends all copies of a frequent text to one task.

Misra-Gries summaries over fixed-size row blocks identify candidate heavy-hitter digests. These are
counted exactly and their group aggregates are broadcast, so their rows need no shuffle. All other
digests go through a regular shuffle, in which no key holds more than a small fraction of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    monotonically_increasing_id,
    nth_value,
    pmod,
    sha2,
    shiftright,
    unhex,
    xxhash64,
)

from newsloom.llm.documents import doc_id, text_or_empty
from newsloom.llm.survivors import deduplicate_by_group
from newsloom.operators.joins import lookup
from newsloom.sources.workspace import materialize

COUNTERS = 1_000

# Blocks of 2**16 consecutive rows are summarised first, then merged into _MERGE_GROUPS groups.
_RUN_BITS = 16
_MERGE_GROUPS = 1_024


def exact_duplicate_groups(docs: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts of any length are grouped by SHA-256, and the largest id in each group is kept. Null text
    is treated as empty. Duplicate rows are each counted and returned. A null id is kept only if its
    group has no non-null id. Empty input returns no rows, and other columns are ignored.
    """
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    digests = materialize(docs.select(doc_id(), digest), "digests")
    heavy_hitters = broadcast(
        materialize(find_frequent_digests(digests, num_counters), "winners")
    )

    frequent = digests.join(heavy_hitters, "digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    return frequent.unionByName(
        lookup(infrequent, _aggregate_digest_groups(infrequent), "digest", "inner")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Return one full row per distinct text, as selected by ``exact_duplicate_groups``."""
    return deduplicate_by_group(
        docs, exact_duplicate_groups(docs, num_counters), "keep_id"
    )


def find_frequent_digests(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of each heavy-hitter digest.

    A heavy hitter accounts for more than 1 / (num_counters + 1) of the rows. There are at most
    ``num_counters`` candidates, which bounds the size of both broadcasts.
    """
    block_id = shiftright(monotonically_increasing_id(), _RUN_BITS)
    summaries = digests.select(
        "digest", block_id.alias("summary"), lit(1).alias("weight")
    )
    merge_group = pmod(xxhash64("summary"), lit(_MERGE_GROUPS))
    for merge_key in (col("summary"), merge_group, lit(0)):
        summaries = _misra_gries(summaries, merge_key, num_counters)
    candidate_groups = _aggregate_digest_groups(
        digests.join(broadcast(summaries), "digest", "left_semi")
    )
    return candidate_groups.filter(
        col("group_size") * (num_counters + 1) > digests.count()
    )


def _misra_gries(
    weighted_digests: DataFrame, merge_key: Column, num_counters: int
) -> DataFrame:
    """Merge weighted digests into summaries of at most ``num_counters`` digests each.

    Weights are summed per digest, then decremented by the (num_counters + 1)-th largest weight
    (Agarwal et al., "Mergeable Summaries", 2012). After any number of merges, a digest is
    undercounted by at most 1 / (num_counters + 1) of the summarised rows.
    """
    weight_desc_window = (
        Window.partitionBy("summary")
        .orderBy(desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = coalesce(
        nth_value("weight", num_counters + 1).over(weight_desc_window), lit(0)
    )
    return (
        weighted_digests.withColumn("summary", merge_key)
        .repartition("summary")
        .groupBy("summary", "digest")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("weight", col("weight") - decrement)
        .filter(col("weight") > 0)
    )


def _aggregate_digest_groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
