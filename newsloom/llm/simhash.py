"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance d differ in at most d blocks, however the bits are split
into blocks (Manku et al., "Detecting Near-Duplicates for Web Crawling", 2007). Each combination of
all but d blocks is therefore used as a join key, and only the resulting candidates are compared.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    lit,
)
from xxhash import xxh64_intdigest

from newsloom.llm.documents import select_utf8_texts
from newsloom.llm.survivors import deduplicate_by_group
from newsloom.operators.graph import connected_components
from newsloom.operators.joins import lookup
from newsloom.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets with more distinct fingerprints than this are split further instead of compared pairwise.
MAX_BUCKET = 128

_SEED = 42
_ALL_BITS = -1
_MAX_KEYS_PER_SPLIT = 12
_SHINGLES_PER_VOTE = 2**16
_BUCKET_KEYS = ["free", "fixed"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum id in the connected component. ASCII letters are lowercased, and
    every shingle contributes regardless of text length. A text shorter than ``shingle_words`` forms
    a single shingle. Null and empty texts have fingerprint zero and are matched normally. Tied bits
    resolve to 0. Duplicate rows are preserved. Rows with null ids are matched, but ``component_id``
    is null only if every id in the component is null. Empty input produces empty output, and other
    columns are ignored.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprints = select_utf8_texts(docs).select(
        "doc_id", simhash_udf("text").alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    roots = connected_components(find_hamming_pairs(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = lookup(fingerprints, roots, "fingerprint")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(with_roots, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the minimum id in each group from ``near_duplicate_groups``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return deduplicate_by_group(docs, groups, "component_id")


def find_hamming_pairs(
    df: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET
) -> DataFrame:
    """Find all distinct ``fingerprint`` pairs ``a`` < ``b`` within the given Hamming distance.

    A bucket holds the fingerprints that match on all but its ``free`` bits. The pigeonhole principle
    also applies to those bits, so oversized buckets are split repeatedly without losing any pairs.
    """
    # Splitting stops at ``max_distance`` free bits, which allow 2**max_distance distinct values.
    is_oversized = col("count") > max(max_bucket, 2**max_distance)
    pending = df.select("fingerprint", lit(_ALL_BITS).cast("long").alias("free"))
    masks, pair_dfs = [_ALL_BITS], []
    while masks:
        bucketed = (
            pending.distinct()
            .withColumn("free", explode(_sub_bucket_masks(masks, max_distance)))
            .withColumn("fixed", expr("fingerprint & ~free"))
        )
        candidate_buckets = (
            bucketed.groupBy(_BUCKET_KEYS).count().filter(col("count") > 1)
        )
        members = materialize(
            lookup(bucketed, candidate_buckets, _BUCKET_KEYS, "inner"), "buckets"
        )
        should_split = is_oversized & (bit_count("free") > max_distance)
        pair_dfs.append(_verified_pairs(members.filter(~should_split), max_distance))
        pending = members.filter(should_split).select("fingerprint", "free")
        masks = pending.agg(collect_set("free")).first()[0]
    return reduce(DataFrame.union, pair_dfs).distinct()


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64)
    for start in range(0, len(hashes), _SHINGLES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_VOTE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _sub_bucket_masks(masks: Sequence[int], max_distance: int) -> Column:
    """Map a row's ``free`` mask, one of ``masks``, to the free-bit masks of its sub-buckets."""
    masks_json = json.dumps(
        {mask: _block_combination_masks(mask, max_distance) for mask in masks}
    )
    return from_json(lit(masks_json), "map<string, array<bigint>>")[
        col("free").cast("string")
    ]


def _block_combination_masks(mask: int, max_distance: int) -> list[int]:
    """Split ``mask`` into blocks and return a mask per combination of ``max_distance`` blocks."""
    bits = [
        1 << bit if bit < 63 else -(1 << bit) for bit in range(64) if mask >> bit & 1
    ]
    n_blocks = max_distance + 1
    while (
        n_blocks < len(bits) and comb(n_blocks + 1, max_distance) <= _MAX_KEYS_PER_SPLIT
    ):
        n_blocks += 1
    blocks = [sum(bits[block::n_blocks]) for block in range(n_blocks)]
    return [sum(combination) for combination in combinations(blocks, max_distance)]


def _verified_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    a, b = (
        members.select(*_BUCKET_KEYS, col("fingerprint").alias(side)) for side in "ab"
    )
    is_match = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    return (
        a.join(b, _BUCKET_KEYS)
        .filter((col("a") < col("b")) & is_match)
        .select("a", "b")
    )
