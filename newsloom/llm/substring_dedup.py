"""Substring deduplication across documents, using Rabin-Karp rolling hashes.

There is one window per word, so windows are shuffled as packed arrays rather than as rows:

1. Each chunk of texts is deduplicated locally and emits every distinct hash once, so even a
   passage that appears in a third of all documents costs only one entry per chunk.
2. Spark groups the entries into buckets by a second hash. A hash that occurs more than once in its
   bucket is a duplicate in every document but the earliest. Buckets have a fixed size, so the
   collision rate per window does not grow with the corpus and a 64-bit hash is sufficient.
3. Each document's duplicate windows are merged into maximal intervals and removed from its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from newsloom.llm.arrays import (
    Batches,
    limit_arrow_batch_bytes,
    group_by_bucket,
    chunks,
    pack_into_buckets,
    lengths_to_offsets,
    concat_ranges,
    unpack_arrays,
)
from newsloom.llm.documents import estimate_num_partitions, select_utf8_texts
from newsloom.operators.joins import broadcast_if_small, lookup
from newsloom.sources.workspace import materialize

WINDOW_WORDS = 13

# Bytes of input text per bucket. A task counts all of a bucket's hashes in memory.
BUCKET_BYTES = 8 * 2**20

_CHUNK_BYTES = 6 * 2**20
_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xC2B2AE3D27D4EB4F
_SPACED_WORD = re.compile(rb"\s*\S+\s*")
_PLACES = "bucket int, ids binary, starts binary"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, text binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, keep_spacing: bool = True
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word
    intervals (end-exclusive) and the remaining ``text``. With ``keep_spacing``, each word keeps its
    trailing whitespace; otherwise words are joined by a single space. Windows are matched against
    the original input using two hashes, with a false positive rate of about one in 10**13
    regardless of corpus size.

    Null text is treated as empty. Texts shorter than a window and repeats within a single text are
    preserved, and long texts are scanned in full. Rows sharing an id must be exact duplicates: they
    produce identical output rows and are not deduplicated against each other. Rows with a null id
    are excluded from matching. Empty input gives empty output, and other columns are ignored.
    """
    texts = select_utf8_texts(docs)
    buckets = estimate_num_partitions(texts, BUCKET_BYTES)
    emit_hashes = partial(_emit_window_hashes, window=window, buckets=buckets)
    entries = texts.dropna(subset="doc_id").mapInArrow(
        emit_hashes, f"{_PLACES}, hashes binary"
    )
    repeated_windows = group_by_bucket(entries, buckets).applyInArrow(
        lambda table: _find_repeated_windows(table, buckets), _PLACES
    )
    repeats = group_by_bucket(repeated_windows, buckets).applyInArrow(
        _collect_repeat_runs, "doc_id long, runs binary"
    )
    with limit_arrow_batch_bytes(docs.sparkSession, _CHUNK_BYTES):
        repeats = materialize(repeats, "repeats")
    texts_with_runs = lookup(texts, broadcast_if_small(repeats), "doc_id")
    deduplicated = texts_with_runs.mapInArrow(
        partial(_remove_spans_from_batches, window=window, keep_spacing=keep_spacing),
        _RESULT,
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def compute_rolling_hashes(
    terms: np.ndarray, window: int, base: int = _BASE
) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of each window of word hashes, using prefix sums."""
    num_windows = len(terms) - window + 1
    if num_windows < 1:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(terms) + 1, np.uint64)
    np.cumsum(terms * _powers(base, len(terms)), out=prefix_sums[1:])
    return (prefix_sums[window:] - prefix_sums[:num_windows]) * _powers(
        pow(base, -1, 2**64), num_windows
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def _emit_window_hashes(
    batches: Batches, window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit each hash's first occurrence per chunk, then chunk-local duplicates with null hashes."""
    for chunk in chunks(batches, "text", _CHUNK_BYTES):
        doc_ids, row_indices = np.unique(chunk["doc_id"], return_index=True)
        word_hashes = [
            hash_words(text.as_py().split()) for text in chunk["text"].take(row_indices)
        ]
        terms = np.concatenate(word_hashes)
        lengths = np.fromiter(map(len, word_hashes), np.int64)
        window_counts = (lengths - window + 1).clip(min=0)
        ids = np.repeat(doc_ids, window_counts)
        starts = concat_ranges(0, window_counts).astype(np.int32)
        valid_windows = concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)

        # factorize assigns codes in order of first occurrence.
        codes, hashes = pd.factorize(
            compute_rolling_hashes(terms, window)[valid_windows]
        )
        first_indices = np.flatnonzero(
            np.diff(np.maximum.accumulate(codes), prepend=-1)
        )
        bucket_keys = (
            compute_rolling_hashes(terms, window, _BUCKET_BASE)[
                valid_windows[first_indices]
            ]
            >> 16
        )
        yield pa.record_batch(
            pack_into_buckets(
                bucket_keys,
                buckets,
                ids=ids[first_indices],
                starts=starts[first_indices],
                hashes=hashes,
            )
        )
        is_repeat = ids > ids[first_indices][codes]
        local_repeats = pa.record_batch(
            _bucket_by_document(ids[is_repeat], starts[is_repeat], buckets)
        )
        yield local_repeats.append_column(
            "hashes", pa.nulls(local_repeats.num_rows, pa.binary())
        )


def _find_repeated_windows(bucket: pa.Table, buckets: int) -> pa.Table:
    """Find the duplicate windows in a hash bucket and re-bucket their positions by document."""
    entries = bucket.filter(bucket["hashes"].is_valid())
    bucket = pa.concat_tables([entries, bucket.filter(bucket["hashes"].is_null())])
    ids = unpack_arrays(bucket["ids"], np.int64)[0]
    starts = unpack_arrays(bucket["starts"], np.int32)[0]
    codes, hashes = pd.factorize(unpack_arrays(entries["hashes"], np.uint64)[0])

    candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    min_doc_ids = np.full(len(hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes[candidates], ids[candidates])
    cross_chunk_repeats = candidates[ids[candidates] > min_doc_ids[codes[candidates]]]
    repeats = np.concatenate([cross_chunk_repeats, np.arange(len(codes), len(ids))])
    return pa.table(_bucket_by_document(ids[repeats], starts[repeats], buckets))


def _bucket_by_document(
    ids: np.ndarray, starts: np.ndarray, buckets: int
) -> dict[str, pa.Array]:
    return pack_into_buckets(
        ids.view(np.uint64) * _BASE >> 16, buckets, ids=ids, starts=starts
    )


def _collect_repeat_runs(bucket: pa.Table) -> pa.Table:
    """Merge the start positions of each document's duplicate windows into consecutive runs."""
    ids, starts = (
        unpack_arrays(bucket["ids"], np.int64)[0],
        unpack_arrays(bucket["starts"], np.int32)[0],
    )
    doc_ids, counts = np.unique(ids, return_counts=True)
    starts = starts[np.argsort(ids)]
    runs = (
        _merge_intervals(np.sort(starts[a:b]), 1).tobytes()
        for a, b in pairwise(lengths_to_offsets(counts))
    )
    return pa.table({"doc_id": doc_ids, "runs": pa.array(runs, pa.binary())})


def _merge_intervals(starts: np.ndarray, length: int) -> np.ndarray:
    """Merge sorted, equal-length intervals that overlap or touch into (start, end) rows."""
    gaps = np.flatnonzero(np.diff(starts) > length)
    first_starts = np.concatenate([starts[:1], starts[gaps + 1]])
    last_starts = np.concatenate([starts[gaps], starts[-1:]])
    return np.column_stack([first_starts, last_starts + length]).astype(np.int32)


def _remove_spans_from_batches(
    batches: Batches, window: int, keep_spacing: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text", _CHUNK_BYTES):
        rows = zip(chunk["text"].to_pylist(), chunk["runs"].to_pylist())
        n_words, spans, texts = zip(
            *(_remove_spans(*row, window, keep_spacing) for row in rows)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": pa.array(n_words),
                "n_removed": pa.array(
                    [
                        sum(end - start for start, end in doc_spans)
                        for doc_spans in spans
                    ]
                ),
                "removed": pa.array(spans, _SPANS),
                "text": pa.array(texts, pa.binary()),
            }
        )


def _remove_spans(
    text: bytes, runs: bytes | None, window: int, keep_spacing: bool
) -> tuple[int, list[tuple[int, int]], bytes]:
    words = text.split()
    if runs is None:
        return len(words), [], text if keep_spacing else b" ".join(words)

    # Only a window's first occurrence in a text was emitted, so find the others by hash.
    hashes = compute_rolling_hashes(hash_words(words), window)
    run_starts, run_ends = (
        np.frombuffer(runs, np.int32).clip(max=len(hashes)).reshape(-1, 2).T
    )
    starts = np.flatnonzero(
        np.isin(hashes, hashes[concat_ranges(run_starts, run_ends - run_starts)])
    )
    spans = [(start, end) for start, end in _merge_intervals(starts, window).tolist()]

    pieces, separator = (
        (_SPACED_WORD.findall(text), b"") if keep_spacing else (words, b" ")
    )
    bounds = [0, *(bound for span in spans for bound in span), len(words)]
    retained_segments = (
        separator.join(pieces[a:b]) for a, b in zip(bounds[::2], bounds[1::2]) if a < b
    )
    return len(words), spans, separator.join(retained_segments)
