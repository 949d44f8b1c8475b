"""Word vectors trained with random indexing (Kanerva et al., 2000), and document-level pooling.

Every term has a fixed, sparse, random index vector for each context position. A term's context
vector is the sum of the index vectors in its context windows across the whole corpus.

Each word maps to two terms: its spelling, hashed into a fixed number of buckets, and its shape,
which encodes its character classes and whether it repeats the previous word. Out-of-vocabulary
words therefore have vectors too, and the broadcast table does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from newsloom.llm.arrays import Batches, chunks, lengths_to_offsets, sum_over_partitions
from newsloom.llm.documents import select_utf8_texts

DIMENSIONS = 48
CHUNK_BYTES = 2 * 2**20

_SPELLING_BUCKETS = 2**15
_SHAPE_CARDINALITIES = (2**5, 5, 5, 3, 2)
_NUM_TERMS = _SPELLING_BUCKETS + int(np.prod(_SHAPE_CARDINALITIES))
_NONZEROS = 4
_CONTEXT_OFFSETS = (-1, 0, 1)
_SEED = 2000

# Character class of each byte: lowercase or non-ASCII, uppercase, digit, punctuation, other symbol.
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[:0x80] = 4
_BYTE_CLASSES[list(b"abcdefghijklmnopqrstuvwxyz")] = 0
_BYTE_CLASSES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_BYTE_CLASSES[list(b"0123456789")] = 2
_BYTE_CLASSES[list(b".,;:")] = 3
_BYTE_CLASS_BITS = (1 << _BYTE_CLASSES).astype(np.uint8)
_BYTE_CLASS_BITS[list(b" \t\n\v\f\r")] = 0


@dataclass(frozen=True)
class WordVectors:
    """One L2-normalised context vector per term, centred on the frequency-weighted mean."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> WordVectors:
        """Train vectors on a corpus. Integer sums make the result independent of row order."""
        texts = select_utf8_texts(docs).select("text")
        return cls.from_contexts(
            sum_over_partitions(texts, sum_contexts, (_NUM_TERMS, DIMENSIONS + 1))
        )

    @classmethod
    def from_contexts(cls, context_sums: np.ndarray) -> WordVectors:
        contexts = context_sums[:, :-1]
        counts = context_sums[:, -1]
        table = contexts / np.linalg.norm(contexts, axis=1, keepdims=True).clip(min=1)
        for term_slice in (slice(_SPELLING_BUCKETS), slice(_SPELLING_BUCKETS, None)):
            mean = (
                counts[term_slice]
                @ table[term_slice]
                / max(counts[term_slice].sum(), 1)
            )
            table[term_slice] -= np.outer(counts[term_slice] > 0, mean)
        return cls(table.astype(np.float32))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean spelling vector, mean shape vector and their L2 norms.

        Vectors of diverse words cancel out, so a large norm indicates repetitive text. Each mean is
        smoothed towards the corpus average with a pseudocount, because short texts are noisy.
        """
        spellings, shapes, offsets = _extract_terms(texts)
        sums = np.zeros((len(texts), 2, DIMENSIONS), np.float32)
        for doc_sums, (start, end) in zip(sums, pairwise(offsets)):
            for term_type, terms in enumerate((spellings, shapes)):
                unique_terms, counts = np.unique(terms[start:end], return_counts=True)
                doc_sums[term_type] = (
                    counts.astype(np.float32) @ self.table[unique_terms]
                )
        means = sums / (np.diff(offsets)[:, None, None] + 8)
        norms = np.linalg.norm(means, axis=2)
        return np.hstack([means.reshape(len(texts), 2 * DIMENSIONS), norms]).astype(
            np.float32
        )


def sum_contexts(batches: Batches) -> np.ndarray:
    """Accumulate each term's context vector, with its occurrence count in the last column."""
    rng = np.random.RandomState(_SEED)
    nonzero_dims = rng.randint(
        DIMENSIONS, size=(len(_CONTEXT_OFFSETS), _NONZEROS, _NUM_TERMS)
    )
    nonzero_signs = rng.choice([-1, 1], nonzero_dims.shape)
    sums = np.zeros((_NUM_TERMS, DIMENSIONS + 1), np.int64)
    for chunk in chunks(batches, "text", CHUNK_BYTES):
        *term_arrays, offsets = _extract_terms(chunk["text"])
        doc_indices = np.repeat(np.arange(chunk.num_rows), np.diff(offsets))
        same_doc = doc_indices[1:] == doc_indices[:-1]
        for terms in term_arrays:
            unigrams, counts = np.unique(terms, return_counts=True)
            bigrams = terms[:-1] * _NUM_TERMS + terms[1:]
            bigrams, bigram_counts = np.unique(bigrams[same_doc], return_counts=True)
            left, right = np.divmod(bigrams.astype(np.intp), _NUM_TERMS)
            sums[unigrams, -1] += counts
            contexts = (
                (right, left, bigram_counts),
                (unigrams, unigrams, counts),
                (left, right, bigram_counts),
            )
            for position, (term, neighbour, count) in enumerate(contexts):
                for dims, signs in zip(nonzero_dims[position], nonzero_signs[position]):
                    flat_indices = term * sums.shape[1] + dims[neighbour]
                    np.add.at(sums.reshape(-1), flat_indices, signs[neighbour] * count)
    return sums


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the spelling ids and shape ids of all words, and each text's offset into them."""
    texts = texts.to_pylist()
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    class_bits = _BYTE_CLASS_BITS[data]
    starts, ends = (np.flatnonzero(np.diff(class_bits > 0)) + 1).reshape(-1, 2).T
    words = chain.from_iterable(map(bytes.split, texts))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(starts))
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )

    is_repeat = np.zeros(len(starts) + 1, np.uint8)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[offsets] = 0
    shape_features = (
        np.bitwise_or.reduceat(class_bits, starts),
        _BYTE_CLASSES[data[starts]],
        _BYTE_CLASSES[data[ends - 1]],
        (ends - starts > 3).astype(np.uint8) + (ends - starts > 24),
        is_repeat[:-1],
    )
    shapes = _SPELLING_BUCKETS + np.ravel_multi_index(
        shape_features, _SHAPE_CARDINALITIES
    )
    return (
        (hashes % _SPELLING_BUCKETS).astype(np.int32),
        shapes.astype(np.int32),
        offsets,
    )
