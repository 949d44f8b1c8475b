"""Executor-side steps of the nearest-neighbour search, each run on one block of bounded size."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Terms shared by more than this fraction of a block's pairs use dense matrix multiplication.
_DENSITY_THRESHOLD = 1 / 400

# Bit width of each MinHash value packed into a signature.
_HASH_BITS = (22, 14, 14, 14)


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with a row per vector and a column per term."""

    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def pick(self, selector: np.ndarray) -> _SparseMatrix:
        return _SparseMatrix(
            self.rows[selector], self.columns[selector], self.weights[selector]
        )


def signatures(
    terms: pa.ListArray, weights: pa.ListArray, num_signatures: int, seed: int
) -> pa.ListArray:
    """Compute ``num_signatures`` weighted MinHash signatures per vector. Vectors must be non-empty.

    Each MinHash samples a term with probability proportional to its squared weight, using a per-term
    exponential draw shared by all vectors (Moulton and Jiang, "Maximally Consistent Sampling", 2018).
    """
    unique_terms, codes = np.unique(
        terms.flatten().to_numpy().view(np.uint64), return_inverse=True
    )
    inverse_sq_weights = weights.flatten().to_numpy().astype(np.float32) ** -2
    starts = terms.offsets.to_numpy()[:-1] - terms.offsets[0].as_py()
    signature_matrix = np.zeros((num_signatures, len(terms)), np.uint64)
    salts = np.random.RandomState(seed).randint(
        0, 2**63, (num_signatures, len(_HASH_BITS)), np.uint64
    )
    for signature, signature_salts in zip(signature_matrix, salts):
        for bits, salt in zip(_HASH_BITS, signature_salts):
            hashes = (unique_terms ^ salt) * 0x9E3779B97F4A7C15
            hashes = (hashes ^ hashes >> 32) * 0x9E3779B97F4A7C15
            draws = (
                -np.log((hashes | 1) / 2.0**64).astype(np.float32)[codes]
                * inverse_sq_weights
            )
            # Positive floats sort like their bits, so the minimum ends in the sampled term's hash.
            packed = (
                draws.view(np.uint32).astype(np.uint64) << 32
                | (hashes % 2**bits)[codes]
            )
            signature[:] = (
                signature << bits | np.minimum.reduceat(packed, starts) % 2**bits
            )
    offsets = np.arange(len(terms) + 1) * num_signatures
    return pa.ListArray.from_arrays(offsets, signature_matrix.T.ravel().view(np.int64))


def find_top_k_neighbours(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int, min_product: float
) -> pa.RecordBatch:
    """Return each query's top ``k`` candidates by dot product, excluding self-matches."""
    # Deduplicate candidates: a block can span two consecutive orderings and so repeat a vector.
    candidates = candidates.take(np.unique(candidates["key"], return_index=True)[1])
    terms = [batch["terms"].flatten() for batch in (queries, candidates)]
    encoded_terms = pa.concat_arrays(terms).dictionary_encode()
    columns_by_batch = np.split(encoded_terms.indices.to_numpy(), [len(terms[0])])
    left, right = (
        _SparseMatrix(
            _owners(batch["terms"]), columns, batch["weights"].flatten().to_numpy()
        )
        for batch, columns in zip((queries, candidates), columns_by_batch)
    )
    products = _dot_products(
        left, right, (len(queries), len(candidates)), len(encoded_terms.dictionary)
    )

    i, j = np.nonzero(products >= min_product)
    query_keys = queries["key"].to_numpy()
    candidate_keys = candidates["key"].to_numpy()
    order = np.lexsort((-products[i, j], i))
    order = order[query_keys[i[order]] != candidate_keys[j[order]]]
    top_k = order[np.arange(len(order)) - np.searchsorted(i[order], i[order]) < k]
    i, j = i[top_k], j[top_k]
    cosine = products[i, j] / (
        queries["length"].to_numpy()[i] * candidates["length"].to_numpy()[j]
    )
    return pa.record_batch(
        {
            "key": query_keys[i],
            "other": candidate_keys[j],
            "product": products[i, j],
            "cosine": cosine,
        }
    )


def _owners(lists: pa.ListArray) -> np.ndarray:
    return np.arange(len(lists)).repeat(lists.value_lengths())


def _dot_products(
    left: _SparseMatrix, right: _SparseMatrix, shape: tuple[int, int], num_terms: int
) -> np.ndarray:
    """Compute the dot product of each row of ``left`` with each row of ``right``."""
    right_counts = np.bincount(right.columns, minlength=num_terms)
    is_dense = np.bincount(
        left.columns, minlength=num_terms
    ) * right_counts > _DENSITY_THRESHOLD * np.prod(shape)

    def build_dense_part(sparse: _SparseMatrix, num_rows: int) -> np.ndarray:
        rows, columns, weights = sparse.pick(is_dense[sparse.columns])
        matrix = np.zeros((num_rows, is_dense.sum()))
        matrix[rows, (is_dense.cumsum() - 1)[columns]] = weights
        return matrix

    products = build_dense_part(left, shape[0]) @ build_dense_part(right, shape[1]).T

    # Multiply each remaining left entry by the contiguous right entries in the same column.
    left = left.pick(~is_dense[left.columns])
    right = right.pick(right.columns.argsort())
    match_counts = right_counts[left.columns]
    offsets = right_counts.cumsum()[left.columns] - match_counts.cumsum()
    right = right.pick(np.arange(match_counts.sum()) + offsets.repeat(match_counts))
    flat_indices = (left.rows * shape[1]).repeat(match_counts) + right.rows
    np.add.at(
        products.reshape(-1),
        flat_indices,
        left.weights.repeat(match_counts) * right.weights,
    )
    return products
