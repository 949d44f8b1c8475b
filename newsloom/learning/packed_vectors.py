"""Lossless sparse vector encoding, under two bytes per term, for neighbour search shuffles.

Term IDs start at 1. A vector's sorted IDs are delta-encoded as varints with seven payload bits per
byte. A zero byte marks another occurrence of the preceding term. Weights are derived from the term
frequencies.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VARINT_PAYLOAD_BITS = 7

# Set when the varint continues in the next byte.
_CONTINUATION_BIT = 1 << _VARINT_PAYLOAD_BITS


class TermWeights(NamedTuple):
    """Per-occurrence weights by term ID range: ``values[i]`` applies from ID ``starts[i]`` on."""

    starts: np.ndarray
    values: np.ndarray

    def of(self, numbers: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.starts, numbers, "right") - 1]


def pack(numbers: pa.Array, uses: pa.Array) -> pa.Array:
    """Encode vectors from parallel lists of term IDs and frequencies. Vectors must be non-empty."""
    offsets = np.append(0, numbers.value_lengths().to_numpy().cumsum())
    term_ids = numbers.flatten().to_numpy()
    deltas = np.diff(term_ids, prepend=0)
    deltas[offsets[:-1]] = term_ids[offsets[:-1]]
    widths = np.searchsorted(
        1 << np.arange(0, 63, _VARINT_PAYLOAD_BITS), deltas, "right"
    )
    starts = np.append(0, np.cumsum(widths + uses.flatten().to_numpy() - 1))
    data = np.zeros(starts[-1], np.uint8)
    for byte_idx in range(widths.max(initial=0)):
        active = np.flatnonzero(widths > byte_idx)
        payload = (
            deltas[active] >> _VARINT_PAYLOAD_BITS * byte_idx
        ) % _CONTINUATION_BIT
        data[starts[active] + byte_idx] = payload + _CONTINUATION_BIT * (
            widths[active] > byte_idx + 1
        )
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(numbers), buffers)


def unpack_vectors(
    packed: pa.Array, norms: pa.Array, term_weights: TermWeights
) -> pa.RecordBatch:
    """Decode each vector into ``terms`` (IDs), ``weights`` divided by its norm, and L2 ``length``."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    starts = np.flatnonzero((data > 0) & (np.roll(data, 1) < _CONTINUATION_BIT))
    ends = np.flatnonzero((data > 0) & (data < _CONTINUATION_BIT))
    deltas = data[starts].astype(np.int64) % _CONTINUATION_BIT
    for byte_idx in range(1, (ends - starts).max(initial=0) + 1):
        active = np.flatnonzero(starts + byte_idx <= ends)
        deltas[active] += (
            data[starts[active] + byte_idx].astype(np.int64) % _CONTINUATION_BIT
            << _VARINT_PAYLOAD_BITS * byte_idx
        )
    term_freqs = np.append(starts, len(data))[1:] - ends

    offsets = np.searchsorted(
        starts, np.append(0, pc.binary_length(packed).to_numpy().cumsum())
    )
    sizes = np.diff(offsets)
    prefix_sums = np.append(0, deltas.cumsum())
    term_ids = prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(sizes)
    weights = term_freqs * term_weights.of(term_ids) / norms.to_numpy().repeat(sizes)
    return pa.record_batch(
        {
            "terms": pa.ListArray.from_arrays(offsets, term_ids),
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "length": np.sqrt(np.add.reduceat(weights**2, offsets[:-1])),
        }
    )
