"""An adaptive context-mixing range coder for one block of token ids.

The probability of an id is a weighted sum of three predictions: the frequencies seen so far
(order 0), and the ids that recently followed the previous id (order 1) and previous two (order 2).
The weights are learned from each order's hit rate in the same mixer context. The model is reset
for every block and holds only integers, so blocks decode independently and deterministically on
any machine.

A block is split into lanes that advance in lockstep. Each lane has its own coder state and all
share one model, so every step is a few vectorized operations over thousands of ids.

Layout (little-endian): magic, CRC-32 of the remaining bytes, id count, CRC-32 of the ids, lane count,
alphabet field size; the alphabet as a deflated bitset; word count per lane; the lanes' 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from newsloom.llm.arrays import lengths_to_offsets, concat_ranges

MAX_ID = 2**21 - 1

_MAGIC = b"NLT1"
_SEAL, _SEAL_BYTES = "<4sI", 8
_HEADER, _HEADER_BYTES = "<IIII", 16
_IDS_PER_LANE = 512
_WORD_MODULUS = 2**32
_WEIGHT_BITS = 8
_WEIGHT_SHIFTS = np.array([[0], [_WEIGHT_BITS]], np.int32)
_NUM_MIXER_CONTEXTS = 2**8
_HASH_BITS = 16
_REFRESH_STEPS = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids in the range 0 to ``MAX_ID``."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    used = np.bincount(ids, minlength=1) > 0
    n_lanes = -(-len(ids) // _IDS_PER_LANE)
    alphabet = zlib.compress(np.packbits(used))
    checksum = zlib.crc32(ids.astype("<u4"))
    body = struct.pack(_HEADER, len(ids), checksum, n_lanes, len(alphabet)) + alphabet
    if n_lanes:
        symbols = np.pad(
            (np.cumsum(used, dtype=np.int32) - 1).take(ids), (0, -len(ids) % n_lanes)
        )
        sizes, words = _encode_lanes(
            symbols.reshape(n_lanes, -1).T.copy(), int(used.sum())
        )
        body += sizes.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return struct.pack(_SEAL, _MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into uint32 token ids. Raise ``CorruptBlockError`` if it is corrupt."""
    body = memoryview(block)[_SEAL_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_SEAL, block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the stored bytes do not match their checksum")
    n_ids, checksum, n_lanes, alphabet_bytes = struct.unpack_from(_HEADER, body)
    if not n_lanes:
        return np.empty(0, "<u4")
    sizes_offset = _HEADER_BYTES + alphabet_bytes
    used = np.unpackbits(
        np.frombuffer(zlib.decompress(body[_HEADER_BYTES:sizes_offset]), np.uint8)
    )
    alphabet = np.flatnonzero(used).astype("<u4")
    sizes = np.frombuffer(body, "<u2", n_lanes, sizes_offset)
    words = np.frombuffer(body, "<u4", offset=sizes_offset + sizes.nbytes).astype(
        np.uint64
    )
    grid = _decode_lanes(sizes, words, -(-n_ids // n_lanes), len(alphabet))
    ids = alphabet.take(grid.T.ravel()[:n_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _encode_lanes(
    grid: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a (steps, lanes) symbol array into per-lane word counts and the concatenated words."""
    n_steps, n_lanes = grid.shape
    model = _ContextMixingModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, _WORD_MODULUS**2 - 1, np.uint64)
    words = np.zeros(n_lanes * (n_steps + 2), np.uint64)
    lane_offsets = np.arange(n_lanes) * (n_steps + 2)
    pos = lane_offsets.copy()
    for symbols in grid:
        start, size = model.take(symbols)
        span >>= model.total_bits
        increment = span * start
        low += increment
        span *= size
        words[pos.compress(low < increment) - 1] += 1
        renorm_lanes = np.flatnonzero(span < _WORD_MODULUS)
        words[pos[renorm_lanes]] = low[renorm_lanes] >> 32
        pos[renorm_lanes] += 1
        low[renorm_lanes] <<= 32
        span[renorm_lanes] <<= 32
    words[pos], words[pos + 1] = np.divmod(low, _WORD_MODULUS)
    sizes = pos + 2 - lane_offsets
    words = words[concat_ranges(lane_offsets, sizes)]
    while len(overflowed := np.flatnonzero(words >= _WORD_MODULUS)):
        words[overflowed] -= _WORD_MODULUS
        words[overflowed - 1] += 1
    return sizes, words


def _decode_lanes(
    sizes: np.ndarray, words: np.ndarray, n_steps: int, alphabet_size: int
) -> np.ndarray:
    model = _ContextMixingModel(alphabet_size, len(sizes))
    pos = lengths_to_offsets(sizes)[:-1] + 2
    code = words[pos - 2] << 32 | words[pos - 1]
    span = np.full(len(sizes), _WORD_MODULUS**2 - 1, np.uint64)
    grid = np.empty((n_steps, len(sizes)), np.int32)
    for symbols in grid:
        span >>= model.total_bits
        symbols[:] = model.symbols_at((code // span).astype(np.int32))
        start, size = model.take(symbols)
        code -= span * start
        span *= size
        renorm_lanes = np.flatnonzero(span < _WORD_MODULUS)
        code[renorm_lanes] = code[renorm_lanes] << 32 | words[pos[renorm_lanes]]
        pos[renorm_lanes] += 1
        span[renorm_lanes] <<= 32
    return grid


class _ContextMixingModel:
    """The mixture distribution of each lane's next symbol, scaled to ``2**total_bits``.

    Each context's table entry holds a predicted symbol and a two-bit hit history. A prediction is
    replaced on a miss unless it hit the previous time. The mixer context that selects the weights
    combines both orders' hit histories, whether their predictions agree, and the lane's last three
    order-2 outcomes.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._count_bits = min(
            max(alphabet_size.bit_length() + 4, 12), 30 - _WEIGHT_BITS
        )
        self.total_bits = self._count_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        # Outcome counts per mixer context: no hit, order 1 only, order 2 only, both.
        self._outcomes = np.tile(np.array([2, 1, 1, 0]), (_NUM_MIXER_CONTEXTS, 1))
        self._table = np.zeros(2**_HASH_BITS + alphabet_size, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        self._last = np.zeros(n_lanes, np.int32)
        self._recent_hits = np.zeros(n_lanes, np.int32)
        self._unlearned: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def take(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size of each lane's symbol, then update the model."""
        delta = self._guesses - symbols
        hits = (delta == 0).astype(np.int32)
        below = self._boosts & (delta >> 31)
        matched = self._boosts * hits
        start, size = self._intervals.take(symbols, axis=0).T
        start = self._base * start + below[0] + below[1]
        size = self._base * size + matched[0] + matched[1]
        self._learn(symbols, delta, hits)
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Invert the CDF: subtract the predictions' mass below each target, then look up in order 0."""
        boost_starts = self._base * self._starts.take(self._guesses)
        order2_is_lower = (self._guesses[1] - self._guesses[0]) >> 31
        boost_starts[0] += self._boosts[1] & order2_is_lower
        boost_starts[1] += self._boosts[0] & ~order2_is_lower
        below = np.minimum(
            np.maximum(targets, boost_starts) - boost_starts, self._boosts
        )
        return self._owners[
            ((targets - below[0] - below[1]) / self._base).astype(np.intp)
        ]

    def _predict(self) -> None:
        entries = self._table[self._contexts]
        self._guesses, self._records = entries >> 2, entries & 3
        self._situation = (
            self._recent_hits << 5 | self._records[0] << 3 | self._records[1] << 1
        )
        self._situation |= self._guesses[0] == self._guesses[1]
        weights = (self._mixer.take(self._situation) >> _WEIGHT_SHIFTS) & (
            2**_WEIGHT_BITS - 1
        )
        self._base = 2**_WEIGHT_BITS - weights[0] - weights[1]
        self._boosts = weights << self._count_bits

    def _learn(self, symbols: np.ndarray, delta: np.ndarray, hits: np.ndarray) -> None:
        # When several lanes share a context, the last lane's entry overwrites the others.
        prev_hits = self._records & 1
        entries = (symbols + delta * prev_hits) << 2 | prev_hits << 1 | hits
        self._table[self._contexts.ravel()] = entries.ravel()
        self._unlearned.append((symbols, self._situation << 2 | hits[1] << 1 | hits[0]))
        self._recent_hits = (self._recent_hits << 1 | hits[1]) & 7
        bigram_hash = self._last.view(np.uint32) * 0x2F0B4C47 + symbols.view(np.uint32)
        self._contexts[0] = symbols + 2**_HASH_BITS
        self._contexts[1] = (bigram_hash * 0x9E3779B1) >> (32 - _HASH_BITS)
        self._last = symbols

        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()

    def _refresh(self) -> None:
        """Rebuild the order-0 table and mixer weights. This is too expensive to run every step."""
        if self._unlearned:
            symbols, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=4 * _NUM_MIXER_CONTEXTS
            ).reshape(-1, 4)
            self._unlearned.clear()
        remaining_mass = 2**self._count_bits - len(self._counts)
        sizes = (1 + self._counts * remaining_mass // self._counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(sizes, dtype=np.int32) - sizes
        self._intervals = np.column_stack([self._starts, sizes])
        self._owners = np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )
        _, order1, order2, both = (
            self._outcomes.T * 2**_WEIGHT_BITS // self._outcomes.sum(axis=1)
        )
        self._mixer = (order1 | (order2 + both) << _WEIGHT_BITS).astype(np.int32)
