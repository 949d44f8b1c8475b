"""Tokenize chunks of texts, caching results so that each distinct word is encoded once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from newsloom.llm.arrays import lengths_to_offsets, packed, concat_ranges, unpack_arrays

# A task clears its word cache once it exceeds this many entries.
_MAX_REMEMBERED = 1_000_000
_PIECES_PER_CALL = 64

# A space followed by Latin letters. The pre-tokenizer's regex, which dominates tokenization cost,
# would not split such a word, so it can be skipped.
_PLAIN_WORD = r"^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"
_MARKER = re.compile(r"<[^ .,]*>")


class TextEncoder:
    """Caching encoder that matches ``tokenizers`` on whole texts, without adding special tokens.

    A byte-level vocabulary never merges across word boundaries, so texts are split there and the
    token ids of each piece are cached. Other vocabularies fall back to encoding each text whole.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._widths = _token_byte_lengths(self._tokenizer)
        self._unsplitting = Tokenizer(self._tokenizer.model)
        self._unsplitting.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 byte strings, returning concatenated token ids and per-text offsets."""
        if self._widths is None:
            encoded = list(_encode_inputs(self._tokenizer, texts.cast(pa.string())))
            offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
            return np.fromiter(chain.from_iterable(encoded), np.int32), offsets
        data, text_offsets = unpack_arrays(texts, np.uint8)
        boundaries = _find_word_boundaries(data, text_offsets)
        pieces = packed(data, boundaries).dictionary_encode()
        cache_indices = self._remember(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        offsets = self._offsets.astype(np.int32)
        starts = offsets[cache_indices][codes]
        lengths = np.diff(offsets)[cache_indices][codes]
        token_ids = self._piece_ids.take(concat_ranges(starts, lengths))
        return (
            token_ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = np.empty(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, then return the cache index of each distinct piece."""
        if len(self._pieces) > _MAX_REMEMBERED:
            self._forget()
        matches = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        new_pieces = pieces.take(cache_misses).cast(pa.string())
        is_plain = pc.match_substring_regex(new_pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = new_pieces.filter(is_plain)
        other_pieces = new_pieces.filter(~is_plain)
        new_pieces = pa.concat_arrays([plain_words, other_pieces]).cast(pa.binary())
        cache_misses = np.concatenate([cache_misses[is_plain], cache_misses[~is_plain]])
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(new_pieces))

        encoded = chain(
            _encode_inputs(
                self._unsplitting, pc.binary_join(_batch_pieces(plain_words), "")
            ),
            _encode_inputs(self._tokenizer, _batch_pieces(other_pieces)),
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        byte_ends = np.cumsum(pc.binary_length(new_pieces).to_numpy())
        token_ends = np.searchsorted(
            np.cumsum(self._widths[token_ids]), byte_ends, "right"
        )
        self._offsets = np.concatenate([self._offsets, self._offsets[-1] + token_ends])
        self._piece_ids = np.concatenate([self._piece_ids, token_ids])
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return cache_indices


def _encode_inputs(tokenizer: Tokenizer, inputs: pa.Array) -> Iterator[list[int]]:
    """Yield the token ids of each text or pre-tokenized list of pieces."""
    options = {
        "is_pretokenized": pa.types.is_list(inputs.type),
        "add_special_tokens": False,
    }
    return (
        tokenizer.encode_batch_fast([item.as_py()], **options)[0].ids for item in inputs
    )


def _batch_pieces(pieces: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        [*range(0, len(pieces), _PIECES_PER_CALL), len(pieces)], pieces
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if splitting at word boundaries is unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_standard_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    may_span_words = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or not _MARKER.fullmatch(token.content)
        for token in added_tokens.values()
    )
    vocabulary = tokenizer.get_vocab()
    # A byte-level vocabulary encodes a space as Ġ and a no-break space as Âł.
    inner_space_tokens = (token for token in vocabulary if "Ġ" in token[1:])
    may_span_words |= any(
        "Âł" not in token and "ĠĠ" not in token for token in inner_space_tokens
    )
    if (
        not is_standard_byte_level
        or may_span_words
        or tokenizer.normalizer
        or ByteLevel.alphabet() - vocabulary.keys()
    ):
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span.

    These are text boundaries, spaces that follow a visible ASCII character or a two-byte character
    at or above U+00C0, and periods or commas that follow a lowercase ASCII letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    second_prev = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    after_visible = (prev > 0x20) & (prev < 0x7F) | (second_prev >= 0xC3)
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_boundary[2:-1] = (
        current == ord(" ")
    ) & after_visible | is_punctuation & after_letter
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
