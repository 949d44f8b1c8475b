"""Executor-side decoding for named entity recognition: the most likely tags given counts and words.

The model is a hidden Markov model in which each tag emits its own word and both neighbouring words.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OUTSIDE_TAG = "O"

# Pads both ends of a text, using the same token that separates sentences.
BOUNDARY_TOKEN = "."

# Weight of each position in the three-word context window when scoring the middle word's tag.
WORD_SLOT_WEIGHTS = {"before": 0.7, "word": 1.0, "after": 0.7}
TAG_SLOT = "previous_tag"


class WordScores(NamedTuple):
    """A batch's ``words``, including the boundary token and empty string, and their ``scores``."""

    words: pa.Array
    scores: pa.Array


def extract_word_features(words: pa.Array) -> list[pa.Array]:
    """Extract features, coarse to fine: 'Orbix' gives 'shape Aa', 'end Aa ix' and 'word Orbix'."""
    shape = words
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\d+", "0")):
        shape = pc.replace_substring_regex(shape, pattern, symbol)
    suffix = pc.utf8_slice_codeunits(words, -2)
    features = (("shape", shape), ("end", shape, suffix), ("word", words))
    return [pc.binary_join_element_wise(*feature, " ") for feature in features]


class Decoder:
    """Viterbi decoder that tags batches of texts, built from tag transition counts."""

    def __init__(self, transitions: Sequence[tuple[str, str, int]]):
        self.tags = [
            OUTSIDE_TAG,
            *sorted({tag for _, tag, _ in transitions} - {OUTSIDE_TAG}),
        ]
        transition_counts = np.zeros((len(self.tags), len(self.tags)))
        for prev_tag, next_tag, count in transitions:
            transition_counts[self.tags.index(prev_tag), self.tags.index(next_tag)] = (
                count
            )
        self._prior = (transition_counts.sum(axis=0) + 1) / (
            transition_counts.sum() + len(self.tags)
        )
        allowed = [
            [b[:2] != "I-" or a[2:] == b[2:] for b in self.tags] for a in self.tags
        ]
        self._steps = np.where(
            allowed, np.log(_smooth_counts(transition_counts, self._prior)), -np.inf
        )

    def weigh(self, feature_counts: Sequence[pa.ListArray]) -> pa.Array:
        """Compute packed word scores by slot and tag from (slot, tag, uses) feature counts."""
        probs = self._prior
        for feature in feature_counts:
            counts = np.zeros((len(feature), len(WORD_SLOT_WEIGHTS), len(self.tags)))
            slot, tag, occurrences = feature.flatten().flatten()
            slot = pc.index_in(slot, pa.array(list(WORD_SLOT_WEIGHTS)))
            tag = pc.index_in(tag, pa.array(self.tags))
            counts[pc.list_parent_indices(feature), slot, tag] = occurrences
            probs = _smooth_counts(counts, probs)
        scores = np.array(list(WORD_SLOT_WEIGHTS.values()))[:, None] * np.log(
            probs / self._prior
        )
        return pa.array(
            [row.tobytes() for row in scores.astype(np.float32)], pa.binary()
        )

    def tag(self, texts: pa.ListArray, word_scores: WordScores) -> pa.ListArray:
        """Predict each word's BIO tag. An 'I-' tag only continues an entity of the same type."""
        offsets = _offsets(texts)
        path = self._decode(texts.flatten(), offsets, word_scores)
        return pa.ListArray.from_arrays(offsets, pa.array(self.tags).take(path))

    def names(self, texts: pa.ListArray, word_scores: WordScores) -> pa.ListArray:
        """Extract each text's entities as (name, entity_type), in text order."""
        words, offsets = texts.flatten(), _offsets(texts)
        path = self._decode(words, offsets, word_scores)
        prefixes = np.array([tag[:2] for tag in self.tags])
        entity_positions = np.flatnonzero(np.isin(prefixes, ["B-", "I-"])[path])
        span_starts = np.flatnonzero((prefixes == "B-")[path[entity_positions]])
        spans = pa.ListArray.from_arrays(
            np.append(span_starts, len(entity_positions)), words.take(entity_positions)
        )
        types = pa.array([tag[2:] for tag in self.tags]).take(
            path[entity_positions[span_starts]]
        )
        names = pc.binary_join(spans, " ")
        entities = pc.make_struct(names, types, field_names=["name", "entity_type"])
        return pa.ListArray.from_arrays(
            np.searchsorted(entity_positions[span_starts], offsets), entities
        )

    def _decode(
        self, words: pa.Array, offsets: np.ndarray, word_scores: WordScores
    ) -> np.ndarray:
        """Run Viterbi decoding, vectorized across all texts, one token position per step."""
        is_first = np.zeros(len(words) + 1, bool)
        is_first[offsets] = True
        is_start, is_end = is_first[:-1], is_first[1:]

        best_scores = self._scores(words, is_first, word_scores)
        best_scores[is_start] += self._steps[0]
        backpointers = []
        positions = np.flatnonzero(is_start & ~is_end) + 1
        while len(positions):
            candidate_scores = best_scores[positions - 1, None, :] + self._steps.T
            best_prev = candidate_scores.argmax(axis=2, keepdims=True)
            best_scores[positions] += np.take_along_axis(
                candidate_scores, best_prev, axis=2
            )[:, :, 0]
            backpointers.append((positions, best_prev[:, :, 0].astype(np.int16)))
            positions = positions[~is_end[positions]] + 1
        path = (best_scores + self._steps[:, 0]).argmax(axis=1)
        for positions, best_prev in reversed(backpointers):
            path[positions - 1] = best_prev[np.arange(len(positions)), path[positions]]
        return path

    def _scores(
        self, words: pa.Array, is_first: np.ndarray, word_scores: WordScores
    ) -> np.ndarray:
        """Compute emission scores: per word and tag, the context window's log-likelihood ratio."""
        encoded = pa.concat_arrays(
            [words.fill_null(""), pa.array([BOUNDARY_TOKEN])]
        ).dictionary_encode()
        codes, boundary_code = np.split(encoded.indices.to_numpy(), [len(words)])
        packed_scores = word_scores.scores.take(
            pc.index_in(encoded.dictionary, word_scores.words)
        )
        table = np.frombuffer(b"".join(packed_scores.to_pylist()), np.float32)
        before, word, after = table.reshape(
            -1, len(WORD_SLOT_WEIGHTS), len(self.tags)
        ).swapaxes(0, 1)
        scores = word[codes].astype(np.float64)
        scores += before[np.where(is_first[:-1], boundary_code, np.roll(codes, 1))]
        scores += after[np.where(is_first[1:], boundary_code, np.roll(codes, -1))]
        return scores


def _smooth_counts(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Convert each row of counts to probabilities, smoothed with ``prior`` as one pseudocount."""
    return (counts + prior) / (counts.sum(axis=-1, keepdims=True) + 1)


def _offsets(texts: pa.ListArray) -> np.ndarray:
    return np.append(0, texts.value_lengths().fill_null(0).to_numpy().cumsum())
