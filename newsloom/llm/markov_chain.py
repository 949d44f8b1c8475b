"""The forward-backward algorithm for a hidden Markov model, vectorised across sequences.

Sequences are split into segments that are processed in lockstep, so each time step is one matrix
product. Per-segment transfer matrices provide the forward and backward messages at the segment
boundaries, so splitting does not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from newsloom.llm.arrays import concat_ranges

_SEGMENT = 512
_RESCALE_STEPS = 4

# Interpolation weight of the background in each state's emissions, to avoid zero probabilities.
_BACKGROUND_SHARE = 0.01


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by ``start`` and ``transition`` probabilities and an emission ``lift``.

    A state emits a symbol with its background probability times ``lift[state, symbol]``.
    """

    start: np.ndarray
    transition: np.ndarray
    lift: np.ndarray

    @classmethod
    def random(
        cls, states: int, background: np.ndarray, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model with sticky transitions, and random emissions to break symmetry."""
        lift = np.random.RandomState(seed).lognormal(0, 1, (states, len(background)))
        transition = 0.98 * np.eye(states) + 0.02 / states
        return cls(
            np.full(states, 1 / states), transition, lift / (lift @ background)[:, None]
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, background: np.ndarray, prior: np.ndarray
    ) -> HiddenMarkovModel:
        """Estimate a model from summed ``expected_counts`` (the M-step).

        ``prior`` holds per-symbol pseudocounts, split across states in proportion to occupancy.
        """
        states = counts.shape[1]
        start = counts[0] + 1
        transition = counts[1 : states + 1] + 1
        emission_counts = counts[states + 1 :]
        emission = _normalize_counts(
            emission_counts.T
            + np.outer(_normalize_counts(emission_counts.sum(axis=0) + 1), prior)
        )
        lift = np.divide(
            emission, background, np.ones_like(emission), where=background > 0
        )
        lift += _BACKGROUND_SHARE * (1 - lift)
        return cls(
            _normalize_counts(start),
            _normalize_counts(transition),
            np.ascontiguousarray(lift),
        )

    def log_lifts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each sequence's log-likelihood ratio (natural log) against the background model.

        Sequences must be non-empty.
        """
        segments = _Segments(symbols, offsets)
        belief, _ = self._edges(segments)
        log_ratios = np.zeros(len(segments.owner))
        for step_symbols in segments.steps:
            joint = belief[:, : len(step_symbols)] * self.lift.take(
                step_symbols, axis=1
            )
            scale = joint.sum(axis=0)
            log_ratios[: len(step_symbols)] += np.log(scale)
            belief = self.transition.T @ (joint / scale)
        return np.bincount(segments.owner, log_ratios)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return stacked start, transition and emission counts, one column per state (the E-step)."""
        chain = HiddenMarkovModel(
            *(param.astype(np.float32) for param in vars(self).values())
        )
        segments = _Segments(symbols, offsets)
        entry_beliefs, exit_likelihoods = chain._edges(segments)

        forward, belief = [], entry_beliefs
        for step_symbols in segments.steps:
            joint = belief[:, : len(step_symbols)] * chain.lift.take(
                step_symbols, axis=1
            )
            joint /= joint.sum(axis=0)
            forward.append(joint)
            belief = chain.transition.T @ joint

        transition_stats = np.zeros(chain.transition.shape)
        next_likelihoods = exit_likelihoods
        has_next = segments.continues.astype(np.float32)
        for step_symbols, joint in zip(reversed(segments.steps), reversed(forward)):
            active = slice(len(step_symbols))
            backward = chain.transition @ next_likelihoods[:, active]
            scale = 1 / (joint * backward).sum(axis=0)
            transition_stats += (joint * (scale * has_next[active])) @ next_likelihoods[
                :, active
            ].T
            backward *= scale
            joint *= backward
            next_likelihoods[:, active] = backward * chain.lift.take(
                step_symbols, axis=1
            )
            has_next[active] = 1

        symbols_by_step = np.concatenate(segments.steps)
        emission_counts = [
            np.bincount(symbols_by_step, np.concatenate(posterior), self.lift.shape[1])
            for posterior in zip(*forward)
        ]
        start_counts = forward[0] @ (segments.rank == 0)
        return np.vstack(
            [
                start_counts,
                transition_stats * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _edges(self, segments: _Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return forward beliefs at entry and backward likelihoods at exit, as [state, segment]."""
        states = len(self.start)
        num_segments = len(segments.owner)
        entry_beliefs = np.repeat(self.start[:, None], num_segments, axis=1)
        exit_likelihoods = np.ones_like(entry_beliefs)

        # transfer[first state, state after the last, segment], for multi-segment sequences only.
        split_indices = np.flatnonzero(segments.continues | (segments.rank > 0))
        transfer = np.empty((states, states, num_segments), entry_beliefs.dtype)
        product = np.repeat(
            np.eye(states, dtype=entry_beliefs.dtype)[:, :, None],
            len(split_indices),
            axis=2,
        )
        for step, step_symbols in enumerate(
            segments.steps if len(split_indices) else []
        ):
            if (num_active := np.searchsorted(split_indices, len(step_symbols))) < len(
                split_indices
            ):
                transfer[:, :, split_indices[num_active:]] = product[:, :, num_active:]
                split_indices = split_indices[:num_active]
                product = product[:, :, :num_active]
            lift = self.lift.take(step_symbols[split_indices], axis=1)
            if step % _RESCALE_STEPS == 0:
                lift /= product.sum(axis=(0, 1))
            product = self.transition.T @ (product * lift)
        transfer[:, :, split_indices] = product

        for prev_indices, next_indices in segments.links:
            belief = np.einsum(
                "in,ijn->jn",
                entry_beliefs[:, prev_indices],
                transfer[:, :, prev_indices],
            )
            entry_beliefs[:, next_indices] = belief / belief.sum(axis=0)
        for prev_indices, next_indices in reversed(segments.links):
            likelihood = np.einsum(
                "ijn,jn->in",
                transfer[:, :, next_indices],
                exit_likelihoods[:, next_indices],
            )
            exit_likelihoods[:, prev_indices] = likelihood / likelihood.sum(axis=0)
        return entry_beliefs, exit_likelihoods


class _Segments:
    """Sequence segments, sorted longest first so that the active ones always form a prefix.

    ``steps`` holds the active segments' symbols at each time step. ``links`` pairs the indices of
    consecutive segments: all first segments with the second, then second with third, and so on.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        segment_counts = -(-np.diff(offsets) // _SEGMENT)
        sequence_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        rank = concat_ranges(0, segment_counts)
        starts = offsets[sequence_ids] + rank * _SEGMENT
        lengths = np.minimum(offsets[sequence_ids + 1] - starts, _SEGMENT)
        order = np.argsort(-lengths, kind="stable")
        inverse_order, starts = np.argsort(order), starts[order]
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))

        self.owner = sequence_ids[order]
        self.rank = rank[order]
        self.continues = self.rank < segment_counts[self.owner] - 1
        self.steps = [
            symbols[starts[:n] + step].astype(np.intp)
            for step, n in enumerate(active_counts)
        ]
        indices_by_rank = np.split(
            np.argsort(rank, kind="stable"), np.cumsum(np.bincount(rank))[:-1]
        )
        self.links = [
            (inverse_order[indices - 1], inverse_order[indices])
            for indices in indices_by_rank[1:]
        ]


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
