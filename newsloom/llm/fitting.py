"""Gradient descent for small models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def optimize_with_adam(
    weights: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    moments = [np.zeros((2, *param.shape)) for param in weights]
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            weights, compute_gradients(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
