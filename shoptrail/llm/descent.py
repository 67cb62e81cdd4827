"""Full-batch gradient descent for fitting small models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    n_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float,
) -> np.ndarray:
    """Run Adam (Kingma and Ba) with linear learning rate decay toward zero, clipping parameters at `lower_bound`."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * (1 - step / (n_steps + 1)) * direction, lower_bound
        )
    return params
