"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    sparsity: np.ndarray | float = 0.0,
    bounds: tuple[np.ndarray | float, np.ndarray | float] = (-np.inf, np.inf),
) -> np.ndarray:
    """Run Adam for ``steps`` iterations with linear learning rate decay and per-parameter L1 penalties and bounds."""
    params = initial_params.astype(float)
    first_moment = np.zeros(len(initial_params))
    second_moment = np.zeros(len(initial_params))
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + sparsity + 1e-8)
        )
        params -= step_size * first_moment / (1 - 0.9**step)
        params = np.clip(
            np.sign(params) * np.maximum(np.abs(params) - step_size * sparsity, 0),
            *bounds
        )
    return params
