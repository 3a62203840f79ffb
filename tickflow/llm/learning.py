"""Shared utilities for the small classifiers: named weights and the Adam optimiser (Kingma and Ba, 2015)."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialise weights that preserve input variance (LeCun normal). The second-to-last axis is the fan-in."""
    return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)


def sum_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter-add the rows of ``values`` at ``row_indices`` into a new matrix with ``num_rows`` rows."""
    flat_indices = row_indices.astype(np.intp)[:, None] * values.shape[1] + np.arange(
        values.shape[1]
    )
    return np.bincount(
        flat_indices.ravel(), values.ravel(), num_rows * values.shape[1]
    ).reshape(num_rows, -1)


def minimise_with_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    num_steps: int,
    learning_rate: float,
) -> Weights:
    """Run Adam with a learning rate that decays linearly to zero, calling ``gradient_fn`` once per step."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            gradient = gradient.astype(weights[name].dtype, copy=False)
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights
