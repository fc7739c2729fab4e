"""Gradient descent for small models trained on bounded samples."""

from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(log_sigmoid(log_odds))


def log_sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return -np.logaddexp(0, -log_odds)


def minimize(
    gradient_fn: Callable[..., list[np.ndarray]],
    initial_params: list[np.ndarray],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Minimize with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = [param.copy() for param in initial_params]
    first_moments = [np.zeros_like(param) for param in initial_params]
    second_moments = [np.zeros_like(param) for param in initial_params]
    for step in range(1, steps + 1):
        step_size = _adam_step_size(step, steps, rate)
        for param, m, v, gradient in zip(
            params, first_moments, second_moments, gradient_fn(*params)
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return params


def minimize_rows(
    gradient_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    steps: int,
    rate: float,
) -> None:
    """Like ``minimize``, but apply sparse in-place updates to a large weight matrix.

    ``gradient_fn`` must return distinct row indices and the gradients for those rows.
    """
    first_moments = np.zeros_like(weights)
    second_moments = np.zeros_like(weights)
    for step in range(1, steps + 1):
        rows, gradients = gradient_fn(weights)
        first_moments[rows] = m = (
            0.9 * first_moments.take(rows, axis=0) + 0.1 * gradients
        )
        second_moments[rows] = v = (
            0.99 * second_moments.take(rows, axis=0) + 0.01 * gradients**2
        )
        weights[rows] = weights.take(rows, axis=0) - _adam_step_size(
            step, steps, rate
        ) * m / (np.sqrt(v) + 1e-8)


def _adam_step_size(step: int, steps: int, rate: float) -> float:
    return rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
