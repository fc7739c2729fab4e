"""Preconditioned L-BFGS as a coroutine, so that one scan can answer many minimisations at once."""

from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np

# The curvature changes ever more slowly, so it is measured at the start and in iterations 4, 16, 64 and so on.
_CURVATURE_REFRESH_RATIO = 4
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-11


class EvaluationRequest(NamedTuple):
    point: np.ndarray
    wants_curvature: bool


class EvaluationResult(NamedTuple):
    """The objective at a point. If asked for, ``precondition`` roughly divides by its second derivative."""

    value: float
    gradient: np.ndarray
    precondition: Callable[[np.ndarray], np.ndarray] | None


class OptimisationResult(NamedTuple):
    point: np.ndarray
    iterations: int
    converged: bool


def dot(first: np.ndarray, second: np.ndarray) -> float:
    """On one thread. BLAS would start several, which only wait for each other while tasks use the cores."""
    return np.einsum("i,i", first.ravel(), second.ravel())


def minimise(
    start: np.ndarray,
    tolerance: float,
    max_iterations: int,
    remembered_steps: int,
    curvature_is_exact: bool,
    dot: Callable[[np.ndarray, np.ndarray], float] = dot,
) -> Generator[EvaluationRequest, EvaluationResult, OptimisationResult]:
    """Minimise a strictly convex function, whose value and gradient are sent in for each probe.

    Only the gradient decides on convergence: its root mean square, in the preconditioner's norm,
    must fall to ``tolerance``. Each probe after the first counts as an iteration. If the
    curvature is exact, it is asked for at every probe, which makes this Newton's method.
    With a ``dot`` of the caller's own, the arrays can stand for vectors that are kept elsewhere.
    """
    point = start
    steps = deque(maxlen=remembered_steps)
    value, gradient, precondition = yield EvaluationRequest(point, True)
    length = 1.0
    iterations = 0
    due = _CURVATURE_REFRESH_RATIO
    while not dot(gradient, precondition(gradient)) <= tolerance**2 * gradient.size:
        if iterations == max_iterations:
            return OptimisationResult(point, iterations, False)
        iterations += 1
        step = -length * _apply_inverse_hessian(gradient, steps, precondition, dot)
        found = yield EvaluationRequest(
            point + step, curvature_is_exact or iterations >= due
        )
        slope = dot(gradient, step)
        new_slope = dot(found.gradient, step)
        if new_slope > slope and not curvature_is_exact:
            steps.append((step, found.gradient - gradient, new_slope - slope))

        # Next to the minimum, values differ by less than their rounding errors, but slopes still tell.
        is_level = (
            abs(found.value - value) <= _ROUNDING_TOLERANCE * value
            and new_slope < -slope
        )
        if is_level or found.value <= value + _SUFFICIENT_DECREASE * slope:
            point = point + step
            value = found.value
            gradient = found.gradient
            length = 1.0
            if found.precondition is not None:
                precondition = found.precondition
                due = iterations * _CURVATURE_REFRESH_RATIO
                steps.clear()
        else:
            length /= 2
    return OptimisationResult(point, iterations, True)


def _apply_inverse_hessian(
    gradient: np.ndarray, steps: Sequence[tuple], precondition: Callable, dot: Callable
) -> np.ndarray:
    """Nocedal's two-loop recursion over (step, change of the gradient, their product)."""
    rest, shares = gradient.copy(), []
    for step, change, product in reversed(steps):
        shares.append(dot(step, rest) / product)
        rest -= shares[-1] * change
    result = precondition(rest)
    if steps:
        _, change, product = steps[-1]
        result *= product / dot(change, precondition(change))
    for step, change, product in steps:
        result += (shares.pop() - dot(change, result) / product) * step
    return result
