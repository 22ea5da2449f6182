"""Minimization of a smooth convex function where each evaluation is a Spark pass over the data.

Implements vector-free L-BFGS (Chen, Wang and Zhou, 2014). The search direction is computed using only the
dot products of the history vectors, so the vectors do not need to fit on one machine.
"""

import itertools
import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from reviewloom.linalg.spaces import NotConvergedError, VectorSpace, extend_gram_matrix

log = logging.getLogger(__name__)

HISTORY_SIZE = 6
INITIAL_STEP_SIZE = 0.5
SUFFICIENT_DECREASE = 1e-4
MAX_BACKTRACKING_STEPS = 30


class OptimizationResult[Vector](NamedTuple):
    point: Vector
    value: float
    n_iterations: int
    converged: bool


def minimize[Vector](
    space: VectorSpace[Vector],
    objective_fn: Callable[[Vector], tuple[float, Vector]],
    point: Vector,
    max_iterations: int,
    tolerance: float,
) -> OptimizationResult[Vector]:
    """Minimize from ``point`` until a full step's predicted decrease is at most ``tolerance`` times the objective.

    ``objective_fn`` returns the objective value and gradient. The result has ``converged=False`` only if
    ``max_iterations`` is reached. Non-finite values or a failed line search raise ``NotConvergedError``.
    """
    value, gradient = objective_fn(point)
    history = []
    gram = space.dots([gradient], [gradient])
    for n_iterations in itertools.count():
        if not (np.isfinite(value) and np.isfinite(gram).all()):
            raise NotConvergedError("the objective or its gradient is not finite")
        direction = _compute_search_direction(gram)
        predicted_decrease = -direction @ gram[-1]
        converged = bool(0 <= predicted_decrease <= tolerance * value)
        if converged or n_iterations == max_iterations:
            return OptimizationResult(point, float(value), n_iterations, converged)
        for step_size in 0.5 ** np.arange(
            MAX_BACKTRACKING_STEPS if predicted_decrease > 0 else 0
        ):
            step = space.combine(
                [*history, gradient], step_size * direction[np.newaxis]
            )
            next_point = space.combine([point, step], np.array([[1.0, 1.0]]))
            next_value, next_gradient = objective_fn(next_point)
            if (
                next_value
                < value - SUFFICIENT_DECREASE * step_size * predicted_decrease
            ):
                break
        else:
            raise NotConvergedError(f"no step lowers the objective from {value}")

        gradient_delta = space.combine(
            [next_gradient, gradient], np.array([[1.0, -1.0]])
        )
        point = next_point
        value = next_value
        gradient = next_gradient
        log.info("objective %.9g", value)
        n_evicted = 2 if len(history) == 2 * HISTORY_SIZE else 0
        history = [*history[n_evicted:], step, gradient_delta]
        new_dot_products = space.dots(
            [*history, gradient], [step, gradient_delta, gradient]
        )
        gram = extend_gram_matrix(gram[n_evicted:-1, n_evicted:-1], new_dot_products)


def _compute_search_direction(gram: np.ndarray) -> np.ndarray:
    """Return the search direction as coefficients over the basis of ``gram``: step, gradient delta, ..., gradient."""
    step_indices = range(0, len(gram) - 1, 2)
    direction = np.zeros(len(gram))
    direction[-1] = -1.0
    alphas = {}
    for s in reversed(step_indices):
        alphas[s] = direction @ gram[s] / gram[s, s + 1]
        direction[s + 1] -= alphas[s]
    direction *= gram[-3, -2] / gram[-2, -2] if step_indices else INITIAL_STEP_SIZE
    for s in step_indices:
        direction[s] += alphas[s] - direction @ gram[s + 1] / gram[s, s + 1]
    return direction
