"""Multinomial logistic regression on a sparse matrix: minimises ``c * summed log loss + |weights|^2 / 2``.

Column 0 is the unpenalised intercept and is 1 in every row; the other columns are indexed by descending
frequency. MLlib's solver rescales such features in a way that needs hundreds of passes, and it keeps all weights
in one process. Here L-BFGS runs in stages, each preconditioned with a Hessian approximation at its starting point,
which takes about 20 passes in total.

Singleton columns (``SparseBlock.private``) occur in only one row and are excluded from L-BFGS. Given the other
weights, their optimal weights are a small per-row subproblem that each pass solves locally. The minimum is the same.
"""

import itertools
import logging
import math
import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewloom.linalg.blocks import BroadcastPasses, JoinPasses, SparseBlock
from reviewloom.linalg.lbfgs import HISTORY_SIZE, OptimizationResult, minimize
from reviewloom.linalg.spaces import NotConvergedError
from reviewloom.runtime.arrow import to_list_array
from reviewloom.runtime.sizing import VALUE_BYTES, fits_solver_budget

log = logging.getLogger(__name__)

INTERCEPT = 0
TOLERANCE = 5e-8
# The settings below affect the number of passes, not the result. The Hessian changes most in early iterations.
STAGE_ITERATIONS = (3, 20)
LATER_STAGE_ITERATIONS = 100
# The most frequent columns (the head) co-occur, so they get a dense Hessian per class, with HEAD_CELLS entries across
# all classes. These are estimated from HEAD_ROWS sampled rows per block, or fewer if that is enough
# to reach TOTAL_HEAD_ROWS.
HEAD_CELLS = 2**20
HEAD_ROWS = 2048
TOTAL_HEAD_ROWS = 2**17
HEAD_RIDGE = 1e-4
# Besides its history, the solver holds points, steps, gradients, scales and intermediate forms of each pass's sums.
SOLVER_VECTORS = 2 * HISTORY_SIZE + 16
FITTED_SCHEMA = "target bigint, probabilities array<double>"
PRIVATE_SCHEMA = "name string, vector array<double>"
# Newton's method converges quadratically, so the remaining error is about the square of the last step.
LAST_NEWTON_STEP = 1e-6
MAX_NEWTON_STEPS = 1000

Passes = BroadcastPasses | JoinPasses


@dataclass(frozen=True)
class SoftmaxFit:
    """A fitted model. ``weights`` has columns ``key, vector``, with one weight per class.

    ``private_weights`` has columns ``name, vector`` for the singleton columns, if there are any.
    ``fitted`` holds the training predictions in ``FITTED_SCHEMA``, if requested.
    """

    weights: DataFrame
    private_weights: DataFrame | None
    fitted: DataFrame | None
    objective: float
    n_iterations: int
    converged: bool


def fit_softmax(
    blocks: DataFrame,
    n_columns: int,
    n_classes: int,
    c_values: Sequence[float],
    max_iterations: int,
    score_rows: bool,
    has_singletons: bool = False,
) -> list[SoftmaxFit]:
    """Fit one model per value of ``c``. With ``score_rows``, also score the cached training rows.

    Each fit is warm-started from the previous one. The weights are broadcast if the solver state fits in
    one process, and joined as a table otherwise.
    """
    fits_budget = fits_solver_budget(
        blocks.sparkSession, n_columns * n_classes * VALUE_BYTES, SOLVER_VECTORS
    )
    log.info(
        "fitting %d by %d %s weights",
        n_columns,
        n_classes,
        "broadcast" if fits_budget else "joined",
    )
    n_head = min(n_columns, math.isqrt(HEAD_CELLS // n_classes))
    with (BroadcastPasses if fits_budget else JoinPasses).over(
        blocks, n_columns, n_classes
    ) as passes:
        weights, fits = passes.zeros(), []
        for c in c_values:
            weights, *stats = _fit(
                passes,
                weights,
                c,
                n_head,
                _plan_stage_iterations(max_iterations, warm=bool(fits)),
            )
            fitted_df = (
                passes.tabulate(
                    _with_singleton_scaling(c, _score_training_rows),
                    weights,
                    FITTED_SCHEMA,
                )
                if score_rows
                else None
            )
            singleton_kernel = _with_singleton_scaling(
                c, partial(_compute_singleton_weights, c)
            )
            singleton_df = (
                passes.tabulate(singleton_kernel, weights, PRIVATE_SCHEMA)
                if has_singletons
                else None
            )
            fits.append(
                SoftmaxFit(passes.frame(weights), singleton_df, fitted_df, *stats)
            )
    return fits


def _plan_stage_iterations(max_iterations: int, warm: bool) -> list[int]:
    lengths = itertools.chain(
        STAGE_ITERATIONS[warm:], itertools.repeat(LATER_STAGE_ITERATIONS)
    )
    ends = itertools.takewhile(
        lambda end: end < max_iterations, itertools.accumulate(lengths)
    )
    return np.diff([0, *ends, max_iterations]).tolist()


def _fit[Vector](
    passes: Passes, weights: Vector, c: float, n_head: int, stages: list[int]
) -> OptimizationResult[Vector]:
    n_iterations = 0
    for stage_iterations in stages:
        objective = _PreconditionedObjective(passes, weights, c, n_head)
        result = minimize(
            passes.space,
            objective.evaluate,
            passes.zeros(),
            stage_iterations,
            TOLERANCE,
        )
        weights = objective.weights(result.point)
        n_iterations = n_iterations + result.n_iterations
        if result.converged:
            break
    else:
        warnings.warn(
            f"the fit did not converge in {n_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
    return result._replace(point=weights, n_iterations=n_iterations)


class _PreconditionedObjective[Vector]:
    """The objective centred on the weights ``origin``, preconditioned so that its Hessian is close to the identity."""

    def __init__(self, passes: Passes, origin: Vector, c: float, n_head: int):
        self._passes = passes
        self._space = passes.space
        self._origin = origin
        self._c = c
        _, hessian_diagonal = passes.run(
            _with_singleton_scaling(c, _compute_hessian_diagonal), origin
        )
        self._scale = self._space.transform(
            lambda _, diagonal: (c * diagonal + 1) ** -0.5, hessian_diagonal
        )
        rows_per_block = min(HEAD_ROWS, math.ceil(TOTAL_HEAD_ROWS / passes.n_blocks))
        head_kernel = _with_singleton_scaling(
            c, partial(_compute_head_hessian, n_head, rows_per_block)
        )
        sampled_hessian = passes.summarize(
            head_kernel, origin, (self._space.depth, n_head, n_head)
        )
        self._head_scale = _head_scale(
            sampled_hessian, self._space.head(hessian_diagonal, n_head), c
        )

    def weights(self, point: Vector) -> Vector:
        """Convert a preconditioned point to model weights. Each column's weights sum to 0, as at the optimum."""
        step = self._rescale(point, self._head_scale.swapaxes(1, 2))
        return self._space.transform(
            lambda _, origin, delta: origin + delta - delta.mean(axis=0),
            self._origin,
            step,
        )

    def evaluate(self, point: Vector) -> tuple[float, Vector]:
        """Return the objective value and gradient at ``point``."""
        weights = self.weights(point)
        penalised = self._space.transform(
            lambda keys, values: values * (keys != INTERCEPT), weights
        )
        loss, loss_gradient = self._passes.run(
            _with_singleton_scaling(self._c, _loss_and_gradient), weights
        )
        gradient = self._space.combine(
            [loss_gradient, penalised], np.array([[self._c, 1.0]])
        )
        objective = (
            self._c * loss + self._space.dots([penalised], [penalised]).item() / 2
        )
        return objective, self._rescale(gradient, self._head_scale)

    def _rescale(self, vector: Vector, head_scale: np.ndarray) -> Vector:
        n_head = head_scale.shape[1]
        head = np.einsum("kij,kj->ki", head_scale, self._space.head(vector, n_head))

        def rescale(
            keys: np.ndarray, values: np.ndarray, scale: np.ndarray
        ) -> np.ndarray:
            rescaled = values * scale
            head_indices = np.flatnonzero(keys < n_head)
            rescaled[:, head_indices] = head[:, keys[head_indices]]
            return rescaled

        return self._space.transform(rescale, vector, self._scale)


def _head_scale(
    sampled_hessian: np.ndarray, exact_diag: np.ndarray, c: float
) -> np.ndarray:
    """Return the inverse Cholesky factor of each class's head Hessian, using the sample only for correlations."""
    columns = np.arange(exact_diag.shape[1])
    sampled_diag = sampled_hessian[:, columns, columns]
    scale = np.sqrt(
        np.divide(
            c * exact_diag,
            sampled_diag,
            out=np.zeros_like(sampled_diag),
            where=sampled_diag > 0,
        )
    )
    hessian = sampled_hessian * scale[:, np.newaxis] * scale[:, :, np.newaxis]
    penalty = np.where(columns == INTERCEPT, c * HEAD_RIDGE, 1)
    hessian[:, columns, columns] = (1 + HEAD_RIDGE) * c * exact_diag + penalty
    return np.linalg.inv(np.linalg.cholesky(hessian))


def softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities and per-column log-sum-exp of ``scores``, which has one row per class."""
    max_scores = scores.max(axis=0)
    exp_scores = np.exp(scores - max_scores)
    total = exp_scores.sum(axis=0)
    return exp_scores / total, max_scores + np.log(total)


def _with_singleton_scaling[Result](
    c: float, kernel: Callable[[SparseBlock, np.ndarray], Result]
) -> Callable[[SparseBlock, np.ndarray], Result]:
    """Wrap ``kernel`` to scale singleton entries by ``sqrt(c)``, giving their penalty and the loss equal weight."""

    def run_scaled(block: SparseBlock, weights: np.ndarray) -> Result:
        singletons = block.private._replace(values=block.private.values * math.sqrt(c))
        return kernel(replace(block, private=singletons), weights)

    return run_scaled


def _solve_singleton_shifts(
    block: SparseBlock, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows with singleton entries, those entries' squared norm per row, and the optimal score shifts.

    A row's shift minimises its log loss plus ``|shift|^2 / (2 * squared norm)``. Newton steps damped
    by ``ln(1 + step_range) / step_range`` converge globally (Sun and Tran-Dinh, 2019).
    """
    squared_norms = np.bincount(block.private.rows, block.private.values**2)
    rows = np.flatnonzero(squared_norms)
    squared_norms = squared_norms[rows]
    scores = scores.take(rows, 1)
    one_hot = np.arange(len(scores))[:, np.newaxis] == block.targets[rows]
    shifts = np.zeros_like(scores)
    for _ in range(MAX_NEWTON_STEPS):
        probabilities = softmax(scores + shifts)[0]
        diagonal = 1 + squared_norms * probabilities
        step = (squared_norms * (one_hot - probabilities) - shifts) / diagonal
        scaled_probs = probabilities / diagonal
        step += scaled_probs * (
            squared_norms
            * (probabilities * step).sum(axis=0)
            / scaled_probs.sum(axis=0)
        )
        step_range = np.ptp(step, axis=0)
        shifts += step * np.divide(
            np.log1p(step_range),
            step_range,
            out=np.ones_like(step_range),
            where=step_range > 0,
        )
        if not np.any(step_range > LAST_NEWTON_STEP):
            return rows, squared_norms, shifts
    raise NotConvergedError(
        f"the private weights did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _compute_scores(
    block: SparseBlock, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the row scores under the optimal singleton weights, and the L2 penalty on those weights."""
    scores = block.times(weights)
    rows, squared_norms, shifts = _solve_singleton_shifts(block, scores)
    scores[:, rows] += shifts
    return scores, (shifts**2 / squared_norms).sum() / 2


def _compute_singleton_weights(
    c: float, block: SparseBlock, weights: np.ndarray
) -> pa.RecordBatch:
    rows, squared_norms, shifts = _solve_singleton_shifts(block, block.times(weights))
    vectors = (
        (shifts / squared_norms)[:, np.searchsorted(rows, block.private.rows)]
        * block.private.values
        * math.sqrt(c)
    )
    return pa.record_batch(
        {"name": block.private.names, "vector": to_list_array(vectors.T)}
    )


def _loss_and_gradient(
    block: SparseBlock, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    scores, singleton_penalty = _compute_scores(block, weights)
    residuals, log_sum_exp = softmax(scores)
    target_indices = block.targets, np.arange(len(block.targets))
    residuals[target_indices] -= 1
    return (
        log_sum_exp - scores[target_indices]
    ).sum() + singleton_penalty, block.transposed_times(residuals)


def _score_training_rows(block: SparseBlock, weights: np.ndarray) -> pa.RecordBatch:
    probabilities, _ = softmax(_compute_scores(block, weights)[0])
    return pa.record_batch(
        {"target": block.targets, "probabilities": to_list_array(probabilities.T)}
    )


def _compute_variances(block: SparseBlock, weights: np.ndarray) -> np.ndarray:
    probabilities, _ = softmax(_compute_scores(block, weights)[0])
    return probabilities * (1 - probabilities)


def _compute_hessian_diagonal(
    block: SparseBlock, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    return 0.0, block.squared().transposed_times(_compute_variances(block, weights))


def _compute_head_hessian(
    n_head: int, n_rows: int, block: SparseBlock, weights: np.ndarray
) -> np.ndarray:
    sample = block.every(math.ceil(len(block.lengths) / n_rows))
    head_features = sample.dense_corner(n_head)
    stddevs = np.sqrt(
        _compute_variances(sample, weights)[:, :, np.newaxis] + HEAD_RIDGE,
        dtype=np.float32,
    )
    return np.stack(
        [
            weighted.T @ weighted
            for weighted in (head_features * stddev for stddev in stddevs)
        ]
    )
