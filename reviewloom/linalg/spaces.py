"""Where a solver keeps its long vectors: in arrays while they fit the model budget, in a table beyond it.

Vectors have ``depth`` coordinates per key and come in bundles; ``len(bundle)`` is a bundle's number of vectors.
The solvers use only the operations of :class:`VectorSpace`, so each is written once and runs on both.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np

# Array products of this many multiplications stay in the processor's cache and on one thread.
TARGET_SLICE_WORK = 2**18
MIN_SLICE_SIZE = 64


class NotConvergedError(ArithmeticError):
    """A solver stopped short of its answer."""


class VectorSpace[Bundle](Protocol):
    def dots(self, left: Sequence[Bundle], right: Sequence[Bundle]) -> np.ndarray:
        """The dot product of each vector on the left (rows) with each on the right (columns)."""

    def combine(self, bundles: Sequence[Bundle], coefficients: np.ndarray) -> Bundle:
        """A new bundle with one linear combination of the given vectors per row of ``coefficients``."""

    def transform(
        self, function: Callable[..., np.ndarray], *vectors: Bundle
    ) -> Bundle:
        """A new vector, key by key: ``function`` gets some keys and each vector's ``depth`` rows for them."""

    def head(self, vector: Bundle, n_keys: int) -> np.ndarray:
        """A vector's ``depth`` rows for the keys 0 to ``n_keys - 1``."""


@dataclass(frozen=True)
class ArraySpace:
    """Bundles are matrices with one vector per row; keys are positions."""

    depth: int = 1

    def dots(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        parts = _slices(left[0].shape[1], sum(map(len, left)) * sum(map(len, right)))
        return sum(
            _stack_bundles(left, part) @ _stack_bundles(right, part).T for part in parts
        )

    def combine(
        self, bundles: Sequence[np.ndarray], coefficients: np.ndarray
    ) -> np.ndarray:
        combined = np.empty((len(coefficients), bundles[0].shape[1]))
        for part in _slices(combined.shape[1], coefficients.size):
            combined[:, part] = coefficients @ _stack_bundles(bundles, part)
        return combined

    def transform(
        self, function: Callable[..., np.ndarray], *vectors: np.ndarray
    ) -> np.ndarray:
        by_depth = [vector.reshape(self.depth, -1) for vector in vectors]
        return function(np.arange(by_depth[0].shape[1]), *by_depth).reshape(1, -1)

    def head(self, vector: np.ndarray, n_keys: int) -> np.ndarray:
        return vector.reshape(self.depth, -1)[:, :n_keys]


def _slices(length: int, work_per_coordinate: int) -> Iterator[slice]:
    step = max(TARGET_SLICE_WORK // max(work_per_coordinate, 1), MIN_SLICE_SIZE)
    return (slice(start, start + step) for start in range(0, length, step))


def _stack_bundles(bundles: Sequence[np.ndarray], part: slice) -> np.ndarray:
    return np.concatenate([bundle[:, part] for bundle in bundles])


def extend_gram_matrix(symmetric: np.ndarray, border: np.ndarray) -> np.ndarray:
    """A symmetric matrix of dot products, grown by the columns ``border`` and by the matching rows."""
    n_old = len(symmetric)
    return np.block([[symmetric, border[:n_old]], [border[:n_old].T, border[n_old:]]])
