"""Dense, brute-force reference implementations of both models, used to verify the Spark jobs."""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence

import numpy as np


class DenseSvd:
    """SVD of ``(user, product, rating)`` cells, with signs chosen so each component's largest factor is positive."""

    def __init__(self, cells: Sequence[tuple], rank: int = 10):
        self.users, self.products = (
            sorted({cell[axis] for cell in cells}) for axis in (0, 1)
        )
        self.matrix = self.rows_for(self.products, cells)
        u, sigma, vt = np.linalg.svd(self.matrix, full_matrices=False)
        rank = min(rank, np.count_nonzero(sigma > 1e-13 * sigma[0]))
        signs = np.sign(u[np.abs(u).round(10).argmax(axis=0), np.arange(len(sigma))])[
            :rank
        ]
        self.values = sigma[:rank]
        self.user_vectors = vt[:rank].T * signs
        self.factors = dict(zip(self.products, u[:, :rank] * signs * self.values))

    def rows_for(self, products: Sequence, cells: Iterable[tuple]) -> np.ndarray:
        ratings = {(user, product): rating for user, product, rating in cells}
        return np.array(
            [
                [ratings.get((user, product), 0.0) for user in self.users]
                for product in products
            ]
        )


def explode_factors(factors: dict) -> list[tuple]:
    return [
        (product, i + 1, float(value))
        for product, row in factors.items()
        for i, value in enumerate(row)
    ]


def compute_correlations(factors: dict) -> dict[object, dict[object, float]]:
    """Compute pairwise Pearson correlations between products with non-constant factors."""
    products = [
        product for product in sorted(factors) if np.std(factors[product]) > 1e-9
    ]
    matrix = np.corrcoef([factors[product] for product in products]).reshape(
        len(products), len(products)
    )
    return {
        product: dict(zip(products, row.tolist()))
        for product, row in zip(products, matrix)
    }


def find_neighbours(factors: dict, k: int = 9) -> list[tuple]:
    """Return each product's top ``k`` ``(product, rank, neighbour, similarity)`` rows by exhaustive search."""
    rows = []
    for product, correlations in compute_correlations(factors).items():
        ranked = sorted(
            (-round(score, 10), neighbour, score)
            for neighbour, score in correlations.items()
            if neighbour != product
        )
        rows += [
            (product, rank, neighbour, score)
            for rank, (_, neighbour, score) in enumerate(ranked[:k], 1)
        ]
    return rows


def build_neighbour_lists(factors: dict) -> dict[object, list]:
    neighbours_by_product = {}
    for product, _, neighbour, _ in find_neighbours(factors):
        neighbours_by_product.setdefault(product, []).append(neighbour)
    return neighbours_by_product


class DenseClassifier:
    """Logistic regression on TF-IDF features, fitted to convergence with Newton's method."""

    def __init__(
        self,
        texts: Sequence[str],
        labels: Sequence[str],
        stop_words: Collection[str],
        c: float = 1.0,
    ):
        doc_freq = Counter(
            term
            for text in texts
            for term in set(self._tokens(text))
            if term not in stop_words
        )
        self.idf = {
            term: math.log((1 + len(texts)) / (1 + doc_freq[term])) + 1
            for term in sorted(doc_freq)
        }
        self.labels, self._c = sorted(set(labels)), c
        self._x, self._y = self._features(texts), np.equal.outer(labels, self.labels)
        self._penalised = np.append(np.ones(len(self.idf)), 0)[:, np.newaxis]
        # A binomial model has a single weight per term, so its first label's weights stay at zero.
        self._free = np.array(
            [0, 1] if len(self.labels) == 2 else [1] * len(self.labels)
        )
        self.weights = np.zeros((len(self.idf) + 1, len(self.labels)))
        while np.abs(gradient := self._gradient()).max() > 1e-6:
            step = self._newton_step(gradient)
            while (
                self.objective(self.weights - step)
                > self.objective(self.weights) + 1e-9
            ):
                step /= 2
            self.weights -= step

    def probabilities(self, texts: Sequence[str]) -> list[dict[str, float]]:
        return [
            dict(zip(self.labels, row))
            for row in self._softmax(self._features(texts) @ self.weights).tolist()
        ]

    def objective(self, weights: np.ndarray) -> float:
        """Compute the L2-regularised log loss. ``weights`` has one row per sorted term, then a row of intercepts."""
        loss = -np.log(self._softmax(self._x @ weights)[self._y]).sum()
        return self._c * loss + np.sum(self._penalised * weights**2) / 2

    @staticmethod
    def _tokens(text: str) -> list[str]:
        return re.findall(r"\w\w+", text.lower())

    @staticmethod
    def _softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)

    def _features(self, texts: Sequence[str]) -> np.ndarray:
        term_freqs = [Counter(self._tokens(text)) for text in texts]
        tfidf = np.array(
            [[tf[term] * idf for term, idf in self.idf.items()] for tf in term_freqs]
        )
        return np.column_stack(
            [
                tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1),
                np.ones(len(tfidf)),
            ]
        )

    def _gradient(self) -> np.ndarray:
        errors = self._softmax(self._x @ self.weights) - self._y
        return (
            self._c * self._x.T @ errors + self._penalised * self.weights
        ) * self._free

    def _newton_step(self, gradient: np.ndarray) -> np.ndarray:
        probs = self._softmax(self._x @ self.weights)
        step = np.zeros_like(gradient)
        residual = gradient
        direction = gradient
        while np.sum(residual**2) > 1e-4 * np.sum(gradient**2):
            weighted_delta = probs * (self._x @ direction)
            hessian_product = (
                self._c
                * self._x.T
                @ (weighted_delta - probs * weighted_delta.sum(axis=1, keepdims=True))
            )
            hessian_product = (
                hessian_product + self._penalised * direction
            ) * self._free
            step_size = np.sum(residual**2) / np.sum(direction * hessian_product)
            step = step + step_size * direction
            next_residual = residual - step_size * hessian_product
            direction = next_residual + direction * np.sum(next_residual**2) / np.sum(
                residual**2
            )
            residual = next_residual
        return step


def assert_near_optimal(
    predictions: Iterable[tuple[str, float]], optimal_probs: Iterable[dict[str, float]]
) -> None:
    """Assert that each ``(label, probability)`` matches the optimal model and is its top prediction, within 0.005."""
    for (label, probability), expected in zip(predictions, optimal_probs, strict=True):
        assert abs(probability - expected[label]) < 0.005
        assert max(expected.values()) - expected[label] < 0.005
