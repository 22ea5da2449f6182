import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from reviewloom.llm import queries, vector_search
from reviewloom.llm.queries_sql import EMBEDDING_NEIGHBOURS_SQL
from reviewloom.llm.vector_search import (
    find_nearest_neighbours,
    quantize,
    compute_score_bounds,
)
from tests.helpers import assert_matches_sql, assert_rows, sample_dir
from tests.llm.corpora import documents

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        }
        scored = sorted(
            (-float(np.cumsum(np.multiply(query, vector))[-1]), vec_id)
            for vec_id, vector in candidates.items()
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("width", [1, 64, 1500])
def test_score_bounds_are_valid_and_tight(width):
    rng = np.random.default_rng(width)
    left, right = (
        rng.normal(size=(n, width)) * 10.0 ** rng.integers(-30, 30, (n, 1))
        for n in (40, 70)
    )
    lower, upper = compute_score_bounds(quantize(left), quantize(right))
    assert np.all((lower <= left @ right.T) & (left @ right.T <= upper))
    assert np.all(
        upper - lower
        < 0.05 * np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@pytest.mark.parametrize(
    ("block_values", "tile_candidates"), [(400, 4096), (2**20, 4096), (2**20, 7)]
)
def test_matches_brute_force_with_ties_and_invalid_rows(
    spark, monkeypatch, block_values, tile_candidates
):
    monkeypatch.setattr(vector_search, "TILE_CANDIDATES", tile_candidates)
    rng = np.random.default_rng(1)
    valid = {
        n - 50: (rng.normal(size=8) * rng.choice([1e-6, 1, 3])).tolist()
        for n in range(200)
    }
    valid |= {n: [9.0] * 8 for n in range(200, 300)}
    valid |= {n: (9 + rng.normal(size=8) * 1e-7).tolist() for n in range(300, 330)}
    valid |= {400: [1.0, 2.0], 401: [2.0, 1.0], 404: [1.0]}
    invalid = [
        None,
        [],
        [0.0] * 8,
        [None, *[1.0] * 7],
        [math.nan] * 8,
        [math.inf] * 8,
        [-math.inf, *[1.0] * 7],
    ]
    rows = [
        *valid.items(),
        (0, valid[0]),
        (None, [99.0] * 8),
        *zip(range(1000, 2000, 4), invalid),
    ]

    vectors = documents(spark, rows, SCHEMA)
    neighbours = find_nearest_neighbours(
        vectors.filter(col("vec_id") % 4 == 0), vectors, 20, block_values
    )
    assert_rows(
        neighbours,
        brute_force_knn(valid, [n for n in valid if n % 4 == 0], 20),
        tolerance=0,
    )


def test_empty_queries_or_candidates(spark):
    empty_df = documents(spark, [], SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], SCHEMA)
    assert find_nearest_neighbours(empty_df, single_row_df, 3).isEmpty()
    assert find_nearest_neighbours(single_row_df, empty_df, 3).isEmpty()


def test_report_matches_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.embedding_neighbours(spark, data_dir),
        data_dir,
        EMBEDDING_NEIGHBOURS_SQL,
    )
