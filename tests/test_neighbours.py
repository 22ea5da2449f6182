import random

import numpy as np
import pytest
from reviewloom.operators.components import connected_components
from reviewloom.operators.recommender import build_recommendation_lists
from reviewloom.runtime.session import session_settings
from tests.helpers import assert_rows, frame

SMALL_FACTORS = {
    "A": [1, 2, 3],
    "B": [2, 4, 6],
    "C": [3, 2, 1],
    "D": [1, 3, 2],
    "E": [5, 5, 5],
}


def make_factors_df(spark, factors: dict):
    rows = [
        (product, [float(value) for value in vector])
        for product, vector in factors.items()
    ]
    return frame(spark, rows, "product_id string, factors array<double>")


def random_factors(n: int) -> dict:
    return {
        f"p{i:05}": vector
        for i, vector in enumerate(np.random.default_rng(0).standard_normal((n, 10)))
    }


def test_connected_components_handles_long_chains_across_partitions(
    spark, no_broadcast_joins
):
    nodes = random.Random(0).sample(range(3000), 3000)
    chain, star = nodes[:2000], nodes[2000:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star), (5000, 5000)]
    random.Random(1).shuffle(edges)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots_df = connected_components(frame(spark, edges, "a int, b int"))
    assert_rows(
        roots_df,
        [
            (node, min(component))
            for component in (chain, star)
            for node in sorted(component)[1:]
        ],
    )
