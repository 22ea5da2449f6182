import tracemalloc

import numpy as np
import pytest

from reviewloom.linalg import blocks, reduce, table_space
from reviewloom.runtime.session import session_settings
from tests.helpers import assert_rows, frame, get_physical_plan

CELL_SCHEMA = "user_id int, product_id int, rating double"


def matrix_to_cells(matrix) -> list[tuple]:
    return [
        (user, product, float(rating))
        for (product, user), rating in np.ndenumerate(matrix)
    ]


def random_cells(n_products: int, n_users: int) -> list[tuple]:
    """Generate sparse ratings where user 0 rates every product and every user rates product 0."""
    rng = np.random.default_rng(0)
    ratings = matrix_to_cells(rng.integers(1, 6, (n_products, n_users)))
    return [cell for cell in ratings if 0 in cell[:2] or rng.random() < 0.15]


SPECTRA = {
    "flat": 1 + np.linspace(1, 0, 500) / 10,
    "repeated": np.r_[[9.0] * 7, [4.0] * 30, np.linspace(3, 0, 463)],
    "steep": 10.0 ** -np.arange(0, 250, 0.5),
    "few outliers": np.r_[[1.5] * 10, [1.0] * 50_000],
    "one giant": np.r_[1e8, np.linspace(2, 1, 499)],
    "one colossus": np.r_[1e24, np.linspace(2, 1, 499)],
    "several giants": np.r_[1e18, 1e18, 1e13, 1e6, np.linspace(2, 1, 496)],
}


def test_table_space_checkpoints_only_new_vectors_and_reads_without_shuffle(
    spark, huge_models, monkeypatch
):
    keys = spark.range(40).toDF("key")
    space = table_space.TableSpace(keys, 40)
    written_columns = []
    checkpoint = table_space.checkpoint
    monkeypatch.setattr(
        table_space,
        "checkpoint",
        lambda df: written_columns.append(df.columns) or checkpoint(df),
    )
    vectors = [
        space.attach(keys.selectExpr("key", f"array(double(key + {n}))"), 1)
        for n in range(3)
    ]
    assert [len(columns) - 1 for columns in written_columns] == [1, 1, 1]
    total = space.frame(space.combine(vectors, np.ones((1, 3))))
    assert_rows(total, [(key, [3.0 * key + 3]) for key in range(40)])
    assert "Exchange" not in get_physical_plan(total)


def test_sum_matrices_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(reduce, "MAX_FAN_IN", 3)
    total = reduce.sum_matrices(
        spark.range(0, 100, 1, 11),
        11,
        lambda batch: np.full((1, 2), len(batch)),
        (1, 2),
    )
    assert total.tolist() == [[100, 100]]


def test_vector_replication_does_not_grow_with_matrix_size(spark):
    group_counts = {
        blocks.choose_group_count(spark, 40 * n_products, n_products, 16)
        for n_products in (10**5, 10**6, 5 * 10**6)
    }
    assert group_counts == {3}
    assert (
        40 * 10**8 / blocks.choose_group_count(spark, 40 * 10**8, 10**8, 16) * 16
        <= blocks.GROUP_VALUES
    )
