import pytest
from reviewloom.operators.ratings import compute_k_core, build_ratings_matrix
from reviewloom.queries import text
from reviewloom.queries.text_sql import TERM_CTES
from reviewloom.runtime.session import session_settings
from tests.helpers import assert_rows, frame, collect_rows, run_sql, sample_dir

CELL_SCHEMA = "user_id string, product_id string, rating double"
CELLS = [
    ("u1", "A", 5.0),
    ("u1", "a", 1.0),
    ("u2", "b.`c", 3.0),
    ("u3", "user_id", 0.0),
]


def test_users_are_filtered_first_and_each_filter_applies_once(spark):
    rows = [
        ("u1", "A", "5.0"),
        ("u1", "B", "3.0"),
        ("u2", "A", "4.0"),
        ("u2", "A", "2.0"),
        ("u3", "B", "1.0"),
    ]
    rows += [
        ("u4", "A", "n/a"),
        ("u4", None, "5.0"),
        (None, "B", "5.0"),
        (None, "B", "5.0"),
    ]
    ratings_df = build_ratings_matrix(
        frame(spark, rows, "user_id string, product_id string, score string"), 2, 2
    )
    assert_rows(
        ratings_df, [("u1", "A", 1, 5.0), ("u2", "A", 2, 3.0), ("u4", "A", 1, 0.0)]
    )


def test_k_core_prunes_chain_iteratively(spark):
    core = [(user, product) for user in (0, 1) for product in (0, 1)]
    chain = [(user, product) for user in range(2, 8) for product in (user - 1, user)]
    assert_rows(
        compute_k_core(frame(spark, core + chain, "user_id int, product_id int"), 2, 2),
        core,
    )


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def test_approximate_training_sizes_are_within_five_percent(spark, data_dir):
    sql = f"""
        WITH {TERM_CTES}
        SELECT cat1, count(DISTINCT review_id) AS n, count(DISTINCT user_id), count(DISTINCT product_id),
            count(DISTINCT term)
        FROM documents LEFT JOIN term_counts USING (review_id) WHERE cat1 IS NOT NULL
        GROUP BY ROLLUP (cat1) HAVING n > 0"""
    exact = {label: sizes for label, *sizes in collect_rows(run_sql(data_dir, sql))}
    estimated = {
        label: sizes
        for label, *sizes in collect_rows(
            text.approximate_training_size(spark, data_dir)
        )
    }
    assert estimated.keys() == exact.keys()
    for label, (n_rows, *estimates) in estimated.items():
        assert n_rows == exact[label][0]
        assert estimates == pytest.approx(exact[label][1:], rel=0.05, abs=2)
