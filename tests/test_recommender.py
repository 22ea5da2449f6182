"""The reports that fit the recommender, against a dense decomposition of the same ratings."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from reviewloom.operators import recommender
from reviewloom.operators.recommender import recommend
from reviewloom.queries import factors
from reviewloom.queries.ratings_sql import RATING, RATING_CTES
from reviewloom.queries.recommendations_sql import RECOMMENDATION_CTES
from reviewloom.runtime.joins import SaltedRows
from tests import brute_force
from tests.brute_force import DenseSvd, explode_factors
from tests.helpers import assert_rows, frame, collect_rows, run_sql, sample_dir

CELLS_SQL = f"{RATING_CTES} SELECT user_id, product_id, rating FROM cells"


def dense_svd(data_dir: str) -> DenseSvd:
    return DenseSvd(collect_rows(run_sql(data_dir, f"WITH {CELLS_SQL}")))


def test_singular_values(spark, odd_dir):
    svd = dense_svd(odd_dir)
    expected = [
        (i, float(value), float(value**2 / np.sum(svd.matrix**2)))
        for i, value in enumerate(svd.values, 1)
    ]
    assert_rows(factors.singular_values(spark, odd_dir), expected)


def test_item_factors(spark):
    data_dir = sample_dir("sf0.01")
    assert_rows(
        factors.item_factors(spark, data_dir),
        explode_factors(dense_svd(data_dir).factors),
        1e-7,
    )


def test_approximate_factors_are_a_projection_that_keeps_the_energy(spark):
    data_dir = sample_dir("sf0.01")
    svd = dense_svd(data_dir)
    found = np.array(
        [
            row[2]
            for row in sorted(
                collect_rows(factors.item_factors_approximate(spark, data_dir))
            )
        ]
    )
    found = found.reshape(len(svd.products), 10)
    lengths = np.linalg.norm(found, axis=0)
    assert lengths == pytest.approx(svd.values, rel=0.01) and np.all(
        np.diff(lengths) <= 0
    )
    assert 0.99 < np.sum(lengths**2) / np.sum(svd.values**2) <= 1 + 1e-12
    over_users = np.linalg.pinv(svd.matrix) @ found
    assert over_users.T @ over_users == pytest.approx(np.eye(10), abs=1e-8)
    assert np.all(found.max(axis=0) >= -found.min(axis=0))


def test_neighbours_and_their_written_lists(spark, odd_dir, tmp_path):
    exact = dense_svd(odd_dir).factors
    assert_rows(
        factors.top_k_neighbours(spark, odd_dir, str(tmp_path / "lists")),
        brute_force.find_neighbours(exact),
        1e-7,
    )
    written = spark.read.parquet(str(tmp_path / "lists")).drop("similarities")
    assert_rows(written, brute_force.build_neighbour_lists(exact).items())


def test_approximate_neighbours_of_a_small_catalogue_are_exact(spark):
    data_dir = sample_dir("sf0.01")
    expected = brute_force.find_neighbours(dense_svd(data_dir).factors)
    assert_rows(factors.top_k_neighbours_approximate(spark, data_dir), expected, 1e-7)


@pytest.mark.parametrize("score", ["1000000", "10000000", "1200000000"])
def test_one_absurd_score_does_not_empty_the_recommender(spark, tmp_path, score):
    spoiled = f"""
        WITH {RATING_CTES}
        SELECT * REPLACE (if(review_id = (SELECT min(review_id) FROM supported), '{score}', score) AS score)
        FROM reviews"""
    pq.write_table(run_sql(sample_dir("sf0.01"), spoiled), tmp_path / "reviews.parquet")
    svd = dense_svd(str(tmp_path))
    assert svd.values[0] > 1000 * svd.values[9]
    assert_rows(
        factors.item_factors(spark, str(tmp_path)), explode_factors(svd.factors), 1e-6
    )
    assert factors.top_k_neighbours(spark, str(tmp_path)).count() == 9 * len(
        svd.products
    )


def test_correlations_of_the_stored_lists(spark, odd_dir):
    known = brute_force.compute_correlations(dense_svd(odd_dir).factors)
    pairs = collect_rows(
        run_sql(odd_dir, f"WITH {RECOMMENDATION_CTES} SELECT * FROM list_entries")
    )
    expected = [
        (product, rank, other, known.get(product, {}).get(other))
        for product, rank, other in pairs
    ]
    assert_rows(factors.item_correlations(spark, odd_dir), expected, 1e-7)


def test_cold_products_are_projected_on_the_user_vectors(
    spark, odd_dir, any_model_size
):
    svd = dense_svd(odd_dir)
    cells = collect_rows(
        run_sql(
            odd_dir, f"SELECT user_id, product_id, {RATING} FROM reviews GROUP BY ALL"
        )
    )
    cold = sorted(
        {product for user, product, _ in cells if user in svd.users}
        - {None, *svd.products}
    )
    expected = dict(zip(cold, svd.rows_for(cold, cells) @ svd.user_vectors))
    assert_rows(
        factors.fold_in_products(spark, odd_dir), explode_factors(expected), 1e-7
    )


def test_the_holdout_hides_each_users_latest_product(spark, odd_dir):
    steps = """
        named AS (SELECT * FROM main.reviews WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
        targets AS (SELECT user_id, arg_max(product_id, review_id) AS target_id FROM named GROUP BY ALL),
        tests AS (
            SELECT user_id, arg_max(product_id, review_id) AS seed_id, target_id
            FROM named JOIN targets USING (user_id) WHERE product_id <> target_id GROUP BY ALL
        ),
        reviews AS (FROM named ANTI JOIN tests ON named.user_id = tests.user_id AND product_id = target_id)"""
    lists = brute_force.build_neighbour_lists(
        DenseSvd(collect_rows(run_sql(odd_dir, f"WITH {steps}, {CELLS_SQL}"))).factors
    )
    expected = [
        (
            user,
            seed,
            target,
            seed in lists,
            lists[seed].index(target) + 1 if target in lists.get(seed, ()) else None,
        )
        for user, seed, target in collect_rows(
            run_sql(odd_dir, f"WITH {steps} SELECT * FROM tests")
        )
    ]
    assert_rows(factors.recommender_holdout(spark, odd_dir), expected)


def test_hiding_products_takes_no_join_of_the_reviews(
    spark, odd_dir, no_broadcast_joins, monkeypatch
):
    joined, of = [], SaltedRows.of
    monkeypatch.setattr(
        SaltedRows,
        "of",
        lambda rows, *rest: joined.extend(rows.columns) or of(rows, *rest),
    )
    test_the_holdout_hides_each_users_latest_product(spark, odd_dir)
    assert "rating" in joined and "score" not in joined


@pytest.mark.parametrize(
    "report",
    [
        factors.top_k_neighbours,
        factors.fold_in_products,
        factors.item_correlations,
        factors.recommender_holdout,
    ],
)
def test_no_reviews_give_no_rows(spark, empty_dir, report):
    assert report(spark, empty_dir).isEmpty()


def test_only_the_first_item_of_a_basket_counts(spark):
    lists = frame(
        spark, [("A", ["B", "D"])], "product_id string, recommendations array<string>"
    )
    baskets = frame(
        spark,
        [(1, ["A", "B"]), (2, []), (3, ["Z", "A"])],
        "basket_id int, basket array<string>",
    )
    assert_rows(
        recommend(baskets, lists),
        [(1, "A", ["B", "D"]), (2, None, None), (3, "Z", None)],
    )
    assert (
        recommend(baskets.filter("basket_id = 1"), lists, on_missing="error").count()
        == 1
    )
    for basket_id, complaint in (
        (2, "an empty basket"),
        (3, "no recommendations for Z"),
    ):
        with pytest.raises(PySparkException, match=complaint):
            recommend(
                baskets.filter(f"basket_id = {basket_id}"), lists, on_missing="error"
            ).count()
