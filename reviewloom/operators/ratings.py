"""Filter reviews by minimum support and build the recommender's matrix of mean ratings."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reviewloom.functions.scores import mean_rating, parse_score
from reviewloom.runtime.joins import materialize_for_reuse, skew_join
from reviewloom.runtime.session import ScratchScope, materialize
from reviewloom.runtime.sizing import fits_broadcast, has_small_inputs

MIN_USER_REVIEWS = 5
MIN_PRODUCT_REVIEWS = 30
CELL_KEYS = ["user_id", "product_id"]
ITERATIONS_PER_WRITE = 4


def count_reviews(reviews: DataFrame, key: str, min_reviews: int = 1) -> DataFrame:
    """Return ``key, n_reviews`` for each non-null key with at least ``min_reviews`` rows."""
    counts = (
        reviews.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count("*").alias("n_reviews"))
    )
    return counts.filter(col("n_reviews") >= min_reviews)


def _filter_by_min_support(reviews: DataFrame, key: str, min_reviews: int) -> DataFrame:
    frequent_keys = count_reviews(reviews, key, min_reviews)
    return skew_join(
        reviews, frequent_keys, key, "left_semi", row_count="n_reviews"
    ).select(*reviews.columns)


def count_active_user_reviews(
    reviews: DataFrame, min_reviews: int = MIN_USER_REVIEWS
) -> DataFrame:
    """Return ``user_id, n_reviews`` for users with at least ``min_reviews`` rows, regardless of other column values."""
    return count_reviews(reviews, "user_id", min_reviews)


def count_popular_product_reviews(
    reviews: DataFrame, min_reviews: int = MIN_PRODUCT_REVIEWS
) -> DataFrame:
    """Return ``product_id, n_reviews`` for products with at least ``min_reviews`` rows."""
    return count_reviews(reviews, "product_id", min_reviews)


def filter_active_users(
    reviews: DataFrame, min_reviews: int = MIN_USER_REVIEWS
) -> DataFrame:
    """Keep the rows of the users returned by :func:`count_active_user_reviews`."""
    return _filter_by_min_support(reviews, "user_id", min_reviews)


def filter_popular_products(
    reviews: DataFrame, min_reviews: int = MIN_PRODUCT_REVIEWS
) -> DataFrame:
    """Keep the rows of the products returned by :func:`count_popular_product_reviews`."""
    return _filter_by_min_support(reviews, "product_id", min_reviews)


def apply_support_thresholds(
    reviews: DataFrame,
    min_user: int = MIN_USER_REVIEWS,
    min_product: int = MIN_PRODUCT_REVIEWS,
) -> DataFrame:
    """Filter to active users, then to popular products among the remaining rows. Each filter is applied once."""
    return filter_popular_products(filter_active_users(reviews, min_user), min_product)


def select_ratings(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, the user and product ids, and the score as a float (null if it cannot be parsed)."""
    return reviews.select(
        *extra_cols, *CELL_KEYS, parse_score(col("score")).alias("score")
    )


def drop_null_ids(reviews: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``product_id``."""
    return reviews.filter(col("user_id").isNotNull() & col("product_id").isNotNull())


def compute_mean_ratings(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """``user_id, product_id, n_reviews, rating`` and the aggregates ``also``, for each pair with a review."""
    rating = mean_rating(col("score"))
    return (
        drop_null_ids(reviews)
        .groupBy(*CELL_KEYS)
        .agg(count("*").alias("n_reviews"), *extra_aggs, rating.alias("rating"))
    )


def build_ratings_matrix(
    reviews: DataFrame,
    min_user: int = MIN_USER_REVIEWS,
    min_product: int = MIN_PRODUCT_REVIEWS,
    holdout_pairs: DataFrame | None = None,
) -> DataFrame:
    """Build the long-format matrix of mean ratings from reviews that meet the support thresholds. Missing cells are 0.

    Reviews are scanned once, and both thresholds apply to the aggregated cells. Reviews with a null product still count
    towards their user. The ``user_id, product_id`` pairs in ``holdout_pairs`` are excluded before support is counted.
    """
    agg_exprs = count("*").alias("n_reviews"), mean_rating(col("score")).alias("rating")
    cells = (
        reviews.filter(col("user_id").isNotNull()).groupBy(*CELL_KEYS).agg(*agg_exprs)
    )
    if holdout_pairs is not None:
        # The cells are already partitioned by the join key and unique on it, so they need no shuffle or salting.
        cells = cells.join(holdout_pairs, CELL_KEYS, "left_anti")
    cells = materialize(cells, id_columns=CELL_KEYS)
    users = _find_keys_with_min_support(cells, "user_id", min_user)
    active_cells = skew_join(
        drop_null_ids(cells), users, "user_id", "left_semi", row_count=users
    )
    if not (fits_broadcast(users) or has_small_inputs(cells)):
        # Materialize so that the product count and the product filter don't each repeat the shuffle by user.
        active_cells = materialize(active_cells, id_columns=CELL_KEYS)
    products = _find_keys_with_min_support(active_cells, "product_id", min_product)
    return skew_join(
        active_cells, products, "product_id", "left_semi", row_count=products
    ).select(*cells.columns)


def _find_keys_with_min_support(
    cells: DataFrame, key: str, min_reviews: int
) -> DataFrame:
    """Return ``key, n_rows`` for each key with at least ``min_reviews`` reviews, where ``n_rows`` is its cell count."""
    key_counts = cells.groupBy(key).agg(
        F.sum("n_reviews").alias("support"), count("*").alias("n_rows")
    )
    return materialize_for_reuse(
        key_counts.filter(col("support") >= min_reviews).drop("support")
    )


def compute_k_core(
    reviews: DataFrame,
    min_user: int = MIN_USER_REVIEWS,
    min_product: int = MIN_PRODUCT_REVIEWS,
) -> DataFrame:
    """Return the largest subset of rows in which all users and products meet their thresholds simultaneously.

    Alternately prunes users and products below their thresholds from the cell counts until an iteration finds none.
    Later iterations prune few keys, so those keys are broadcast and the anti join does not shuffle the cells.
    """
    valid_reviews = drop_null_ids(reviews)
    with ScratchScope(reviews.sparkSession) as scratch:
        cells = materialize(valid_reviews.groupBy(*CELL_KEYS).count())
        for iteration, (key, threshold) in enumerate(
            itertools.cycle(zip(CELL_KEYS, (min_user, min_product))), 1
        ):
            pruned_keys = materialize(
                cells.groupBy(key)
                .agg(F.sum("count").alias("n"))
                .filter(col("n") < threshold)
                .select(key)
            )
            if iteration > 1 and pruned_keys.isEmpty():
                break
            cells = skew_join(cells, pruned_keys, key, "left_anti")
            if iteration % ITERATIONS_PER_WRITE == 0 or not fits_broadcast(pruned_keys):
                cells = materialize(cells)
                scratch.release(cells)
        scratch.keep(cells)
    return skew_join(
        valid_reviews, cells, CELL_KEYS, "left_semi", row_count="count"
    ).select(*reviews.columns)
