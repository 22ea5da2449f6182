"""Queries for training the recommender on the review table: latent factors, correlations and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators import factors, recommender, recommender_audit
from reviewloom.operators.ratings import compute_mean_ratings, build_ratings_matrix
from reviewloom.queries.inputs import load_latest_recommendations
from reviewloom.runtime.session import new_work_folder
from reviewloom.sources.tables import read_table

TARGET_RECALL = 0.96


def _factorize(
    spark: SparkSession, data_dir: str, tolerance: float = factors.EXACT
) -> factors.Factorization:
    return factors.factorize(
        build_ratings_matrix(read_table(spark, data_dir, "reviews")),
        tolerance=tolerance,
    )


def singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings matrix's ten largest singular values and their shares of its squared Frobenius norm."""
    return _factorize(spark, data_dir).spectrum()


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten latent factors for each popular product."""
    return factors.factors_by_component(_factorize(spark, data_dir).factors)


def item_factors_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate item factors, stopping once the singular values are accurate to about 1%."""
    return factors.factors_by_component(
        _factorize(spark, data_dir, factors.APPROXIMATE).factors
    )


def fold_in_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fold-in factors for products with too few reviews to be included in training."""
    mean_ratings = compute_mean_ratings(read_table(spark, data_dir, "reviews"))
    return factors.factors_by_component(
        _factorize(spark, data_dir).fold_in(mean_ratings)
    )


def item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the factor correlation of each pair in the latest stored recommendations from the current ratings."""
    pairs = recommender.list_entries(load_latest_recommendations(spark, data_dir))
    return factors.item_correlations(pairs, _factorize(spark, data_dir).factors)


def recommendation_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the recommender, write one ranked list per product to a new table, and return that table."""
    output = output or new_work_folder(spark, "lists")
    recommendations = recommender.build_recommendation_lists(
        recommender.fit_recommender(read_table(spark, data_dir, "reviews"))
    )
    recommendations.write.parquet(output)
    return spark.read.schema(recommendations.schema).parquet(output)


def top_k_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the recommendation lists and return each popular product's nine nearest neighbours, excluding itself."""
    return recommender.list_entries(recommendation_lists(spark, data_dir, output))


def top_k_neighbours_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nine approximate nearest neighbours per product, tuning the search to a measured recall of 96%."""
    return recommender.fit_recommender(
        read_table(spark, data_dir, "reviews"), recall=TARGET_RECALL
    )


def recommender_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's latest product and check whether it is a neighbour of their previous one."""
    return recommender_audit.evaluate_holdout(read_table(spark, data_dir, "reviews"))
