"""Recommendation queries and audit reports for the stored recommender models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reviewloom.operators import recommender, recommender_audit
from reviewloom.operators.taxonomy import get_top_level_categories
from reviewloom.queries.inputs import (
    EXAMPLE_PRODUCT,
    load_latest_recommendations,
    load_taxonomy_entries,
)
from reviewloom.sources.model_store import RECOMMENDER
from reviewloom.sources.tables import filter_latest_version, read_table


def recommend(
    spark: SparkSession, data_dir: str, on_missing: str = "null"
) -> DataFrame:
    """Return the latest recommendations for each basket's first item; ``on_missing="error"`` fails if none exist."""
    return recommender.recommend(
        read_table(spark, data_dir, "baskets"),
        load_latest_recommendations(spark, data_dir),
        on_missing,
    )


def replay_basket_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each logged basket request against the latest model version as of the request time."""
    requests = recommender.parse_basket_requests(
        read_table(spark, data_dir, "basket_requests")
    ).distinct()
    versions = read_table(spark, data_dir, "model_versions").filter(
        col("model_name") == RECOMMENDER
    )
    responses = recommender.replay_basket_requests(
        requests, versions, read_table(spark, data_dir, "recommender_lists")
    )
    return responses.select("request_id", "version_id", "status", "predictions")


def missed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear first in a basket but have no recommendations."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("baskets", "recommender_lists", "reviews")
    )
    return recommender_audit.find_uncovered_products(*tables)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommendation lists that contain each product and the baskets it is recommended for."""
    baskets = read_table(spark, data_dir, "baskets")
    return recommender_audit.recommendation_exposure(
        baskets, load_latest_recommendations(spark, data_dir)
    )


def basket_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per version, how often recommendations for a basket's first item include another of its items."""
    baskets = read_table(spark, data_dir, "baskets")
    return recommender_audit.basket_hit_rate(
        baskets, read_table(spark, data_dir, "recommender_lists")
    )


def recommender_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's recommendations between the previous and latest model versions."""
    recommendations = read_table(spark, data_dir, "recommender_lists")
    older_versions = recommendations.filter(
        col("version_id") < recommendations.select(F.max("version_id")).scalar()
    )
    return recommender_audit.diff_versions(
        filter_latest_version(older_versions), filter_latest_version(recommendations)
    )


def neighbour_reviews(
    spark: SparkSession, data_dir: str, product_id: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Return the reviews of a product and its recommended products for manual inspection."""
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "product_id", "title", "score", "text"
    )
    return recommender_audit.get_neighbour_reviews(
        reviews, load_latest_recommendations(spark, data_dir), product_id
    )


def neighbour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of mutual recommendations."""
    return recommender_audit.find_neighbour_groups(
        load_latest_recommendations(spark, data_dir)
    )


def neighbour_category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of recommended products' categories for each top-level category."""
    categories = get_top_level_categories(load_taxonomy_entries(spark, data_dir))
    return recommender_audit.category_agreement(
        load_latest_recommendations(spark, data_dir), categories
    )


def neighbour_shared_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reviewed both products in each recommendation pair."""
    return recommender_audit.compute_user_overlap(
        load_latest_recommendations(spark, data_dir),
        read_table(spark, data_dir, "reviews"),
    )
