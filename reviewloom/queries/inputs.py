"""Input loaders shared by multiple reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reviewloom.operators.classifier import Classifier
from reviewloom.operators.taxonomy import parse_taxonomy
from reviewloom.runtime.sizing import ensure_min_partitions
from reviewloom.sources.dumps import decode_lines
from reviewloom.sources.tables import filter_latest_version, read_table

EXAMPLE_PRODUCT = "B00RDR2E9B"


def load_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews with non-null text, partitioned across all cores for tokenization."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "reviews"), "review_id"
    ).filter(col("text").isNotNull())


def load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review records, partitioned across all cores for parsing."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "review_dump"), "record_id"
    )


def taxonomy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and decode the lines of the taxonomy dump."""
    return decode_lines(read_table(spark, data_dir, "taxonomy_dump"))


def load_taxonomy_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the taxonomy entries with their raw category names."""
    return parse_taxonomy(taxonomy_lines(spark, data_dir))


def load_latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recommendation lists of the latest stored recommender."""
    return filter_latest_version(read_table(spark, data_dir, "recommender_lists"))


def load_stored_classifier(
    spark: SparkSession, data_dir: str, version_id: int | None = None
) -> Classifier:
    """Load a stored classifier, defaulting to the latest version."""
    terms = read_table(spark, data_dir, "classifier_terms")
    classes = read_table(spark, data_dir, "classifier_classes")
    if version_id is None:
        version_id = classes.agg(F.max("version_id")).first()[0]
    version_filter = col("version_id") == version_id
    return Classifier.from_tables(
        terms.filter(version_filter), classes.filter(version_filter)
    )
