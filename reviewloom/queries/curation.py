"""Queries for parsing the dumps, cleaning the reviews and profiling the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reviewloom.functions.records import REVIEW_FIELDS
from reviewloom.operators import curation, ordering, profiling, records, taxonomy
from reviewloom.queries.inputs import (
    EXAMPLE_PRODUCT,
    load_raw_records,
    load_taxonomy_entries,
    taxonomy_lines,
)
from reviewloom.runtime.session import new_work_folder
from reviewloom.sources.tables import read_table, union_tables


def parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six review fields from every valid record, truncating each value at its first ``": "``."""
    return records.parse_reviews(load_raw_records(spark, data_dir).drop("file_name"))


def parse_reviews_whole_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the review fields in full, flagging reviews that the default parser would truncate."""
    return records.parse_untruncated_reviews(
        load_raw_records(spark, data_dir).select("record_id", "record_text")
    )


def quarantine_malformed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write malformed records unchanged to a new table with the rejection reason, and read back their metadata."""
    output = output or new_work_folder(spark, "quarantine")
    malformed = records.find_malformed_records(load_raw_records(spark, data_dir))
    malformed.write.parquet(output)
    return (
        spark.read.schema(malformed.schema)
        .parquet(output)
        .drop("dump_name", "record_text")
    )


def union_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the reviews from all dumps and the review table, adding ``origin`` and keeping duplicates."""
    dump_reviews = parse_reviews(spark, data_dir).select(
        col("dump_name").alias("origin"), *REVIEW_FIELDS
    )
    table_reviews = read_table(spark, data_dir, "reviews").select(
        lit("reviews").alias("origin"), *REVIEW_FIELDS
    )
    return union_tables(dump_reviews, table_reviews)


def pair_taxonomy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each product ID line in the taxonomy with the full line that follows it."""
    return taxonomy.pair_taxonomy_lines(taxonomy_lines(spark, data_dir))


def parse_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product ID in the taxonomy with the first three category levels from the following line."""
    return load_taxonomy_entries(spark, data_dir)


def taxonomy_all_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all category paths for each product, including those missed by line pairing."""
    return taxonomy.parse_all_taxonomy_paths(taxonomy_lines(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw category names to normalized labels, flagging the top-level labels that the loader keeps."""
    return taxonomy.build_label_mapping(load_taxonomy_entries(spark, data_dir))


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct taxonomy entries that pass the category filter, with normalized labels."""
    return curation.clean_entries(load_taxonomy_entries(spark, data_dir))


def attach_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review with its product's raw category paths from the taxonomy."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "product_id")
    entries = load_taxonomy_entries(spark, data_dir)
    return curation.attach_categories(reviews, entries).select(
        "review_id", *entries.columns
    )


def drop_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reviews with null text; empty strings are kept."""
    return curation.drop_null_text(read_table(spark, data_dir, "reviews"))


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews with non-null text, counting the exact copies of each."""
    return curation.dedupe_reviews(drop_null_text(spark, data_dir))


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and products remaining after each stage, from the dumps to the recommender's input."""
    return profiling.curation_funnel(
        load_raw_records(spark, data_dir), load_taxonomy_entries(spark, data_dir)
    )


def dropped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reviewed products that the loader drops, with the reason for each."""
    return profiling.find_dropped_products(
        parse_reviews(spark, data_dir), load_taxonomy_entries(spark, data_dir)
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts and mean score over the curated table's category hierarchy."""
    curated = curation.curate_reviews(
        parse_reviews(spark, data_dir), load_taxonomy_entries(spark, data_dir)
    )
    return profiling.category_summary(curated)


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's title, review counts, mean score and helpfulness votes."""
    return profiling.product_rating_summary(read_table(spark, data_dir, "reviews"))


def reviews_for_product(
    spark: SparkSession, data_dir: str, product_id: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Return all reviews for the given product."""
    return curation.reviews_for_product(
        read_table(spark, data_dir, "reviews"), product_id
    )


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five reviews in arrival (``review_id``) order."""
    return ordering.preview(read_table(spark, data_dir, "reviews"), ["review_id"])
