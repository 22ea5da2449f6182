"""Schemas and readers for the Parquet input tables."""

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reviewloom.runtime.sizing import collect_at_most
from reviewloom.sources import folders

MAX_STOP_WORDS = 100_000

REVIEW_COLUMNS = "product_id string, title string, user_id string, helpfulness string, score string, text string"
CURATED_SCHEMA = f"{REVIEW_COLUMNS}, cat1 string, cat2 string, cat3 string"
QUARANTINE_SCHEMA = (
    "file_name string, record_text string, n_lines int, reason string, bad_line int"
)
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, payload string"

SCHEMAS = {
    "review_dump": "record_id bigint, dump_name string, file_name string, record_text string",
    "taxonomy_dump": "line_id bigint, file_name string, line_bytes binary",
    "reviews": f"review_id bigint, {REVIEW_COLUMNS}, cat1 string",
    "baskets": "basket_id bigint, customer_id string, basket array<string>",
    "basket_requests": REQUEST_SCHEMA,
    "text_requests": REQUEST_SCHEMA,
    "stop_words": "word string",
    "model_versions": (
        "version_id bigint, model_name string, registered_at timestamp, "
        "run_id string, job_id string, git_sha string, tracking_id string"
    ),
    "recommender_lists": "version_id bigint, product_id string, recommendations array<string>",
    "classifier_terms": "version_id bigint, term string, idf double, weights array<double>",
    "classifier_classes": "version_id bigint, label string, intercept double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet file or landing folder as a stream, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if folders.is_file(spark, path):
        # The file source only accepts folders and globs, so express a single file as a glob.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read the same table as :func:`read_table`, but as a stream."""
    return read_stream(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], max_files)


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted, distinct words in the ``stop_words`` table."""
    rows = collect_at_most(
        read_table(spark, data_dir, "stop_words"), MAX_STOP_WORDS, "stop words"
    )
    return sorted({row.word for row in rows})


def filter_latest_version(df: DataFrame) -> DataFrame:
    """Keep the rows with the highest ``version_id`` and drop that column."""
    latest_version = df.select(F.max("version_id")).scalar()
    return df.where(col("version_id") == latest_version).drop("version_id")


def reviews_from_frame(
    spark: SparkSession, pandas_df: pd.DataFrame, schema: str = CURATED_SCHEMA
) -> DataFrame:
    """Convert a pandas DataFrame of reviews to Spark. Columns are matched by position; missing values become null."""
    return spark.createDataFrame(
        pandas_df.astype(object).where(pandas_df.notna(), None), schema
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)
