"""Incremental ingestion of files, records and reviews into the training input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json
from pyspark.sql.streaming import StreamingQuery

from reviewloom.functions.records import REVIEW_FIELDS, fingerprint
from reviewloom.operators.curation import attach_categories, clean_entries
from reviewloom.operators.ratings import CELL_KEYS, compute_mean_ratings
from reviewloom.operators.records import validate_records, split_valid_and_malformed
from reviewloom.runtime.session import materialize
from reviewloom.sources.dumps import read_text_archives
from reviewloom.sources.tables import CURATED_SCHEMA, QUARANTINE_SCHEMA
from reviewloom.streaming.copies import deduplicate_stream
from reviewloom.streaming.sinks import AppendTable, UpsertTable, start_foreach_batch

FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
FILES_PER_BATCH = 10_000


def get_ingested_lines_table(folder: str) -> AppendTable:
    """Return the output table of :func:`ingest_new_files`."""
    return AppendTable(f"{folder}/lines", "file_name string, line_bytes binary")


def ingest_new_files(
    spark: SparkSession, landing_path: str, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that ingests each plain or gzipped text file once, preserving its lines byte for byte.

    Only the paths of new files are streamed, because Spark's text source drops a leading byte-order mark.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            get_ingested_lines_table(folder).append(
                read_text_archives(spark, paths), batch_id
            )

    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return start_foreach_batch(
        reader.load(landing_path, "binaryFile", FILES_SCHEMA).select("path"),
        folder,
        write_batch,
        interval,
    )


def get_curated_reviews_table(folder: str) -> AppendTable:
    """Return the output table of :func:`stream_curated_reviews`."""
    return AppendTable(f"{folder}/curated", CURATED_SCHEMA)


def get_quarantine_table(folder: str) -> AppendTable:
    """Return the table of records that :func:`stream_curated_reviews` could not parse."""
    return AppendTable(f"{folder}/quarantine", QUARANTINE_SCHEMA)


def stream_curated_reviews(
    records: DataFrame,
    taxonomy_entries: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends new reviews from raw records to the curated table and quarantines malformed ones.

    The state store holds one fingerprint per distinct review, so duplicates are dropped however late they arrive,
    and a micro-batch never reads the target table.
    """
    categories = materialize(clean_entries(taxonomy_entries))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, malformed_df = split_valid_and_malformed(batch_df)
        get_curated_reviews_table(folder).append(
            attach_categories(valid_df, categories), batch_id
        )
        get_quarantine_table(folder).append(malformed_df, batch_id)

    validated_df = validate_records(records).withColumn(
        "fingerprint", fingerprint(*REVIEW_FIELDS, to_json("rejected"))
    )
    return start_foreach_batch(
        deduplicate_stream(validated_df, "fingerprint").drop("fingerprint"),
        folder,
        write_batch,
        interval,
    )


def get_ratings_table(folder: str) -> UpsertTable:
    """Return the output table of :func:`stream_rating_upserts`."""
    schema = "user_id string, product_id string, n_reviews bigint, last_review_id bigint, rating double"
    return UpsertTable(f"{folder}/ratings", schema, CELL_KEYS)


def stream_rating_upserts(
    reviews: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the mean rating per user and product. Each batch writes only the updated pairs."""
    ratings = compute_mean_ratings(reviews, F.max("review_id").alias("last_review_id"))
    return start_foreach_batch(
        ratings, folder, get_ratings_table(folder).upsert, interval
    )
