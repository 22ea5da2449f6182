"""Helpers for corpus tables and for the intermediate tables that truncate lineage in long jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from reviewloom.runtime.session import materialize, session_settings

WRITE_SETTINGS = {
    # Shuffle files are never reread once a table is written, and text shuffles are as large as the corpus.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text`` from rows with a non-null id. Other columns are dropped to avoid name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty()).filter(
        isnotnull("doc_id")
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its shuffle files."""
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        return materialize(df)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to a Parquet table that outlives the job, using the same settings as :func:`stored`."""
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        df.write.parquet(path)


def deduplicate_by_group(
    docs: DataFrame, candidates: DataFrame, group_col: str
) -> DataFrame:
    """Return one full row of ``docs`` for each value of ``group_col`` in ``candidates``.

    ``candidates`` has a ``doc_id, text_hash`` for each row of ``docs`` with its group's selected id, where the hash
    is the ``xxhash64`` of the full text. Only rows with duplicate keys incur the cost of ``dropDuplicates``.
    """
    join_keys = ["doc_id", "text_hash"]
    counts = candidates.groupBy(group_col, *join_keys).count()
    selected = stored(
        counts.groupBy(group_col).agg(
            *(min_by(c, "text_hash").alias(c) for c in [*join_keys, "count"])
        )
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64(text_or_empty()).alias("text_hash")
    )
    deduped = keyed_docs.join(
        selected.filter(col("count") == 1), join_keys, "left_semi"
    )
    duplicate_keys = selected.filter(col("count") > 1)
    if not duplicate_keys.isEmpty():
        deduped = deduped.unionByName(
            keyed_docs.join(duplicate_keys, join_keys, "left_semi").dropDuplicates(
                join_keys
            )
        )
    return deduped.select("row.*")
