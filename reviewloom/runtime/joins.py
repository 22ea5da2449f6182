"""Skew-aware joins for data where one key, such as the placeholder user or a best seller, dominates the large side.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That excludes
joins with an aggregate on the same key, the usual case here, so hot keys are salted explicitly.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reviewloom.runtime.session import materialize, get_shuffle_partitions
from reviewloom.runtime.sizing import fits_broadcast, has_small_inputs

log = logging.getLogger(__name__)

MIN_ROWS_PER_SALT = 10_000
SALTS_PER_PARTITION = 4
SALT = "_salt"
N_SALTS = "_n_salts"
KEY_HASH = "_key_hash"


def skew_join(
    rows: DataFrame,
    right_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_count: str | DataFrame | None = None,
    costly_rows: bool = False,
) -> DataFrame:
    """Run ``rows.join(right_df, on, how)`` with skew handling. Supports inner, left, semi and anti joins.

    A small ``right_df`` is broadcast. Otherwise the hot keys of ``rows`` are counted and salted, which scans ``rows``
    twice; set ``costly_rows`` to materialize it first. Pass ``row_count`` to skip the counting scan: either the name
    of a ``right_df`` column with per-key counts of ``rows``, or a DataFrame of keys whose ``n_rows`` sum to each
    key's row count. Streaming DataFrames cannot be counted up front; to salt one, join each micro-batch.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(right_df):
        return rows.join(broadcast(right_df), keys, how)
    if rows.isStreaming or has_small_inputs(rows):
        return rows.join(right_df, keys, how)
    if isinstance(row_count, str):
        right_df = materialize(right_df)
        return skew_join(
            rows,
            right_df,
            keys,
            how,
            right_df.select(*keys, col(row_count).alias("n_rows")),
        )
    if row_count is None and costly_rows:
        rows = materialize(rows)
    return SaltedRows.of(rows, keys, row_count).join(right_df, how)


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame to avoid recomputation, unless its inputs are small."""
    return df if has_small_inputs(df) else materialize(df)


@dataclass(frozen=True)
class SaltedRows:
    """The large side of a join, with each hot key salted in proportion to its row count."""

    rows: DataFrame
    keys: list[str]
    hot_keys: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: list[str], counts: DataFrame | None = None
    ) -> "SaltedRows":
        """Salt the hot keys of ``rows``. ``counts`` optionally provides precomputed ``n_rows`` per key."""
        hot_keys = _find_hot_keys(
            rows.select(*keys, lit(1).alias("n_rows")) if counts is None else counts,
            keys,
        )
        if hot_keys is None:
            return cls(rows, keys, None)
        # Derive the salt from the input partition ID: unlike a random number, it is stable across
        # task retries, and unlike a row hash, it also distributes duplicate rows.
        salted = _with_salt_count(rows, keys, hot_keys).withColumn(
            SALT, spark_partition_id() % col(N_SALTS)
        )
        return cls(salted.drop(N_SALTS), keys, hot_keys)

    @property
    def join_keys(self) -> list[str]:
        return self.keys if self.hot_keys is None else [*self.keys, SALT]

    def arranged(self) -> "SaltedRows":
        """Repartition and sort by the join keys so that, once cached, repeated joins shuffle only the other side."""
        return replace(
            self,
            rows=self.rows.repartition(*self.join_keys).sortWithinPartitions(
                *self.join_keys
            ),
        )

    def join(self, right_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``right_df``, replicating its hot-key rows once per salt value."""
        if self.hot_keys is not None:
            salts = explode(sequence(lit(0), col(N_SALTS) - 1))
            right_df = (
                _with_salt_count(right_df, self.keys, self.hot_keys)
                .withColumn(SALT, salts)
                .drop(N_SALTS)
            )
        return self.rows.join(right_df, self.join_keys, how).drop(SALT)


def _find_hot_keys(counts: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hash and salt count of each key that exceeds the salt bucket size, or None if there are none.

    There cannot be more hot keys than buckets, which bounds the data collected and broadcast.
    """
    spark = counts.sparkSession
    n_buckets = SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    hashed = counts.select(xxhash64(*keys).alias(KEY_HASH), "n_rows")
    with_total = hashed.rollup(KEY_HASH).agg(F.sum("n_rows").alias("n_rows"))
    top_counts = (
        with_total.filter(col("n_rows") > MIN_ROWS_PER_SALT)
        .orderBy(desc("n_rows"))
        .take(n_buckets + 1)
    )
    sizes = dict(top_counts)
    bucket_size = max(MIN_ROWS_PER_SALT, sizes.pop(None, 0) / n_buckets)
    n_salts = {
        key_hash: math.ceil(n_rows / bucket_size)
        for key_hash, n_rows in sizes.items()
        if n_rows > bucket_size
    }
    if not n_salts:
        return None
    log.info("salting %d hot values of %s", len(n_salts), keys)
    salt_count_map = map_from_arrays(
        lit(list(n_salts)).cast("array<long>"), lit(list(n_salts.values()))
    )
    return spark.range(1, numPartitions=1).select(
        explode(salt_count_map).alias(KEY_HASH, N_SALTS)
    )


def _with_salt_count(df: DataFrame, keys: list[str], hot_keys: DataFrame) -> DataFrame:
    joined = df.withColumn(KEY_HASH, xxhash64(*keys)).join(
        broadcast(hot_keys), KEY_HASH, "left"
    )
    return joined.withColumn(N_SALTS, coalesce(N_SALTS, lit(1))).drop(KEY_HASH)
