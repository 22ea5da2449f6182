"""Exactly-once table sinks for Structured Streaming.

After a restart, Spark replays the last micro-batch with the same batch ID. Each batch is committed atomically as
one folder, and skipped if that folder already exists, so a replay neither loses nor duplicates rows.
"""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reviewloom.runtime.session import ScratchScope, cached, session_settings
from reviewloom.sources import folders

BATCH_COLUMN = "batch"
# Duplicates may arrive arbitrarily late, so state is never evicted; keep it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


def with_checkpoint_and_trigger(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> DataStreamWriter:
    """Checkpoint under ``folder`` and trigger every ``interval``, or use ``availableNow`` if no interval is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", f"{folder}/_progress").trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``write_batch`` with each micro-batch's new and updated rows and its batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), ScratchScope(batch_df.sparkSession):
            # Consume the batch so that the state store commits, even when a replay has nothing to write.
            batch_df.write.format("noop").mode("append").save()
            write_batch(batch_df, batch_id)

    spark = stream_df.sparkSession
    writer = with_checkpoint_and_trigger(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        interval,
    )
    with _START_LOCK:
        defaults = {
            key: value
            for key, value in ROCKSDB_STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        with session_settings(spark, defaults):
            return writer.start()


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with one ``batch=<n>`` partition per micro-batch."""

    folder: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, unless that batch is already committed."""
        spark = df.sparkSession
        path = f"{self.folder}/{BATCH_COLUMN}={batch_id}"
        if not folders.exists(spark, path):
            with folders.committed(spark, path) as staging_path:
                df.select(*StructType.fromDDL(self.schema).names).write.mode(
                    "append"
                ).parquet(staging_path)

    def batch_ids(self, spark: SparkSession) -> list[int]:
        return folders.list_partition_values(spark, self.folder, BATCH_COLUMN)

    def read(
        self, spark: SparkSession, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches, or all batches by default."""
        batch_ids = self.batch_ids(spark) if batch_ids is None else batch_ids
        return folders.read_parquet_folders(
            spark,
            [f"{self.folder}/{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids],
            self.schema,
        )


class UpsertTable:
    """A merge-on-read table with one row per key. Each batch writes only its changed rows.

    Reads return the latest row for each key. The table is compacted every ``compact_every`` batches, so a read
    never merges more than that many batches of changes.
    """

    def __init__(
        self, folder: str, schema: str, keys: Sequence[str], compact_every: int = 32
    ):
        self._changes = AppendTable(f"{folder}/changes", f"{schema}, batch_id bigint")
        self._compacted = AppendTable(f"{folder}/compacted", self._changes.schema)
        self._keys = list(keys)
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's rows by key, unless that batch is already committed."""
        self._changes.append(
            df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        if (batch_id + 1) % self._compact_every == 0:
            self._compacted.append(self._latest(df.sparkSession), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(spark).drop("batch_id")

    def _latest(self, spark: SparkSession) -> DataFrame:
        base_ids = self._compacted.batch_ids(spark)[-1:]
        delta_ids = [
            batch_id
            for batch_id in self._changes.batch_ids(spark)
            if batch_id > max(base_ids, default=-1)
        ]
        df = self._compacted.read(spark, base_ids).unionByName(
            self._changes.read(spark, delta_ids)
        )
        if len(base_ids + delta_ids) <= 1:
            return df
        latest_exprs = (
            max_by(name, "batch_id").alias(name)
            for name in df.columns
            if name not in self._keys
        )
        return df.groupBy(*self._keys).agg(*latest_exprs).select(*df.columns)
