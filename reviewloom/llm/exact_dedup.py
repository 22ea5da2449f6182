"""Incremental exact deduplication of a corpus ingested in batches.

Each batch is committed as an immutable snapshot with three tables:

``texts``
    the batch's distinct normalised texts, sorted within partitions by a 64-bit key derived from their digest;
``filters``
    one binary fuse filter per key shard, covering the texts not present in any earlier snapshot;
``members``
    the mapping from each document to its duplicate group.

A new batch's keys are probed against the filters of every earlier snapshot. Only the candidate matches are joined
with that snapshot's texts, and a byte-for-byte comparison confirms which are duplicates.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, xxhash64

from reviewloom.llm.batches import split_text_batches
from reviewloom.llm.fuse_filter import CELL_TYPE, FuseFilter
from reviewloom.llm.tables import (
    select_texts_with_id,
    deduplicate_by_group,
    stored,
    write_table,
)
from reviewloom.runtime.joins import skew_join
from reviewloom.runtime.session import ScratchScope, new_scratch_folder
from reviewloom.sources.folders import (
    SNAPSHOT_KEY,
    committed,
    list_snapshots,
    read_json,
    read_parquet_folders,
    write_json,
)

KEYS_PER_SHARD = 2**20
SCHEMAS = {
    "texts": "key long, sha256 binary, text binary",
    "filters": "shard long, seed long, segment_bits long, cells binary",
    "members": "doc_id long, text_hash long, sha256 binary, first_snapshot int",
}


@dataclass(frozen=True)
class DedupIndex:
    """A deduplication index stored as snapshots in ``folder``. Texts are compared after ASCII lower-casing.

    Null text is treated as empty, and texts are never truncated. Rows with a null ``doc_id`` are skipped,
    and columns other than ``doc_id`` and ``text`` are ignored.
    """

    spark: SparkSession
    folder: str
    keys_per_shard: int = KEYS_PER_SHARD

    def add(self, batch: DataFrame) -> None:
        """Commit a possibly empty ``batch`` as the next snapshot. If two jobs race to commit it, one fails."""
        previous_snapshots = list_snapshots(self.spark, self.folder)
        snapshot_id = len(previous_snapshots) + 1
        normalized = _normalize_texts(batch)
        with ScratchScope(self.spark), committed(
            self.spark, f"{self.folder}/{SNAPSHOT_KEY}={snapshot_id}"
        ) as staging_dir:
            write_table(
                normalized.select("key", "sha256", "text")
                .distinct()
                .sortWithinPartitions("key"),
                f"{staging_dir}/texts",
            )
            texts = self._read([staging_dir], "texts")
            n_texts = texts.count()
            texts_by_snapshot = [
                *(
                    self._copies_in(snapshot, texts, n_texts)
                    for snapshot in previous_snapshots
                ),
                texts,
            ]
            occurrences = (
                df.select("key", "sha256", lit(n).alias("n"))
                for n, df in enumerate(texts_by_snapshot, 1)
            )
            by_text = reduce(DataFrame.union, occurrences).groupBy("key", "sha256")
            groups = stored(by_text.agg(F.min("n").alias("first_snapshot")))

            members = skew_join(
                stored(normalized.select("doc_id", "text_hash", "sha256")),
                groups.drop("key"),
                "sha256",
            )
            write_table(members, f"{staging_dir}/members")
            n_shards = max(1, math.ceil(n_texts / self.keys_per_shard))
            new_keys = groups.filter(col("first_snapshot") == snapshot_id).select(
                "key", _shard(n_shards)
            )
            write_table(
                new_keys.groupBy("shard").applyInArrow(
                    _build_filter, SCHEMAS["filters"]
                ),
                f"{staging_dir}/filters",
            )
            write_json(
                self.spark,
                f"{staging_dir}/manifest.json",
                {"n_texts": n_texts, "n_shards": n_shards},
            )

    def decisions(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, sha256, first_snapshot, text_hash`` for every indexed row.

        ``keep_id`` is the largest ``doc_id`` in each duplicate group. Repeated rows are all counted and returned.
        """
        members = self._read(list_snapshots(self.spark, self.folder), "members")
        group_keys = ["sha256", "first_snapshot"]
        group_stats = members.groupBy(group_keys).agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        joined = skew_join(members, group_stats, group_keys, row_count="group_size")
        return joined.select(
            "doc_id", "keep_id", "group_size", *group_keys, "text_hash"
        )

    def screen(self, snapshot: str, keys: DataFrame, n_keys: int) -> DataFrame:
        """Return the keys that pass a snapshot's filters. Keys and filters are cogrouped, so nothing is broadcast."""
        n_shards = read_json(self.spark, f"{snapshot}/manifest.json")["n_shards"]
        # A batch may be far larger than the snapshot, so salt the keys and replicate each filter across the slices.
        n_slices = max(1, math.ceil(n_keys / n_shards / self.keys_per_shard))
        key_slice = pmod(xxhash64("key"), lit(n_slices)).cast("int").alias("slice")
        all_slices = explode(sequence(lit(0), lit(n_slices - 1))).alias("slice")
        salted_keys = keys.select("key", _shard(n_shards), key_slice).groupBy(
            "shard", "slice"
        )
        filters = (
            self._read([snapshot], "filters")
            .select("*", all_slices)
            .groupBy("shard", "slice")
        )
        return salted_keys.cogroup(filters).applyInArrow(_apply_filter, "key long")

    def _copies_in(self, snapshot: str, texts: DataFrame, n_texts: int) -> DataFrame:
        candidates = stored(self.screen(snapshot, texts, n_texts))
        existing = self._read([snapshot], "texts").select(
            "key", col("text").alias("known_text")
        )
        pairs = texts.join(candidates, "key", "left_semi").join(
            existing.join(candidates, "key", "left_semi"), "key"
        )
        # Using between() instead of == keeps the text out of the join keys, so the texts are shuffled only once.
        return pairs.filter(col("text").between(col("known_text"), col("known_text")))

    def _read(self, snapshots: list[str], table: str) -> DataFrame:
        return read_parquet_folders(
            self.spark,
            [f"{snapshot}/{table}" for snapshot in snapshots],
            SCHEMAS[table],
        )


def find_exact_duplicates(docs: DataFrame, n_batches: int = 2) -> DataFrame:
    """Return :meth:`DedupIndex.decisions` for ``docs``, indexing in batches so no single shuffle holds all texts."""
    with ScratchScope(docs.sparkSession) as scratch:
        index = DedupIndex(
            docs.sparkSession, new_scratch_folder(docs.sparkSession, "dedup-index")
        )
        for batch_id in range(n_batches):
            index.add(docs.filter(pmod(xxhash64("doc_id"), lit(n_batches)) == batch_id))
        return scratch.keep(stored(index.decisions()))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by normalised text, keeping the full row with the largest ``doc_id``."""
    return deduplicate_by_group(
        docs,
        find_exact_duplicates(docs).filter(col("doc_id") == col("keep_id")),
        "sha256",
    )


def _shard(n_shards: int) -> Column:
    return pmod("key", lit(n_shards)).alias("shard")


def _normalize_texts(docs: DataFrame) -> DataFrame:
    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            texts = pc.ascii_lower(batch["text"]).cast(pa.binary())
            digests = [hashlib.sha256(text).digest() for text in texts.to_pylist()]
            columns = {"key": key_of(digests), "sha256": digests, "text": texts}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]} | columns
            )

    texts = select_texts_with_id(docs).withColumn("text_hash", xxhash64("text"))
    return texts.mapInArrow(
        normalize, f"doc_id long, text_hash long, {SCHEMAS['texts']}"
    )


def key_of(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digest[:8] for digest in digests), "<i8")


def _build_filter(keys: pa.Table) -> pa.Table:
    seed, segment_bits, cells = FuseFilter.of(keys["key"].to_numpy())
    filter_columns = {
        "seed": [seed],
        "segment_bits": [segment_bits],
        "cells": [cells.tobytes()],
    }
    return pa.table({"shard": keys["shard"][:1]} | filter_columns)


def _apply_filter(keys: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(keys), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_bits"], np.frombuffer(row["cells"], CELL_TYPE)
        )
        is_candidate |= fuse_filter.may_contain(keys["key"].to_numpy())
    return keys.select(["key"]).filter(is_candidate)
