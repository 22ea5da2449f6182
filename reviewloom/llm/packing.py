"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

A sequence's gap is its remaining capacity. Each chunk is placed to minimise the sum, over all gap sizes, of the
squared number of open sequences with that gap. This keeps a few gaps of every size available, so most later chunks
find an exact fit. Gaps left at the end are wasted, so a second pass repacks the chunks of partially filled sequences
with the same rule, opening a new sequence only when no existing one has room.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    reduce,
    sort_array,
    struct,
    xxhash64,
)

from reviewloom.llm.batches import concat_ranges, split_text_batches, to_binary
from reviewloom.llm.tables import select_texts_with_id, stored
from reviewloom.llm.tokenizing import Vocabulary

CHUNKS_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
CHUNKS_PER_SHARD = 50_000
ENCODE_BATCH_BYTES = 2**21


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document in full, splitting it into chunks only if it exceeds ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian uint32 token ids. Only a
    document's first chunk can be partial. Null or empty text yields just the end token, duplicate rows are chunked
    separately, and rows with a null ``doc_id`` are dropped. Other columns are ignored. Empty input gives no chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, budget=ENCODE_BATCH_BYTES):
            token_ids, doc_bounds = vocabulary.encode(batch["text"])
            n_chunks = -(-np.diff(doc_bounds) // capacity)
            rows = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            bounds = np.append(
                0,
                doc_bounds[rows + 1] - (n_chunks[rows] - 1 - chunk_indices) * capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": chunk_indices.astype(np.int32),
                    "start": bounds[:-1] - doc_bounds[rows],
                    "length": np.diff(bounds),
                    "ids": to_binary(token_ids, bounds),
                }
            )

    return select_texts_with_id(docs).mapInArrow(tokenize_and_chunk, CHUNKS_SCHEMA)


def pack_chunks(
    chunks: DataFrame, capacity: int, pieces_per_shard: int = CHUNKS_PER_SHARD
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``. Each chunk's ``length`` must be between 1 and ``capacity``.

    Chunks are hash-partitioned into shards that are packed independently; those tasks receive lengths but no payload.
    Every row is assigned, including duplicates. Offsets within a sequence are contiguous from 0. Chunks are placed
    longest first, with ties broken by input order. Other columns pass through. Empty input gives no sequences.
    """
    chunks = chunks.drop("sequence_id", "offset")
    keyed = stored(
        chunks.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("key")
        )
    )
    n_shards = max(1, math.ceil(keyed.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("key", "ascending")])
        sequences, offsets = pack_lengths(shard["length"].to_numpy(), capacity)
        sequence_ids = sequences * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {"key": shard["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    lengths = keyed.select(
        "key", "row.length", pmod(xxhash64("key"), lit(n_shards)).alias("shard")
    )
    assignments = lengths.groupBy("shard").applyInArrow(
        pack_shard, "key long, sequence_id long, offset long"
    )
    return keyed.join(assignments, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into ``sequence_id, doc_ids, offsets, ids``. Sequence capacity bounds the group size."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            reduce("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Run both packing passes and return the sequence index and offset for each length."""
    sequences, offsets = pack_sum_of_squares(lengths, capacity)
    sequence_lengths = np.bincount(sequences, lengths)
    is_open = sequence_lengths[sequences] < capacity
    # This opening cost exceeds any placement's change to the objective, so a new sequence is the last resort.
    repacked, offsets[is_open] = pack_sum_of_squares(
        lengths[is_open], capacity, opening_cost=4 * len(lengths)
    )
    sequences[is_open] = len(sequence_lengths) + repacked
    return sequences, offsets


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int, opening_cost: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in input order and return their sequence indices and offsets. Ties go to the tightest fit."""
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    # Change in the objective from adding or removing a sequence at each gap size. Full and empty ones are excluded.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0], remove_cost[capacity] = 0, opening_cost
    open_by_gap, n_sequences = defaultdict(list), 0
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths.tolist()):
        new_gap = int(
            (add_cost[: capacity + 1 - length] + remove_cost[length:]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            sequence = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence = open_by_gap[gap].pop()
        open_by_gap[new_gap].append(sequence)
        sequences[i], offsets[i] = sequence, capacity - gap
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(open_by_gap[changed_gap])
            add_cost[changed_gap], remove_cost[changed_gap] = 2 * count + 1, (
                1 - 2 * count if count else np.inf
            )
    return sequences, offsets
