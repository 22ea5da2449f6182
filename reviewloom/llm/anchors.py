"""Candidate generation for substring deduplication: find byte ranges that may repeat in another document.

A window is a substring of the minimum repeat length, and its anchor (minimizer) is the smallest hash of its
half-length n-grams. Equal windows have equal anchors, and about fourteen consecutive windows share one, so shuffling
anchors is much cheaper than shuffling windows. If an anchor occurs in only one document, so do its windows.

Each remaining anchor is assigned a bucket, so that all occurrences of a window are co-located. The bucket is the
lowest ``doc_id`` containing the anchor, which keeps a duplicated passage contiguous. A very common anchor gets its own
bucket, which limits skew from boilerplate and large duplicate clusters. Hash collisions only add candidates.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reviewloom.llm.batches import (
    HASH_MULTIPLIERS,
    sliding_uint64,
    merge_ranges,
    find_run_bounds,
    mix64,
    split_text_batches,
    flatten_text_bytes,
)

HASH_CHUNK_BYTES = 2**15
ANCHOR_BATCH_BYTES = 2**23
ANCHORS_PER_SHARD = 2**19
COMMON_IN_BATCH, COMMON_IN_CORPUS = 8, 64

# A run of windows with one anchor. ``key`` is 32 bits of the anchor in the first shuffle, and the bucket in the second.
RUN_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("n_windows", "<i4"),
        ("is_common", "?"),
    ]
)
PACKED_RUNS_SCHEMA = "shard long, n_runs long, runs binary"

# Takes all n-gram hashes and the number of n-grams per window, and returns one key per window.
WindowKeyFn = Callable[[np.ndarray, int], np.ndarray]


def anchor_length(window: int) -> int:
    return max(1, window // 2 - 1)


def lowest_hash(hashes: np.ndarray, n_grams: int) -> np.ndarray:
    """Return each window's anchor: the sliding minimum over ``n_grams`` consecutive hashes."""
    covered = 1
    while covered < n_grams:
        step = min(covered, n_grams - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def sum_of_distinct(hashes: np.ndarray, n_grams: int) -> np.ndarray:
    """Sum each window's distinct hashes. This finer key separates all windows except rotations of a periodic string."""
    # Count a hash only in the windows that start after its previous occurrence.
    gaps = np.full(len(hashes), n_grams)
    for distance in range(n_grams - 1, 0, -1):
        gaps[distance:][hashes[distance:] == hashes[:-distance]] = distance
    hashes, deltas = mix64(hashes), np.zeros(len(hashes) + 1, np.uint64)
    np.add.at(deltas, np.maximum(np.arange(len(hashes)) - gaps + 1, 0), hashes)
    deltas[1:] -= hashes
    return np.cumsum(deltas[:-n_grams])


def find_anchor_runs(
    texts: pa.Array, window: int, key: WindowKeyFn = lowest_hash
) -> tuple[np.ndarray, ...]:
    """Return the row index, start offset, window count and key of each run of windows that share a key."""
    data, bounds = flatten_text_bytes(texts)
    # Runs also break at the start of each text and where its windows would first overlap the next text.
    limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_break = np.zeros(len(data) + 1, bool)
    is_break[bounds] = is_break[limits] = True
    n_windows = max(len(data) - window + 1, 0)
    ngram_size = anchor_length(window)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, n_windows, HASH_CHUNK_BYTES):
        keys = key(
            _hash_ngrams(
                data[offset : offset + HASH_CHUNK_BYTES + window - 1], ngram_size
            ),
            window - ngram_size + 1,
        )
        run_starts = np.flatnonzero(
            np.append(True, keys[1:] != keys[:-1])
            | is_break[offset : offset + len(keys)]
        )
        starts.append(offset + run_starts)
        anchors.append(keys[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    in_bounds = starts < limits[rows]
    lengths = np.diff(starts, append=n_windows)
    return (
        rows[in_bounds],
        (starts - bounds[rows])[in_bounds],
        lengths[in_bounds],
        mix64(anchors[in_bounds]),
    )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    words = sliding_uint64(data) & (256 ** min(ngram_size, 8) - 1)
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), max(ngram_size - 8, 0)):
        hashes ^= hashes >> 29
        hashes += words[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIERS[0]
    return hashes


def find_candidate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id, stretches``: byte ranges (``bucket, start, length``) covering all cross-document repeats."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_anchors = 2 * n_bytes / (window - anchor_length(window) + 2)
    n_shards = max(
        math.ceil(n_anchors / ANCHORS_PER_SHARD),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    runs_df = texts.mapInArrow(
        partial(_shard_anchor_runs, window=window, n_shards=n_shards),
        PACKED_RUNS_SCHEMA,
    )
    bucketed_df = runs_df.groupBy("shard").applyInArrow(
        lambda packed_runs: _assign_buckets(packed_runs, n_shards), PACKED_RUNS_SCHEMA
    )
    return bucketed_df.groupBy("shard").applyInArrow(
        lambda packed_runs: _merge_adjacent_runs(packed_runs, window),
        "doc_id long, stretches array<struct<bucket: long, start: int, length: int>>",
    )


def _shard_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, budget=ANCHOR_BATCH_BYTES):
        rows, starts, n_windows, anchors = find_anchor_runs(batch["text"], window)
        runs = np.zeros(len(rows), RUN_DTYPE)
        runs["key"], runs["doc_id"] = (
            anchors & 0xFFFFFFFF,
            batch["doc_id"].to_numpy()[rows],
        )
        runs["start"], runs["n_windows"] = starts, n_windows
        order = np.argsort(anchors)
        bounds = find_run_bounds(anchors[order])
        runs["is_common"][order] = np.repeat(
            np.diff(bounds) > COMMON_IN_BATCH, np.diff(bounds)
        )
        # One run marks a common anchor on its shard. The rest have a known bucket, so salt them to avoid skew.
        is_salted = runs["is_common"].copy()
        is_salted[np.minimum.reduceat(order, bounds[:-1])] = False
        salted_keys = mix64(runs["doc_id"][is_salted]) + runs["start"][
            is_salted
        ].astype(np.uint64)
        shard_keys = anchors >> 32
        shard_keys[is_salted] = salted_keys
        yield from _bundle(runs, shard_keys % n_shards).to_batches()


def _assign_buckets(packed_runs: pa.Table, n_shards: int) -> pa.Table:
    runs = _unpack_runs(packed_runs)
    order = np.argsort(runs["key"])
    keys = runs["key"][order]
    doc_ids = runs["doc_id"][order]
    bounds = find_run_bounds(keys)
    group_starts, sizes = bounds[:-1], np.diff(bounds)
    is_common = np.logical_or.reduceat(runs["is_common"][order], group_starts) | (
        sizes > COMMON_IN_CORPUS
    )
    min_doc_ids = np.minimum.reduceat(doc_ids, group_starts)
    is_shared = is_common | (min_doc_ids != np.maximum.reduceat(doc_ids, group_starts))
    runs["key"][order] = np.repeat(
        np.where(is_common, keys[group_starts], min_doc_ids), sizes
    )
    shared_runs = runs.take(np.sort(order[np.repeat(is_shared, sizes)]))
    return _bundle(shared_runs, mix64(shared_runs["doc_id"]) % n_shards)


def _merge_adjacent_runs(packed_runs: pa.Table, window: int) -> pa.Table:
    """Merge adjacent runs that have the same document and bucket."""
    runs = _unpack_runs(packed_runs)
    runs = runs.take(np.lexsort((runs["start"], runs["key"], runs["doc_id"])))
    sizes = np.diff(find_run_bounds(runs["doc_id"], runs["key"]))
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    first_rows, ends = merge_ranges(
        group_ids, runs["start"], runs["start"] + runs["n_windows"]
    )
    buckets, doc_ids, starts = (
        runs[name][first_rows] for name in ("key", "doc_id", "start")
    )
    ranges = pa.StructArray.from_arrays(
        [buckets, starts, ends - starts + window - 1], ["bucket", "start", "length"]
    )
    bounds = find_run_bounds(doc_ids)
    return pa.table(
        {
            "doc_id": doc_ids[bounds[:-1]],
            "stretches": pa.ListArray.from_arrays(bounds, ranges),
        }
    )


def _bundle(runs: np.ndarray, shards: np.ndarray) -> pa.Table:
    """Serialize runs into one row per shard. Splitting into byte planes compresses each run to about eight bytes."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    planes = runs.take(order).view(np.uint8).reshape(-1, RUN_DTYPE.itemsize).T
    bounds = find_run_bounds(shards[order])
    packed = [
        pa.compress(planes[:, start:end].tobytes(), "zstd", asbytes=True)
        for start, end in pairwise(bounds)
    ]
    shard_ids = shards[order[bounds[:-1]]].astype(np.int64)
    return pa.table(
        {
            "shard": shard_ids,
            "n_runs": np.diff(bounds),
            "runs": pa.array(packed, pa.binary()),
        }
    )


def _unpack_runs(packed_runs: pa.Table) -> np.ndarray:
    planes = [
        np.frombuffer(
            pa.decompress(packed, n_runs * RUN_DTYPE.itemsize, "zstd"), np.uint8
        ).reshape(RUN_DTYPE.itemsize, n_runs)
        for n_runs, packed in zip(
            packed_runs["n_runs"].to_pylist(), packed_runs["runs"].to_pylist()
        )
    ]
    return np.concatenate([chunk.T.ravel() for chunk in planes]).view(RUN_DTYPE)
