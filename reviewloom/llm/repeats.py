"""Exact substring deduplication with suffix arrays.

The corpus is split into candidate segments, and identical windows always share a bucket (see ``anchors``). Segments
are deduplicated, oversized buckets are split further, and each task scans the enhanced suffix array of a few
buckets at a time for maximal repeats (see ``suffix_array``). Joining the repeats back to the segments gives
every occurrence in the corpus.

Texts are UTF-8 bytes of any length, null is treated as empty, and matches never cross document boundaries. Rows
with a null ``doc_id`` are excluded. Rows with the same ``doc_id`` do not count as repeats of each other. Other
columns are ignored, and empty input produces an empty result.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from reviewloom.llm import suffix_array
from reviewloom.llm.anchors import (
    WindowKeyFn,
    find_anchor_runs,
    find_candidate_ranges,
    lowest_hash,
    sum_of_distinct,
)
from reviewloom.llm.batches import (
    lengths_to_offsets,
    merge_ranges,
    concat_ranges,
    find_run_bounds,
    slice_by_size,
    split_text_batches,
    flatten_text_bytes,
    to_binary,
    align_batches_to_groups,
)
from reviewloom.llm.tables import select_texts_with_id, stored
from reviewloom.runtime.arrow import merge_batches
from reviewloom.runtime.session import ScratchScope

MAX_BUCKET_BYTES = 2**20
SUFFIX_ARRAY_BYTES = 2**16
RESPLIT_BYTES = 2**16
MAX_RESPLIT_WINDOWS = 128
OUTPUT_BYTES = 2**22
DIGEST_BYTES = 16


def remove_repeats(
    docs: DataFrame, min_length: int = 50, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Remove repeated substrings and return ``doc_id, n_bytes, removed, kept`` per row, including duplicate rows.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs in an input document with a
    smaller id. ``removed`` lists the maximal spans of such bytes as ``start, end``. ``kept`` holds the remaining
    bytes; a span boundary may split a multi-byte character.
    """
    with ScratchScope(docs.sparkSession) as scratch:
        segments = find_candidate_segments(docs, min_length, max_bucket_bytes)
        candidate_spans = _scan_segments(
            segments, min_length, _Repeats.covers, "from_doc long, to_doc long"
        )
        removed_spans = candidate_spans.filter(
            col("doc_id").between(col("from_doc"), col("to_doc"))
        )
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        spans = scratch.keep(
            stored(removed_spans.groupBy("doc_id", "text_hash").agg(sorted_spans))
        )
    joined = (
        _select_binary_texts(docs)
        .join(spans, ["doc_id", "text_hash"], "left")
        .select("doc_id", "text", "spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return joined.mapInArrow(
        lambda batches: map(_remove_spans, split_text_batches(batches)), schema
    )


def find_maximal_repeats(
    docs: DataFrame, min_length: int = 50, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Return ``repeat_id, doc_id, start, end`` for each occurrence of a maximal repeat shared by multiple documents.

    ``repeat_id`` is a digest of the repeated bytes. A repeat is maximal within its bucket: one that spans several
    buckets, such as a copy containing boilerplate, is reported as overlapping parts. Periodic text contains a repeat
    of every length that fits, so it produces far more rows than it has bytes; :func:`remove_repeats` avoids this.
    """
    segments = find_candidate_segments(docs, min_length, max_bucket_bytes)
    occurrences = _scan_segments(
        segments, min_length, _Repeats.occurrences, "repeat_id binary"
    )
    return occurrences.select("repeat_id", "doc_id", "start", "end").distinct()


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return select_texts_with_id(docs).select(
        "doc_id", xxhash64("text").alias("text_hash"), col("text").cast("binary")
    )


def find_candidate_segments(
    docs: DataFrame, window: int, max_bucket_bytes: int
) -> DataFrame:
    """Return ``bucket, doc_id, text_hash, start, text, length, digest``, bounding each bucket's deduplicated size."""
    if window < 1:
        raise ValueError("min_length must be positive")
    texts = _select_binary_texts(docs)
    candidate_ranges = stored(
        find_candidate_ranges(texts.select("doc_id", "text"), window)
    )
    joined = texts.join(candidate_ranges, "doc_id").select(
        "doc_id", "text_hash", "text", inline("stretches")
    )
    text = substring("text", col("start") + 1, col("length")).alias("text")
    completed = []
    pending = _store_segments(
        joined.select("bucket", "doc_id", "text_hash", "start", text)
    )
    # Split oversized buckets by anchor, then by window if they are still too large.
    for key in (lowest_hash, sum_of_distinct):
        distinct_segments = pending.select("bucket", "digest", "length").distinct()
        bucket_sizes = distinct_segments.groupBy("bucket").agg(
            F.sum("length").alias("n_bytes")
        )
        oversized_buckets = stored(
            bucket_sizes.filter(col("n_bytes") > max_bucket_bytes).select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        completed.append(pending.join(oversized_buckets, "bucket", "left_anti"))
        to_split = pending.join(oversized_buckets, "bucket", "left_semi").drop(
            "length", "digest"
        )
        pending = _store_segments(
            to_split.mapInArrow(
                partial(_resplit_segments, window=window, key=key), to_split.schema
            )
        )
    for part in completed:
        pending = pending.unionByName(part)
    return pending


def _store_segments(segments: DataFrame) -> DataFrame:
    digest = substring(unhex(sha2("text", 256)), 1, DIGEST_BYTES)
    return stored(segments.withColumns({"length": F.length("text"), "digest": digest}))


def _resplit_segments(
    batches: Iterator[pa.RecordBatch], window: int, key: WindowKeyFn
) -> Iterator[pa.RecordBatch]:
    """Split segments where the window key changes. Also split long periodic runs so their parts can be deduplicated."""
    for batch in split_text_batches(batches, budget=RESPLIT_BYTES):
        data, bounds = flatten_text_bytes(batch["text"])
        runs = _split_long_runs(*find_anchor_runs(batch["text"], window, key))
        for run_slice in slice_by_size(runs[2], RESPLIT_BYTES):
            rows, starts, n_windows, anchors = (values[run_slice] for values in runs)
            lengths = n_windows + window - 1
            yield pa.record_batch(
                {
                    "bucket": anchors.view(np.int64),
                    "doc_id": batch["doc_id"].take(rows),
                    "text_hash": batch["text_hash"].take(rows),
                    "start": (batch["start"].to_numpy()[rows] + starts).astype(
                        np.int32
                    ),
                    "text": to_binary(
                        data[concat_ranges(bounds[rows] + starts, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                }
            )


def _split_long_runs(
    rows: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    n_parts = -(-n_windows // MAX_RESPLIT_WINDOWS)
    runs = np.repeat(np.arange(len(rows)), n_parts)
    offsets = concat_ranges(0 * n_parts, n_parts) * MAX_RESPLIT_WINDOWS
    return (
        rows[runs],
        starts[runs] + offsets,
        np.minimum(n_windows[runs] - offsets, MAX_RESPLIT_WINDOWS),
        keys[runs],
    )


def _scan_segments(
    segments: DataFrame,
    window: int,
    output_fn: Callable[["_Repeats"], Iterator[pa.RecordBatch]],
    extra_schema: str,
) -> DataFrame:
    """Find repeats in the distinct segments and join them back to every copy as ``start, end`` document offsets."""
    distinct_segments = segments.groupBy("bucket", "digest", "text").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "bucket"):
            bounds = find_run_bounds(batch["bucket"].to_numpy())
            bucket_sizes = np.add.reduceat(
                pc.binary_length(batch["text"]).to_numpy(), bounds[:-1]
            )
            for bucket_slice in slice_by_size(bucket_sizes, SUFFIX_ARRAY_BYTES):
                yield from output_fn(
                    _Repeats(
                        batch[bounds[bucket_slice.start] : bounds[bucket_slice.stop]],
                        window,
                    )
                )

    by_bucket = distinct_segments.repartition("bucket").sortWithinPartitions("bucket")
    schema = f"digest binary, offset long, size long, {extra_schema}"
    repeats = stored(
        by_bucket.mapInArrow(
            lambda batches: merge_batches(scan_partition(batches), OUTPUT_BYTES), schema
        )
    )
    occurrences = segments.select("digest", "doc_id", "text_hash", "start").join(
        repeats, "digest"
    )
    start = col("start") + col("offset")
    return occurrences.withColumns({"start": start, "end": start + col("size")})


class _Repeats:
    """Maximal repeats in a batch of distinct segments.

    A segment's suffixes are attributed to its first document. If the segment also occurs in later documents, its
    first suffix is inserted again to represent them, which makes the whole segment a repeat.
    """

    def __init__(self, segments: pa.RecordBatch, window: int):
        self.segments = segments
        self.data, self.bounds = flatten_text_bytes(segments["text"])
        first_docs = segments["first_doc"].to_numpy()
        last_docs = segments["last_doc"].to_numpy()
        lengths = np.diff(self.bounds)
        starts = self.bounds[:-1] + np.arange(len(segments))

        symbols = suffix_array.to_symbols(self.data, self.bounds)
        suffixes = suffix_array.build_suffix_array(symbols)
        lcp, left_diverse = suffix_array.compute_lcp_and_left_diversity(
            symbols, suffixes, window
        )
        copy_lengths = np.zeros(len(symbols), np.int64)
        copy_lengths[starts] = lengths * (
            (first_docs != last_docs) & (lengths >= window)
        )
        copy_indices = np.flatnonzero(copy_lengths[suffixes])
        lcp = np.insert(lcp, copy_indices + 1, copy_lengths[suffixes[copy_indices]])
        left_diverse = np.insert(left_diverse, copy_indices + 1, True)

        candidates = suffix_array.find_candidate_suffixes(lcp, left_diverse)
        self.is_copy = np.insert(np.zeros(len(suffixes), bool), copy_indices + 1, True)[
            candidates
        ]
        self.positions = np.insert(suffixes, copy_indices + 1, suffixes[copy_indices])[
            candidates
        ]
        self.rows = np.searchsorted(starts, self.positions, "right") - 1
        self.offsets = self.positions - starts[self.rows]
        self.docs = np.where(
            self.is_copy, last_docs[self.rows], first_docs[self.rows]
        ).tolist()
        self.last_docs = last_docs[self.rows]
        lcp = lcp[candidates].tolist()
        left_diverse = left_diverse[candidates].tolist()
        self.intervals = suffix_array.iter_maximal_intervals(
            lcp, left_diverse, self.docs
        )

    def occurrences(self) -> Iterator[pa.RecordBatch]:
        """Yield one batch of occurrences for each repeat that appears in more than one document."""
        for start, end, length, first_doc in self.intervals:
            if self.last_docs[start:end].max() > first_doc:
                byte_offset = self.positions[start] - self.rows[start]
                repeat_id = hashlib.sha256(
                    self.data[byte_offset : byte_offset + length]
                ).digest()[:DIGEST_BYTES]
                indices = start + np.flatnonzero(~self.is_copy[start:end])
                spans = self._located(indices, np.full(len(indices), length))
                yield spans.append_column(
                    "repeat_id", pa.repeat(repeat_id, len(indices))
                )

    def covers(self) -> Iterator[pa.RecordBatch]:
        """Yield merged spans that also occur in an earlier document. Each applies to ids ``from_doc`` to ``to_doc``.

        A segment's first document has its own spans. All later documents share one span covering the whole segment.
        """
        matches = suffix_array.iter_longest_previous_matches(self.intervals, self.docs)
        indices, sizes = (
            np.array(
                [(index, interval.length) for index, interval in matches], np.int64
            )
            .reshape(-1, 2)
            .T
        )
        group_keys = 2 * self.rows[indices] + self.is_copy[indices]
        order = np.lexsort((self.offsets[indices], group_keys))
        starts = self.offsets[indices[order]]
        first_indices, ends = merge_ranges(
            group_keys[order], starts, starts + sizes[order]
        )
        indices = indices[order[first_indices]]
        from_docs = (
            self.segments["first_doc"].to_numpy()[self.rows[indices]]
            + self.is_copy[indices]
        )
        spans = self._located(indices, ends - starts[first_indices]).append_column(
            "from_doc", pa.array(from_docs)
        )
        yield spans.append_column(
            "to_doc", pa.array(self.docs, pa.int64()).take(indices)
        )

    def _located(self, indices: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        digests = self.segments["digest"].take(self.rows[indices])
        return pa.record_batch(
            {"digest": digests, "offset": self.offsets[indices], "size": sizes}
        )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = flatten_text_bytes(batch["text"])
    rows = np.repeat(
        np.arange(len(batch)),
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
    )
    starts, ends = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    first_indices, ends = merge_ranges(rows, starts, ends)
    rows = rows[first_indices]
    starts = starts[first_indices]
    span_bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    remaining_bytes = np.delete(
        data, concat_ranges(bounds[rows] + starts, ends - starts)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(span_bounds, spans),
            "kept": to_binary(
                remaining_bytes, bounds - lengths_to_offsets(ends - starts)[span_bounds]
            ),
        }
    )
