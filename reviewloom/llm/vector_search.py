"""Nearest neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is cogrouped.
Within a group, int8-quantized vectors give lower and upper bounds on every score. Only pairs whose upper bound
reaches the k-th largest lower bound are rescored in double precision, so no true neighbour is pruned. A heap per
query merges the per-block results.

Each side is shuffled once per block of the other, so blocks are as large as a task can hold. Within a task they are
split into tiles to keep the intermediate score matrices small.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reviewloom.llm.batches import concat_ranges, find_run_bounds
from reviewloom.llm.tables import stored
from reviewloom.runtime.arrow import to_matrix

BLOCK_VALUES = 2**23
TILE_QUERIES, TILE_CANDIDATES = 64, 4096
OUTPUT_ROWS = 2**16
INT8_MAX = 127
ROUNDING_SLACK = 1e-10
FOUND = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
RANKED = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


class QuantizedVectors(NamedTuple):
    """Vectors approximated as ``scale * codes``.

    ``error`` bounds the norm of the quantization error; ``norm`` bounds both the original and quantized norms.
    """

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    norm: np.ndarray


class Tile(NamedTuple):
    """A slice of a block, with both the original and the int8-quantized vectors."""

    ids: np.ndarray
    vectors: np.ndarray
    coded: QuantizedVectors


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return up to ``k`` candidates with the largest inner product per query, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and
    ties go to the smaller id. Rows with a null id are dropped, as are vectors that are null, zero or contain a null
    or non-finite component. Only vectors of equal dimension are compared. Rows are deduplicated by id, keeping the
    smallest vector. If either input is empty, so is the result. A block holds up to ``block_values`` components
    on average, and there are enough blocks to give every core a block pair.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = stored(_prepare_vectors(queries)), stored(
        _prepare_vectors(candidates)
    )
    n_rows, n_columns = (
        math.ceil((df.agg(F.sum("width")).first()[0] or 1) / block_values)
        for df in (queries, candidates)
    )
    n_columns = max(
        n_columns,
        math.ceil(queries.sparkSession.sparkContext.defaultParallelism / n_rows),
    )
    left = queries.withColumn("row", _assign_block(n_rows)).withColumn(
        "column", _explode_block_ids(n_columns)
    )
    right = candidates.withColumn("column", _assign_block(n_columns)).withColumn(
        "row", _explode_block_ids(n_rows)
    )
    block_pairs = left.groupBy("row", "column", "width").cogroup(
        right.groupBy("row", "column", "width")
    )
    block_results = block_pairs.applyInArrow(
        lambda left, right: _search_block(left, right, k),
        "query_id long, vec_ids array<long>, scores array<double>",
    )
    by_query = block_results.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        partial(_merge_top_k, k=k), "query_id long, rank int, vec_id long, score double"
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    df = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return (
        df.groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding"))
    )


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def quantize(vectors: np.ndarray) -> QuantizedVectors:
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, np.newaxis] * INT8_MAX
    codes, scale = np.rint(scaled), max_abs / INT8_MAX
    code_norm = np.linalg.norm(codes, axis=1)
    error = np.linalg.norm(scaled - codes, axis=1) + ROUNDING_SLACK * code_norm
    return QuantizedVectors(
        codes.astype(np.int8), scale, scale * error, scale * (code_norm + error)
    )


def compute_score_bounds(
    left: QuantizedVectors, right: QuantizedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all pairwise inner products, using the Cauchy-Schwarz inequality."""
    # NumPy matrix multiplication is only fast for floats. These dtypes represent the integer sums exactly.
    exact_dtype = (
        np.float32 if left.codes.shape[1] * INT8_MAX**2 < 2**24 else np.float64
    )
    estimate = (
        left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    ) * np.outer(left.scale, right.scale)
    margin = np.column_stack([left.error, left.norm]) @ np.stack(
        [right.norm, right.error]
    )
    return estimate - margin, estimate + margin


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return FOUND.empty_table()
    (query_ids, query_vectors), (ids, vectors) = _extract_ids_and_vectors(
        queries
    ), _extract_ids_and_vectors(candidates)
    # Duplicate vectors tie, so keep only the k smallest ids of each, plus one in case the query is among them.
    group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    keep_indices = _first_n_per_group(group_ids, np.lexsort((ids, group_ids)), k + 1)
    ids = ids[keep_indices]
    vectors = vectors[keep_indices]

    tiles = list(_iter_tiles(ids, vectors, TILE_CANDIDATES))
    return pa.Table.from_batches(
        _search_tiles(query_tile, tiles, k)
        for query_tile in _iter_tiles(query_ids, query_vectors, TILE_QUERIES)
    )


def _iter_tiles(ids: np.ndarray, vectors: np.ndarray, size: int) -> Iterator[Tile]:
    for start in range(0, len(ids), size):
        rows = slice(start, start + size)
        yield Tile(ids[rows], vectors[rows], quantize(vectors[rows].astype(np.float64)))


def _search_tiles(queries: Tile, candidates: list[Tile], k: int) -> pa.RecordBatch:
    """Return the top ``k`` candidates per query, using lower bounds from earlier tiles to prune later ones."""
    rows, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    top_k_lower = np.full((len(queries.ids), k), -np.inf)
    components = queries.vectors.T.astype(np.float64)
    for tile in candidates:
        lower, upper = compute_score_bounds(queries.coded, tile.coded)
        is_self = queries.ids[:, np.newaxis] == tile.ids
        lower[is_self | ~np.isfinite(lower)] = -np.inf
        top_k_lower = np.partition(np.hstack([top_k_lower, lower]), -k, axis=1)[:, -k:]
        new_rows, columns = np.nonzero(~(is_self | (upper < top_k_lower[:, :1])))
        # Sum components in a fixed order so that a pair's score does not depend on the block partitioning.
        new_scores = sum(
            left[new_rows] * right[columns]
            for left, right in zip(components, tile.vectors.T)
        )
        rows, ids, scores = (
            np.append(rows, new_rows),
            np.append(ids, tile.ids[columns]),
            np.append(scores, new_scores),
        )
        top_k = _first_n_per_group(rows, np.lexsort((ids, -scores, rows)), k)
        rows, ids, scores = rows[top_k], ids[top_k], scores[top_k]
    offsets = find_run_bounds(rows)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (ids, scores)
    ]
    return pa.record_batch([queries.ids[rows[offsets[:-1]]], *list_arrays], FOUND)


def _extract_ids_and_vectors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return block["vec_id"].to_numpy(), to_matrix(
        block["embedding"], block["width"][0].as_py()
    )


def _first_n_per_group(groups: np.ndarray, order: np.ndarray, n: int) -> np.ndarray:
    offsets = find_run_bounds(groups[order])
    return order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), n))]


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's sorted per-block results into its overall top ``k``, processing one list at a time."""
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    ranked = []
    for query_id, block_results in groupby(rows, itemgetter(0)):
        heap = []
        for _, vec_ids, scores in block_results:
            for entry in zip(scores, (-vec_id for vec_id in vec_ids)):
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                elif heapq.heappushpop(heap, entry) is entry:
                    break
        ranked_entries = enumerate(sorted(heap, reverse=True), 1)
        ranked += [
            (query_id, rank, -negated_id, score)
            for rank, (score, negated_id) in ranked_entries
        ]
        if len(ranked) >= OUTPUT_ROWS:
            yield pa.record_batch(list(zip(*ranked)), RANKED)
            ranked = []
    if ranked:
        yield pa.record_batch(list(zip(*ranked)), RANKED)
