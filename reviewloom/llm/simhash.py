"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An inverted index from
(position, byte) to fingerprints generates candidate pairs, and the Hamming distance is computed only for pairs
with at least that many matching bytes.

A single byte has only 256 values, so each posting list would hold a fixed fraction of the corpus. The index therefore
stores intersections of the lists for three positions at a time. A pair that meets the threshold has its first three
matching bytes within the first ``d + 3`` positions, so it appears in one of those intersections.

A very large near-duplicate cluster skews a few posting lists, where pairwise comparison would take quadratic time.
Their members are linked through Hamming midpoints instead, which gives the same result at a fixed cost per member.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from reviewloom.llm.batches import (
    find_run_bounds,
    split_text_batches,
    align_batches_to_groups,
)
from reviewloom.llm.tables import select_texts_with_id, deduplicate_by_group, stored
from reviewloom.operators.components import connected_components, join_locally
from reviewloom.runtime.arrow import merge_batches
from reviewloom.runtime.joins import skew_join
from reviewloom.runtime.session import ScratchScope

N_BYTES = 8
INTERSECTED_POSITIONS = 3
HASH_SEED = 42
# Matches a chunk of text ending at a word boundary, small enough that its shingle count fits in 16 bits.
TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
MAX_LIST_LENGTH = 2048
POSTING_BATCH_BYTES = 2**22
# Shuffling one midpoint costs roughly as much as this many comparisons within a posting list.
COMPARISONS_PER_MIDPOINT = 32
MIDPOINTS_PER_TASK = 2**22


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    bit_counts = np.zeros(8 * N_BYTES, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles_by_chunk(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, len(bit_counts))
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _iter_shingles_by_chunk(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[bytes]]:
    """Yield shingles one chunk at a time to limit memory use, carrying trailing words over to the next chunk."""
    words, n_words = [], 0
    for chunk in TEXT_CHUNK_PATTERN.finditer(text):
        new_words = chunk[0].lower().split()
        words, n_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, n_words + len(new_words)
        yield map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_words))),
        )
    if 0 < n_words < shingle_words:
        yield [b" ".join(words)]


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint``. Text is split on ASCII whitespace, and only A-Z is lowercased."""

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = select_texts_with_id(docs).withColumn("text_hash", xxhash64("text"))
    return texts.mapInArrow(
        fingerprint_partition, "doc_id long, text_hash long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, root, text_hash`` for each row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and ``root`` is its smallest fingerprint. Texts are never truncated. A text shorter than
    a shingle counts as one shingle; a null or blank text has fingerprint 0 and is linked like any other. Rows with
    a null ``doc_id`` are excluded, and other columns are ignored. Empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < N_BYTES:
        raise ValueError(
            f"shingle_words must be positive, and max_distance between 0 and {N_BYTES - 1}"
        )
    with ScratchScope(docs.sparkSession) as scratch:
        fingerprints = stored(compute_fingerprints(docs, shingle_words))
        aggs = F.min("doc_id").alias("first_id"), count("*").alias("n_docs")
        distinct_fingerprints = stored(fingerprints.groupBy("fingerprint").agg(*aggs))
        # Materialize the edges: two Python operators in one stage would double the Python workers per executor.
        edges = stored(find_near_duplicate_edges(distinct_fingerprints, max_distance))
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        root = coalesce("root", "fingerprint")
        with_roots = stored(
            distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
                "root", root
            )
        )
        aggs = F.min("first_id").alias("component_id"), count("*").alias("n_classes")
        with_components = skew_join(
            with_roots,
            with_roots.groupBy("root").agg(*aggs),
            "root",
            row_count="n_classes",
        )
        members = skew_join(
            fingerprints, with_components, "fingerprint", row_count="n_docs"
        )
        return scratch.keep(
            members.select("doc_id", "fingerprint", "component_id", "root", "text_hash")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one full row of ``docs`` per connected component, keeping the smallest ``doc_id``."""
    members = find_near_duplicates(docs, shingle_words, max_distance)
    return deduplicate_by_group(
        docs, members.filter(col("doc_id") == col("component_id")), "root"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_list_length: int = MAX_LIST_LENGTH,
    max_tiled_length: int | None = None,
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``.

    Each task reduces its pairs to star graphs, so a dense cluster does not emit every pair. A posting list too long
    for one task is split into blocks, and each pair of blocks is compared in a tile. Lists above ``max_tiled_length``
    (by default, the break-even point) are linked through midpoints instead. This bounds the work per fingerprint.
    """
    depth = min(INTERSECTED_POSITIONS, N_BYTES - max_distance)
    list_ids = array(
        *map(_posting_list_id, combinations(range(max_distance + depth), depth))
    )
    postings = fingerprints.select("fingerprint", explode(list_ids).alias("list"))
    long_lists = stored(
        postings.groupBy("list").count().filter(col("count") > max_list_length)
    )
    is_skewed = col("count") > (
        max_tiled_length or COMPARISONS_PER_MIDPOINT * _count_midpoints(max_distance)
    )

    postings_with_counts = (
        skew_join(postings, long_lists, "list", "left")
        .fillna(1, "count")
        .filter(~is_skewed)
    )
    n_blocks = ceil(2 * col("count") / max_list_length)
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    replicated = postings_with_counts.withColumn(
        "other", explode(sequence(lit(0), n_blocks - 1))
    )
    tile_id = least(block_id, "other") * n_blocks + greatest(block_id, "other")
    tiles = replicated.select("list", tile_id.alias("tile"), "fingerprint").repartition(
        "list", "tile"
    )
    find_edges = partial(_find_edges_in_tiles, depth=depth, max_distance=max_distance)
    edges = tiles.sortWithinPartitions("list", "tile").mapInArrow(
        find_edges, "node long, root long"
    )

    skewed_lists = long_lists.filter(is_skewed)
    if skewed_lists.isEmpty():
        return edges
    skewed_fingerprints = (
        skew_join(postings, skewed_lists, "list", "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return edges.unionByName(
        _find_edges_by_midpoint(stored(skewed_fingerprints), max_distance)
    )


def _count_midpoints(max_distance: int) -> int:
    return sum(
        math.comb(8 * N_BYTES, n_flips)
        for n_flips in range(math.ceil(max_distance / 2) + 1)
    )


def _find_edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints by midpoint: two are within ``max_distance`` iff some value is within half that of both.

    Each fingerprint is exploded into its midpoints and linked to the smallest fingerprint at each. For odd distances,
    that root must be within the rounded-down half. Group size is bounded by the number of midpoints per fingerprint.
    """
    n_partitions = math.ceil(
        fingerprints.count() * _count_midpoints(max_distance) / MIDPOINTS_PER_TASK
    )
    initial_columns = {"midpoint": col("fingerprint"), "bit": lit(8 * N_BYTES)}
    midpoints = fingerprints.repartition(n_partitions, "fingerprint").withColumns(
        initial_columns
    )
    # Flip bits from high to low so each midpoint is generated once; -1 means no further flips.
    lower_bit = explode(sequence(lit(-1), greatest(col("bit") - 1, lit(-1))))
    flipped = col("midpoint").bitwiseXOR(expr("if(bit < 0, 0L, shiftleft(1L, bit))"))
    for _ in range(math.ceil(max_distance / 2)):
        midpoints = midpoints.withColumn("bit", lower_bit).withColumn(
            "midpoint", flipped
        )
    is_root_candidate = (
        bit_count(col("fingerprint").bitwiseXOR(col("midpoint"))) <= max_distance // 2
    )
    root = F.min(when(is_root_candidate, col("fingerprint"))).over(
        Window.partitionBy("midpoint")
    )
    edges = midpoints.repartition(n_partitions, "midpoint").select(
        col("fingerprint").alias("node"), root.alias("root")
    )
    return edges.filter(col("node") != col("root")).mapInArrow(
        join_locally, edges.schema
    )


def _posting_list_id(positions: tuple[int, ...]) -> Column:
    """Pack the fingerprint's bytes at ``positions`` into an id, followed by a one-byte mask of those positions."""
    byte_values = (
        shiftright("fingerprint", 8 * position).bitwiseAND(0xFF)
        for position in positions
    )
    return reduce(
        lambda acc, value: acc * 256 + value, byte_values
    ) * 256 + _position_bitmask(positions)


def _position_bitmask(positions: Iterable[int]) -> int:
    return sum(1 << position for position in positions)


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], depth: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    chunks = align_batches_to_groups(
        merge_batches(batches, POSTING_BATCH_BYTES), "list", "tile"
    )
    return join_locally(
        edges
        for chunk in chunks
        for edges in _find_close_pairs(chunk, depth, max_distance)
    )


def _find_close_pairs(
    postings: pa.RecordBatch, depth: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield pairs within ``max_distance`` by comparing the postings in each tile at increasing row offsets."""
    list_ids, tile_ids, fingerprints = (
        column.to_numpy() for column in postings.columns
    )
    position_sets = (
        [position for position in range(N_BYTES) if mask >> position & 1]
        for mask in range(256)
    )
    first_list_masks = np.array(
        [_position_bitmask(positions[:depth]) for positions in position_sets]
    )
    bounds = find_run_bounds(list_ids, tile_ids)
    n_following = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(fingerprints)) - 1
    )
    rows = np.arange(len(fingerprints))
    for offset in range(1, n_following.max() + 1):
        rows = rows[n_following[rows] >= offset]
        diff_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).astype("<u8")
        match_masks = np.packbits(diff_bits.view(np.uint8) == 0, bitorder="little")
        candidates = np.flatnonzero(
            np.bitwise_count(match_masks) >= N_BYTES - max_distance
        )
        # A pair appears in every posting list it shares, so emit it only from the first.
        canonical = candidates[
            first_list_masks[match_masks[candidates]]
            == list_ids[rows[candidates]] % 256
        ]
        matched_rows = rows[
            canonical[np.bitwise_count(diff_bits[canonical]) <= max_distance]
        ]
        if len(matched_rows):
            yield pa.record_batch(
                {
                    "node": fingerprints[matched_rows],
                    "root": fingerprints[matched_rows + offset],
                }
            )
