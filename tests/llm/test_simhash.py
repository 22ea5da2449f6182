import random
import tracemalloc

import numpy as np
import pytest
import xxhash

from reviewloom.llm import queries
from reviewloom.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint,
)
from tests.helpers import assert_rows, frame, collect_rows, sample_dir
from tests.llm.corpora import (
    documents,
    clean_null_rows,
    make_edge_case_texts,
    generate_prose,
    read_sample_rows,
)


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_clusters(rows: list[tuple]) -> list[tuple[int, int, int]]:
    nodes = [
        (doc_id, reference_simhash(text)) for doc_id, text in clean_null_rows(rows)
    ]
    roots = find_connected_components(
        nodes, [(a, b) for a in nodes for b in nodes if (a[1] ^ b[1]).bit_count() <= 4]
    )
    return [(*node, roots[node][0]) for node in nodes]


def make_synthetic_fingerprints() -> list[int]:
    """Generate fingerprint chains and one dense cluster.

    Each chain step flips bits in distinct bytes, giving Hamming distances on both sides of the threshold.
    """
    rng, fingerprints = random.Random(0), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), rng.randint(1, 7))
            )
            fingerprints.add(value)
    varying_bits = rng.sample(range(64), 22)
    fingerprints |= {
        sum(1 << bit for bit in varying_bits if rng.random() < 0.5) for _ in range(500)
    }
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    ("max_distance", "max_list_length"), [(4, 2048), (4, 4), (1, 2048), (6, 16)]
)
def test_index_components_match_brute_force(spark, max_distance, max_list_length):
    fingerprints = make_synthetic_fingerprints()
    pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    edges = find_near_duplicate_edges(
        frame(spark, [(value,) for value in fingerprints], "fingerprint long"),
        max_distance,
        max_list_length,
    )
    assert pairs
    assert find_connected_components(
        fingerprints, collect_rows(edges)
    ) == find_connected_components(fingerprints, pairs)


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_oversized_posting_lists_preserve_components(spark, max_distance):
    fingerprints = make_synthetic_fingerprints()
    pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    df = frame(spark, [(value,) for value in fingerprints], "fingerprint long")
    edges = find_near_duplicate_edges(
        df, max_distance, max_list_length=2, max_tiled_length=3
    )
    assert find_connected_components(
        fingerprints, collect_rows(edges)
    ) == find_connected_components(fingerprints, pairs)


def test_shingles_span_chunk_boundaries_in_long_text():
    gap, word = " \n" * 70_000, "X" * 140_000
    for text in (
        generate_prose(1, 50_000),
        gap,
        gap.join("abc"),
        gap.join("abcdef"),
        f"a {word} b {word} c",
        "a " * 200_000,
    ):
        assert fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_peak_memory_stays_below_text_size():
    text = generate_prose(1, 1000).encode() * 600
    tracemalloc.start()
    try:
        fingerprint(text, 4)
        assert tracemalloc.get_traced_memory()[1] < len(text)
    finally:
        tracemalloc.stop()


def test_edge_case_rows(spark, no_broadcast_joins):
    actual = find_near_duplicates(documents(spark, make_edge_case_texts())).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    assert sorted(actual) == sorted(brute_force_clusters(make_edge_case_texts()))


def test_keeps_one_full_row_per_cluster(spark):
    docs = documents(spark, make_edge_case_texts())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (doc_id,)
        for doc_id, _, root in set(brute_force_clusters(make_edge_case_texts()))
        if doc_id == root
    ]
    assert_rows(deduplicated.select("doc_id"), expected)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_brute_force(spark):
    expected = brute_force_clusters(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    )
    assert len({root for *_, root in expected}) < len(
        {value for _, value, _ in expected}
    )
    report = queries.near_copies(spark, sample_dir("sf0.01"))
    assert_rows(
        report, [(doc_id, f"{value:016x}", root) for doc_id, value, root in expected]
    )
