import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewloom.llm import queries, suffix_array
from reviewloom.llm.anchors import find_anchor_runs, lowest_hash, sum_of_distinct
from reviewloom.llm.batches import flatten_text_bytes
from reviewloom.llm.repeats import (
    find_candidate_segments,
    find_maximal_repeats,
    remove_repeats,
)
from tests.helpers import assert_rows, sample_dir
from tests.llm.corpora import (
    documents,
    clean_null_rows,
    make_edge_case_texts,
    generate_prose,
    read_sample_rows,
)

SHORT_STRINGS = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5
)


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = sorted((doc_id, text.encode()) for doc_id, text in clean_null_rows(rows))
    first_doc_ids = {}
    results = []
    for doc_id, text in texts:
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if first_doc_ids.setdefault(text[start : start + window], doc_id) < doc_id:
                is_removed[start : start + window] = True
        spans = [match.span() for match in re.finditer(b"\1+", is_removed.tobytes())]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options
) -> None:
    actual = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in actual
    ]
    assert sorted(actual) == sorted(brute_force_repeats(rows, window))


def make_repetitive_corpus() -> list[tuple[int, str]]:
    """Build a corpus of exact duplicates, near duplicates, texts sharing a passage, and texts repeating a bigram."""
    page = generate_prose(1, 60)
    passage = generate_prose(2, 20)
    words = generate_prose(3, 80).split()
    near_duplicates = [
        " ".join([*words[: n % 80], f"edit{n}", *words[n % 80 + 1 :]])
        for n in range(150)
    ]
    texts = (
        [page] * 150
        + near_duplicates
        + [
            f"{generate_prose(n, 9)} {passage} {generate_prose(-n, 9)}"
            for n in range(10, 160)
        ]
    )
    texts += [
        generate_prose(n, 3) + " of the" * (n - 190) + generate_prose(-n, 3)
        for n in range(200, 350)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None)
@given(SHORT_STRINGS, st.integers(1, 9))
def test_lcp_intervals_match_maximal_repeats_with_all_occurrences(strings, min_length):
    symbols = suffix_array.to_symbols(*flatten_text_bytes(pa.array(strings)))
    symbol_list = symbols.tolist()
    occurrences = defaultdict(list)
    for start in range(len(symbol_list)):
        for end in range(start + min_length, symbol_list.index(0, start) + 1):
            occurrences[tuple(symbol_list[start:end])].append(start)

    def is_diverse(neighbours: set[int]) -> bool:
        return len(neighbours) > 1 or 0 in neighbours

    expected = [
        (len(repeat), starts)
        for repeat, starts in occurrences.items()
        if len(starts) > 1
        and all(
            is_diverse({symbol_list[start + offset] for start in starts})
            for offset in (-1, len(repeat))
        )
    ]
    suffix_order = suffix_array.build_suffix_array(symbols)
    assert suffix_order.tolist() == sorted(
        range(len(symbol_list)), key=lambda start: symbol_list[start:]
    )
    lcp, left_diverse = suffix_array.compute_lcp_and_left_diversity(
        symbols, suffix_order, min_length
    )
    ranks = suffix_array.find_candidate_suffixes(lcp, left_diverse)
    intervals = suffix_array.iter_maximal_intervals(
        lcp[ranks].tolist(), left_diverse[ranks].tolist(), [0] * len(ranks)
    )
    actual = [
        (length, sorted(suffix_order[ranks[start:end]].tolist()))
        for start, end, length, _ in intervals
    ]
    assert sorted(actual) == sorted(expected)


@settings(deadline=None)
@given(
    SHORT_STRINGS, st.integers(1, 28), st.sampled_from([lowest_hash, sum_of_distinct])
)
def test_every_window_has_one_anchor_and_equal_windows_share_it(
    strings, window, key_func
):
    anchors, windows = {}, []
    for row, run_start, n_windows, anchor in zip(
        *find_anchor_runs(pa.array(strings), window, key_func)
    ):
        for start in range(run_start, run_start + n_windows):
            windows.append((row, start))
            assert (
                anchors.setdefault(strings[row][start : start + window], anchor)
                == anchor
            )
    assert windows == [
        (row, start)
        for row, text in enumerate(strings)
        for start in range(len(text) - window + 1)
    ]


def test_edge_case_rows(spark):
    passage = generate_prose(70, 30)[:60].encode("ascii", "replace").decode()
    boundary_rows = [
        (900, passage),
        (901, passage[:49]),
        (902, passage[:50]),
        (903, passage[:25]),
        (904, passage[25:]),
    ]
    assert_matches_brute_force(
        spark,
        [
            *make_edge_case_texts(),
            *boundary_rows,
            (905, "x" * 70),
            (906, "b ab a" + "b a" * 900),
        ],
        50,
    )


def test_dense_overlapping_repeats(spark):
    rng = random.Random(0)
    assert_matches_brute_force(
        spark,
        [(n, "".join(rng.choices("abé", k=rng.randrange(300)))) for n in range(200)],
        12,
    )


@pytest.mark.parametrize("max_bucket_bytes", [1000, 2**20])
def test_large_groups(spark, max_bucket_bytes):
    assert_matches_brute_force(
        spark, make_repetitive_corpus(), 50, max_bucket_bytes=max_bucket_bytes
    )


def test_periodic_text_is_not_split_into_single_windows(spark):
    rows = [(n, generate_prose(n, 3) + " of the" * (2000 + n)) for n in range(20)]
    assert (
        find_candidate_segments(
            documents(spark, rows), 50, max_bucket_bytes=1000
        ).count()
        < 20 * 200
    )


def test_buckets_do_not_exceed_max_bucket_bytes(spark):
    aperiodic = [row for row in make_repetitive_corpus() if " of the" * 5 not in row[1]]
    segments = find_candidate_segments(
        documents(spark, aperiodic), 50, max_bucket_bytes=1000
    )
    sizes = (
        segments.select("bucket", "text")
        .distinct()
        .groupBy("bucket")
        .agg(F.sum(F.length("text")).alias("n"))
    )
    assert sizes.agg(F.max("n")).first()[0] <= 1000


def test_repeat_groups_list_every_occurrence(spark):
    passage = generate_prose(5, 40)
    rows = [
        (1, f"1{passage}1"),
        (2, f"22{passage}2 and 3{passage}3"),
        (3, f"4{passage[:120]}4"),
        (4, f"1{passage}1"),
    ]
    rows.append((5, f"{generate_prose(6, 30)}|{generate_prose(6, 30)}"))
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(set)
    for row in find_maximal_repeats(documents(spark, rows)).collect():
        groups[bytes(row.repeat_id), texts[row.doc_id][row.start : row.end]].add(
            (row.doc_id, row.start)
        )
    assert sorted(repeat.decode() for _, repeat in groups) == sorted(
        [rows[0][1], passage, passage[:120]]
    )
    for (_, repeat), occurrences in groups.items():
        pattern = re.compile(re.escape(repeat))
        assert occurrences == {
            (doc_id, match.start())
            for doc_id, text in texts.items()
            for match in pattern.finditer(text)
        }


def test_tables_without_repeats(spark):
    assert_matches_brute_force(spark, [], 50)
    assert_matches_brute_force(spark, [(1, None), (2, generate_prose(1, 50))], 50)


def test_report_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_repeats(
            read_sample_rows("documents", "doc_id", "text", scale="sf0.01"), 50
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir("sf0.01")), expected)
