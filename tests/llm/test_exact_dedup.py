import hashlib
from collections import defaultdict

import numpy as np
import pytest

from reviewloom.llm import exact_dedup, queries
from reviewloom.llm.exact_dedup import (
    DedupIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from reviewloom.llm.fuse_filter import FuseFilter
from reviewloom.llm.queries_sql import EXACT_COPIES_SQL
from tests.helpers import assert_matches_sql, assert_rows, sample_dir
from tests.llm.corpora import documents, clean_null_rows, make_edge_case_texts


def group_ids_by_text(rows: list[tuple]) -> dict[bytes, list[int]]:
    groups = defaultdict(list)
    for doc_id, text in clean_null_rows(rows):
        groups[text.encode().lower()].append(doc_id)
    return groups


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, max(doc_ids), len(doc_ids), hashlib.sha256(text).digest())
        for text, doc_ids in group_ids_by_text(rows).items()
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 1000, 11_500, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.arange(n_keys) * 3 - 500
    fuse_filter = FuseFilter.of(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(np.arange(200_000) * 3 - 499).sum() <= 15
    assert n_keys < 100_000 or 8 * fuse_filter.cells.nbytes / n_keys < 19.5


def test_edge_case_rows(spark, no_broadcast_joins):
    decisions = find_exact_duplicates(documents(spark, make_edge_case_texts()))
    assert_rows(
        decisions.select("doc_id", "keep_id", "group_size", "sha256"),
        brute_force_dedup(make_edge_case_texts()),
    )


def test_incremental_batches_do_not_modify_earlier_snapshots(spark, tmp_path):
    rows = [
        (n * 37 % 1000, "Hot" if n % 3 == 0 else f"text {n % 170}") for n in range(600)
    ]
    index = DedupIndex(spark, str(tmp_path), keys_per_shard=16)
    index.add(documents(spark, rows[:50]))
    first_snapshot_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    for batch in ([], rows[50:]):
        index.add(documents(spark, batch))
    assert all(
        path.read_bytes() == content for path, content in first_snapshot_files.items()
    )
    assert_rows(
        index.decisions().select("doc_id", "keep_id", "group_size", "sha256"),
        brute_force_dedup(rows),
    )
    assert (
        index.screen(
            f"{tmp_path}/snapshot=1", spark.range(500).toDF("key"), 500
        ).count()
        <= 1
    )


def test_key_collisions_do_not_merge_distinct_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "key_of", lambda digests: np.zeros(len(digests), np.int64)
    )
    index = DedupIndex(spark, str(tmp_path))
    index.add(documents(spark, [(1, "a"), (2, "b")]))
    index.add(documents(spark, [(3, "A"), (4, "c")]))
    expected = [(1, 3, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2)]
    assert_rows(
        index.decisions().select("doc_id", "keep_id", "first_snapshot"), expected
    )


def test_keeps_one_full_row_per_distinct_text(spark):
    rows = [
        *make_edge_case_texts(),
        (800, "Same id"),
        (800, "same ID"),
        (800, "other text"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    actual = group_ids_by_text(
        [(row.doc_id, row.text) for row in deduplicated.collect()]
    )
    assert actual == {
        text: [max(doc_ids)] for text, doc_ids in group_ids_by_text(rows).items()
    }


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), data_dir, EXACT_COPIES_SQL
    )
