import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reviewloom.llm import mixing, queries
from reviewloom.llm.mixing import plan_mix
from reviewloom.llm.tables import stored
from tests import large_scale
from tests.helpers import (
    assert_rows,
    frame,
    get_physical_plan,
    collect_rows,
    sample_dir,
)
from tests.llm.corpora import documents, make_edge_case_texts, read_sample_rows

SCHEMA = "doc_id long, text string, source string"


def expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_production_mix(decisions: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    source_sizes = Counter()
    assert Counter((row.doc_id, row.source, row.size) for row in decisions) == Counter(
        doc_sizes
    )
    sampled_sizes = Counter()
    max_sizes = defaultdict(int)
    for (_, source, size), n_rows in Counter(doc_sizes).items():
        source_sizes[source] += size * n_rows
        max_sizes[source] = max(max_sizes[source], size * n_rows)
    targets = expected_targets(source_sizes)
    for row in decisions:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.copies <= 2
        sampled_sizes[row.source] += row.copies * row.size
    assert all(
        abs(sampled_sizes[source] - target) <= max_sizes[source] / 2 + 0.5
        for source, target in targets.items()
    )


def test_edge_case_rows_and_sources(spark, no_broadcast_joins):
    sources = ["b", "B", None, "", "é", "\uffff", "😀"]
    rows = [
        (doc_id, text, sources[(doc_id or 0) % 8 % 7])
        for doc_id, text in make_edge_case_texts()
    ] + [(900, None, "blank")]
    docs = documents(spark, rows, SCHEMA)
    mix = queries.plan_production_mix(docs)
    decisions = mix.decisions().collect()
    mixed = mix.apply(docs)
    assert_production_mix(decisions, rows)
    assert mixed.dtypes == docs.dtypes
    assert_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in decisions for _ in range(row.copies)],
    )


def test_skewed_source_samples_are_nested_and_within_one_document_of_budget(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randint(1, 9), "hot" if n % 10 else "unweighted")
        for n in range(40_000)
    ]
    docs = frame(spark, rows, SCHEMA)
    weights = frame(
        spark, [("hot", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    n_words = sum(len(text) // 2 for _, text, _ in rows)
    sampled_ids = []
    for fraction, df in [(0.3, docs), (0.31, docs), (0.31, docs.repartition(7))]:
        sampled_rows = (
            plan_mix(df, weights, fraction, 1).decisions().where("copies > 0").collect()
        )
        assert {row.source for row in sampled_rows} == {"hot"}
        assert abs(sum(row.size for row in sampled_rows) - fraction * n_words) <= 5
        sampled_ids.append({row.doc_id for row in sampled_rows})
    assert sampled_ids[0] < sampled_ids[1] == sampled_ids[2]


def test_skewed_null_source_is_salted_and_only_its_boundary_bucket_is_refined(spark):
    source = when(col("id") % 3 > 0, (col("id") % 4).cast("string")).alias("source")
    docs = spark.range(0, 60_000, 1, 8).select(
        col("id").alias("doc_id"), lit("two words").alias("text"), source
    )
    stored_row_counts = []

    def count_and_store(df: DataFrame) -> DataFrame:
        stored_row_counts.append(df.count())
        return stored(df)

    with patch.object(mixing, "stored", count_and_store):
        mix = queries.plan_production_mix(docs)
    sizes_row_count, *later_row_counts = stored_row_counts
    assert sizes_row_count == 60_000 and 5 < max(later_row_counts) < 120

    expected = collect_rows(mix.decisions())
    with large_scale.no_broadcast_joins(spark):
        assert "_salt" in get_physical_plan(
            mix.decisions()
        ) and "_salt" in get_physical_plan(mix.apply(docs))
        assert_rows(mix.decisions(), expected)


def test_duplicate_and_invalid_weights(spark):
    docs = frame(
        spark, [(n, "word", source) for n, source in enumerate("aaaabbbbcc")], SCHEMA
    )
    weights = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", 2.0),
        ("b", -1.0),
        ("c", math.nan),
        ("c", math.inf),
        ("c", None),
    ]
    decisions = plan_mix(
        docs, frame(spark, weights, "source string, weight double"), 0.5, 1
    ).decisions()
    totals = decisions.groupBy("source", "target").agg(count("*"), F.sum("copies"))
    assert_rows(totals, [("a", 3.0, 4, 3), ("b", 2.0, 4, 2), ("c", 0.0, 2, 0)])


def test_empty_table(spark):
    docs = documents(spark, [], SCHEMA)
    mix = queries.plan_production_mix(docs)
    assert mix.decisions().isEmpty() and mix.apply(docs).isEmpty()


def test_report_meets_targets_without_python_udfs_or_sorting(spark):
    report = queries.source_mix(spark, sample_dir("sf0.01"))
    assert not any(
        operator in get_physical_plan(report)
        for operator in ("Python", "Arrow", "Pandas", "Sort")
    )
    assert_production_mix(
        report.collect(),
        read_sample_rows("documents", "doc_id", "text", "source", scale="sf0.01"),
    )
    assert all(
        taken == size * copies
        for taken, size, copies in collect_rows(
            report.select("taken", "size", "copies")
        )
    )
