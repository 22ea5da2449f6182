"""Tests for the shuffle and storage costs of building the ratings matrix."""

from pathlib import Path

from pyspark.sql.functions import concat, lit, md5

from reviewloom.operators.ratings import CELL_KEYS, build_ratings_matrix
from tests.helpers import assert_rows, frame, get_physical_plan


def test_ratings_are_shuffled_by_user_only_once(spark, no_broadcast_joins):
    rows = [("hot", f"p{i}", "5.0") for i in range(20)] + [
        ("rare", "p1", "1.0"),
        (None, "p2", "1.0"),
    ]
    rows += [("u", "p0", "2.0"), ("u", None, "3.0")]
    ratings_df = build_ratings_matrix(
        frame(spark, rows, "user_id string, product_id string, score string"), 2, 2
    )
    assert "hashpartitioning(user_id" not in get_physical_plan(ratings_df)
    assert_rows(ratings_df, [("hot", "p0", 1, 5.0), ("u", "p0", 1, 2.0)])


def test_stored_ratings_stay_compact_when_ids_exceed_dictionary_encoding_limit(spark):
    n_cells, id_length = 50_000, 32
    id_cols = (md5(concat(lit(name), "id")).alias(name) for name in CELL_KEYS)
    ratings_df = build_ratings_matrix(
        spark.range(n_cells).select(*id_cols, lit("4.0").alias("score")), 1, 1
    )
    n_bytes = sum(
        Path(file.removeprefix("file:")).stat().st_size
        for file in ratings_df.inputFiles()
    )
    assert 0 < n_bytes < 0.7 * n_cells * len(CELL_KEYS) * id_length
    assert ratings_df.count() == n_cells


def test_holdout_pairs_are_excluded_from_both_thresholds(spark, no_broadcast_joins):
    rows = [
        ("u1", "A", "5.0"),
        ("u1", "B", "3.0"),
        ("u2", "A", "4.0"),
        ("u3", "A", "2.0"),
        ("u3", "C", "2.0"),
    ]
    rows += [("u2", "B", "1.0"), ("u3", "B", "1.0")] * 10
    reviews_df = frame(spark, rows, "user_id string, product_id string, score string")
    holdout_df = frame(
        spark,
        [("u2", "B"), ("u2", "B"), ("u3", "B"), ("u1", None)],
        "user_id string, product_id string",
    )
    assert_rows(
        build_ratings_matrix(reviews_df, 2, 2, holdout_df),
        [("u1", "A", 1, 5.0), ("u3", "A", 1, 2.0)],
    )
