import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, when

from reviewloom.operators.ordering import top_k_per_group, with_global_row_number
from reviewloom.operators.recommender_audit import compute_user_overlap
from reviewloom.runtime.joins import SaltedRows, skew_join
from reviewloom.runtime.session import session_settings
from tests.helpers import assert_rows, frame, get_physical_plan, collect_rows

N_ROWS = 9000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates of one hot key and another third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500)
    return spark.range(0, N_ROWS, 1, 16).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, no_broadcast_joins, how):
    lookup_df = frame(
        spark,
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (999, "e")],
        "key bigint, value string",
    )
    joined = skew_join(skewed, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined)
    assert_rows(joined, collect_rows(skewed.join(lookup_df, "key", how)))


def test_salting_limits_rows_per_join_key(skewed, no_broadcast_joins):
    salted = SaltedRows.of(skewed, ["key"])
    max_rows_per_key = (
        salted.rows.groupBy(*salted.join_keys).count().agg(F.max("count")).first()[0]
    )
    assert max_rows_per_key < N_ROWS / 12


def test_user_overlap_salts_hot_product_key(spark, no_broadcast_joins, monkeypatch):
    product = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 900).cast("string")
    )
    reviews = spark.range(N_ROWS).select(
        floor(col("id") / 3).alias("user_id"), product.alias("product_id")
    )
    recommendations = frame(
        spark,
        [("1", ["hot", "2", "4"])],
        "product_id string, recommendations array<string>",
    )
    max_rows_per_key = []
    original_join = SaltedRows.join

    def spy_join(salted: SaltedRows, *args):
        max_rows_per_key.append(
            salted.rows.groupBy(*salted.join_keys)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_join(salted, *args)

    monkeypatch.setattr(SaltedRows, "join", spy_join)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        overlap = compute_user_overlap(recommendations, reviews)
    assert_rows(
        overlap.select("other_id", "n_shared"), [("hot", 10), ("2", 10), ("4", 0)]
    )
    assert max(max_rows_per_key) < N_ROWS / 10


def test_skew_join_broadcasts_small_table_without_salting(spark, skewed):
    plan = get_physical_plan(
        skew_join(skewed, frame(spark, [(0,)], "key bigint"), "key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    values = spark.range(0, 1000, 1, 7).select((col("id") * 37 % 1000).alias("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = with_global_row_number(values, [desc("value")], "position", first=1)
    assert numbered.rdd.getNumPartitions() > 1
    assert_rows(numbered, [(value, 1000 - value) for value in range(1000)])


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_group(skewed, "key", ["key"], 3)
    )
