"""Tests for the physical plan properties that matter most on large tables."""

import re

import pytest

from reviewloom.operators.classifier import predict_category
from reviewloom.operators.records import parse_reviews
from reviewloom.queries import curation, recommendations
from reviewloom.queries.inputs import load_stored_classifier
from reviewloom.runtime.session import materialize
from reviewloom.runtime.sizing import collect_at_most
from reviewloom.sources.tables import read_table
from tests.helpers import get_physical_plan


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(df, "formatted")
    )
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_product_filters_are_pushed_down(spark, odd_dir):
    product_plan = get_physical_plan(
        curation.reviews_for_product(spark, odd_dir, "B00P01"), "formatted"
    )
    assert "EqualTo(product_id,B00P01)" in product_plan
    neighbour_plan = get_physical_plan(
        recommendations.neighbour_reviews(spark, odd_dir), "formatted"
    )
    assert (
        re.search(r"PushedFilters: .*(In|EqualTo)\(product_id", neighbour_plan)
        and "Exchange" not in neighbour_plan
    )


def test_parsing_splits_each_record_once_without_shuffle(spark, odd_dir):
    plan = get_physical_plan(parse_reviews(read_table(spark, odd_dir, "review_dump")))
    assert plan.count("split(") == 1 and "Exchange" not in plan


def test_vocabulary_over_budget_is_joined_without_broadcast(
    spark, odd_dir, huge_models
):
    texts_df = read_table(spark, odd_dir, "reviews").select("text")
    plan = get_physical_plan(
        predict_category(texts_df, load_stored_classifier(spark, odd_dir))
    )
    assert "FlatMapCoGroupsInArrow" in plan and "Broadcast" not in plan


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "labels")) == 3
    with pytest.raises(ValueError, match="more than 2 labels"):
        collect_at_most(spark.range(3), 2, "labels")
