import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, octet_length

from reviewloom.linalg import blocks
from reviewloom.linalg.blocks import JoinPasses, SparseBlock
from reviewloom.linalg.table_space import TableSpace
from reviewloom.runtime.session import session_settings
from reviewloom.runtime.sizing import fits_broadcast
from tests.helpers import get_physical_plan


def test_passes_do_not_inflate_size_estimates_or_reshuffle_stored_vectors(spark):
    keys_df = spark.range(10).toDF("key")
    space = TableSpace(keys_df, 10)
    vector_sets = [space.attach(keys_df.select("key", array(lit(1.0))), 1)]
    for _ in range(4):
        total = space.combine(vector_sets, np.ones((1, len(vector_sets))))
        vector_sets.append(space.attach(space.frame(total), 1))

    np.testing.assert_allclose(
        space.dots(vector_sets[:1], vector_sets), [[10, 10, 20, 40, 80]]
    )
    assert all(
        fits_broadcast(df) for vectors in vector_sets for df in vectors.columns.values()
    )
    assert "Exchange" not in get_physical_plan(
        space.frame(space.combine(vector_sets, np.eye(len(vector_sets))))
    )


def test_join_pass_sends_each_column_once_per_group_without_shuffling_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", 10)
    monkeypatch.setattr("reviewloom.linalg.table_space.COORDINATES_PER_SLICE", 4)
    matrix = np.random.default_rng(0).random((50, 10))
    packed = SparseBlock.pack(
        np.full(50, 10), np.tile(np.arange(10), 50), matrix.ravel()
    )

    def kernel(block, vectors):
        return block.values.sum(), block.transposed_times(block.times(vectors))

    with JoinPasses.over(spark.createDataFrame(pa.table(packed)), 10) as passes:
        operand = passes.space.transform(lambda keys: keys[np.newaxis] + 1.0)
        total, gram_product = passes.run(kernel, operand)
        assert total == pytest.approx(matrix.sum())
        np.testing.assert_allclose(
            passes.space.head(gram_product, 10), [matrix.T @ matrix @ np.arange(1, 11)]
        )

        bytes_sent = (
            passes.space.parcels(operand, passes.routes)
            .agg(F.sum(octet_length("coordinates")))
            .first()[0]
        )
        assert bytes_sent <= spark.sparkContext.defaultParallelism * 10 * 8
        plan_above_cache = get_physical_plan(passes._routed(operand)).partition(
            "InMemoryTableScan"
        )[0]
        assert "Exchange" not in plan_above_cache and "Sort [" not in plan_above_cache


def test_short_vector_partitions_are_capped_at_default_parallelism(spark, monkeypatch):
    monkeypatch.setattr("reviewloom.linalg.table_space.COORDINATES_PER_SLICE", 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        space = TableSpace(spark.range(50).toDF("key"), 50)
        ones = space.transform(lambda keys: np.ones((1, len(keys))))
        assert (
            space.frame(ones).rdd.getNumPartitions()
            == spark.sparkContext.defaultParallelism
        )
        assert space.dots([ones], [ones]).item() == 50
