import numpy as np
import pyarrow as pa
import pytest

from reviewloom.linalg import blocks
from reviewloom.linalg.blocks import BroadcastPasses, SparseBlock
from reviewloom.runtime.session import session_settings
from reviewloom.runtime.sizing import MODEL_BUDGET_KEY


@pytest.mark.parametrize(
    "budget", ["0", "1000000"], ids=["added in Spark", "collected"]
)
def test_partial_sums_are_emitted_per_range_not_per_column(spark, monkeypatch, budget):
    captured, partial_sums = [], blocks._partial_sums
    monkeypatch.setattr(
        blocks,
        "_partial_sums",
        lambda *args: captured.append(partial_sums(*args)) or captured[-1],
    )
    monkeypatch.setattr(blocks, "BLOCK_ENTRIES", 100)
    monkeypatch.setattr(blocks, "RANGE_VALUES", 200)
    matrix = np.zeros((8, 200))
    vectors = np.arange(600.0).reshape(3, 200)
    nonzero_cols = np.arange(1, 200, 2)
    matrix[:, nonzero_cols] = np.random.default_rng(0).random((8, 100))
    packed = SparseBlock.pack(
        np.full(8, 100), np.tile(nonzero_cols, 8), matrix[:, nonzero_cols].ravel()
    )

    def kernel(block, operand):
        return block.values.sum(), block.transposed_times(block.times(operand))

    blocks_df = spark.createDataFrame(pa.table(packed)).repartition(2)
    with session_settings(spark, {MODEL_BUDGET_KEY: budget}), BroadcastPasses.over(
        blocks_df, 200
    ) as passes:
        total, gram_products = passes.run(kernel, vectors)
    assert total == pytest.approx(matrix.sum())
    np.testing.assert_allclose(gram_products, vectors @ matrix.T @ matrix)
    assert captured[0].columns == ["range_no", "keys", "vectors"]


@pytest.mark.parametrize("n_columns", [255, 256, 257, 65_535, 65_536, 65_537])
def test_slot_indices_do_not_overflow_at_dtype_boundaries(n_columns):
    packed = SparseBlock.pack(
        np.array([n_columns]), np.arange(n_columns), np.ones(n_columns)
    )
    [block] = SparseBlock.unpack(packed)
    np.testing.assert_array_equal(block.slots, np.arange(n_columns))
