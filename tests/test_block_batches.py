import numpy as np
import pyarrow as pa
import pytest

from reviewloom.linalg.blocks import BroadcastPasses, JoinPasses, SparseBlock


@pytest.mark.parametrize("kind", [BroadcastPasses, JoinPasses])
def test_arrow_batch_size_is_bounded(spark, kind):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    packed = SparseBlock.pack(
        np.full(2**15, 64), np.tile(np.arange(64), 2**15), np.ones(2**21)
    )
    blocks_df = (
        spark.createDataFrame(pa.table(packed))
        .crossJoin(spark.range(2))
        .drop("id")
        .repartition(1)
    )
    with kind.over(blocks_df, 64) as passes:
        sizes = [
            row.n_bytes
            for row in passes.blocks.mapInArrow(
                measure_batch_sizes, "n_bytes long"
            ).collect()
        ]
    assert max(sizes) < 6 * 2**20 < 32 * 2**20 < sum(sizes)
