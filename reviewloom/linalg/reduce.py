"""Tree aggregation of small matrices over a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewloom.runtime.sizing import VALUE_BYTES

MAX_FAN_IN = 256
BYTES_PER_NODE = 64 * 2**20


def sum_matrices(
    df: DataFrame,
    n_partitions: int,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``batch_fn`` over all batches of ``df`` using tree aggregation with bounded fan-in.

    ``n_partitions`` is an upper bound on its partition count; querying an adaptive plan for it would trigger shuffles.
    """

    def make_reducer(to_matrix: Callable[[pa.RecordBatch], np.ndarray]):
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"partial": [sum(map(to_matrix, batches), np.zeros(shape)).tobytes()]}
            )

        return sum_partition

    def sum_partials(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(
            (
                np.frombuffer(part.as_buffer()).reshape(shape)
                for part in batch["partial"]
            ),
            np.zeros(shape),
        )

    partials = df.mapInArrow(make_reducer(batch_fn), "partial binary")
    n_partials = n_partitions
    fan_in = min(max(BYTES_PER_NODE // (VALUE_BYTES * math.prod(shape)), 2), MAX_FAN_IN)
    while n_partials > fan_in:
        n_partials = math.ceil(n_partials / fan_in)
        partials = partials.repartition(n_partials).mapInArrow(
            make_reducer(sum_partials), "partial binary"
        )
    return sum_partials(partials.toArrow())
