"""A sparse matrix cached as compressed row blocks, with aggregations over those blocks.

Each solver pass gives a block the operand values for only the columns it uses, then sums the results by
column. The cached blocks are never shuffled.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from reviewloom.linalg.reduce import sum_matrices
from reviewloom.linalg.spaces import ArraySpace
from reviewloom.linalg.table_space import (
    SUMS_SCHEMA,
    ReceivedCoordinates,
    TableBundle,
    TableSpace,
)
from reviewloom.runtime.arrow import to_list_array
from reviewloom.runtime.session import cached, checkpoint, session_settings
from reviewloom.runtime.sizing import VALUE_BYTES, get_model_budget

BLOCK_SCHEMA = (
    "columns array<bigint>, lengths binary, slots binary, values binary, targets binary, "
    "private_rows binary, private_values binary, private_names array<string>"
)
BLOCK_INPUT_BYTES = 16 * 2**20
BLOCK_ENTRIES = 2**18
# Each block is a multi-megabyte row, so the default Arrow batch size would send dozens to Python at once.
FEW_BLOCKS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}
# Maximum number of operand values sent to a single task.
GROUP_VALUES = 2**27
# Reserved key that stores a block's scalar result alongside its column sums. No column uses this key.
SCALAR_KEY = -1
# Each task serializes its sums as one row per key range, with about this many values per range.
RANGE_VALUES = 2**18
RANGE_SCHEMA = "range_no bigint, keys binary, vectors binary"


class SingletonEntries(NamedTuple):
    """Entries of single-entry columns, in row order. These columns have a name but no index."""

    rows: np.ndarray
    values: np.ndarray
    names: pa.Array | None


NO_PRIVATE_ENTRIES = SingletonEntries(
    np.zeros(0, np.intp), np.zeros(0), pa.array([], pa.string())
)


@dataclass(frozen=True)
class SparseBlock:
    """A block of sparse matrix rows, each with at least one entry.

    ``columns`` holds the sorted indices of the matrix columns the block uses. ``lengths`` and ``targets`` hold each
    row's entry count and optional class label. ``values`` and ``slots`` hold each entry's value and its index
    into ``columns``. Dense operands and results hold one vector per row and exclude the ``private`` singleton entries.
    """

    columns: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    targets: np.ndarray
    private: SingletonEntries

    @staticmethod
    def pack(
        lengths: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        targets=(),
        private=NO_PRIVATE_ENTRIES,
    ) -> pa.RecordBatch:
        """Serialize row-ordered entries and optional per-row class labels into ``BLOCK_SCHEMA`` rows.

        Blocks are split on row boundaries and hold about ``BLOCK_ENTRIES`` entries each.
        """
        row_offsets = np.cumsum(lengths) - lengths
        row_splits = np.flatnonzero(np.diff(row_offsets // BLOCK_ENTRIES)) + 1

        def split_to_bytes(
            array: np.ndarray, dtype: type, split_indices: np.ndarray
        ) -> list[bytes]:
            return [
                part.tobytes()
                for part in np.split(np.asarray(array, dtype), split_indices)
            ]

        used_columns, slots = zip(
            *(
                np.unique(part, return_inverse=True)
                for part in np.split(columns, row_offsets[row_splits])
            )
        )
        first_rows = np.append(0, row_splits)
        bounds = np.searchsorted(
            private.rows, np.append(first_rows, len(lengths))
        ).astype(np.int32)
        return pa.record_batch(
            {
                "columns": pa.array(
                    [part.astype(np.int64) for part in used_columns],
                    pa.list_(pa.int64()),
                ),
                "lengths": split_to_bytes(lengths, np.int32, row_splits),
                "slots": [
                    part.astype(np.min_scalar_type(len(cols))).tobytes()
                    for part, cols in zip(slots, used_columns)
                ],
                "values": split_to_bytes(values, np.float64, row_offsets[row_splits]),
                "targets": split_to_bytes(targets, np.int32, row_splits),
                "private_rows": split_to_bytes(
                    private.rows - np.repeat(first_rows, np.diff(bounds)),
                    np.int32,
                    bounds[1:-1],
                ),
                "private_values": split_to_bytes(
                    private.values, np.float64, bounds[1:-1]
                ),
                "private_names": pa.ListArray.from_arrays(bounds, private.names),
            }
        )

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Iterator["SparseBlock"]:
        """Deserialize a batch of ``BLOCK_SCHEMA`` rows into blocks. The ``private_names`` column is optional."""
        for i in range(len(batch)):
            lengths, targets, private_rows = (
                np.frombuffer(batch[name][i].as_buffer(), np.int32).astype(np.intp)
                for name in ("lengths", "targets", "private_rows")
            )
            columns = batch["columns"][i].values.to_numpy()
            slots = np.frombuffer(
                batch["slots"][i].as_buffer(), np.min_scalar_type(len(columns))
            ).astype(np.intp)
            values, private_values = (
                np.frombuffer(batch[name][i].as_buffer())
                for name in ("values", "private_values")
            )
            names = (
                batch["private_names"][i].values
                if "private_names" in batch.column_names
                else None
            )
            yield cls(
                columns,
                lengths,
                slots,
                values,
                targets,
                SingletonEntries(private_rows, private_values, names),
            )

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the block by each vector. Vectors have one element per column the block uses."""
        row_offsets = np.cumsum(self.lengths) - self.lengths
        return np.stack(
            [
                np.add.reduceat(vector[self.slots] * self.values, row_offsets)
                for vector in vectors
            ]
        )

    def transposed_times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the transposed block by each vector. Vectors have one element per row of the block."""
        return np.stack(
            [
                np.bincount(self.slots, np.repeat(vector, self.lengths) * self.values)
                for vector in vectors
            ]
        )

    def squared(self) -> "SparseBlock":
        """Return a copy of the block with ``values`` squared element-wise."""
        return replace(self, values=self.values**2)

    def every(self, step: int) -> "SparseBlock":
        """Subsample every ``step``-th row, keeping the same ``columns`` and dropping singleton column names."""
        entry_mask = np.repeat(np.arange(len(self.lengths)) % step == 0, self.lengths)
        private_mask = self.private.rows % step == 0
        private = SingletonEntries(
            self.private.rows[private_mask] // step,
            self.private.values[private_mask],
            None,
        )
        lengths = self.lengths[::step]
        targets = self.targets[::step]
        return SparseBlock(
            self.columns,
            lengths,
            self.slots[entry_mask],
            self.values[entry_mask],
            targets,
            private,
        )

    def dense_corner(self, n_columns: int) -> np.ndarray:
        """Return this block's values in the first ``n_columns`` matrix columns as a dense float32 array."""
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        columns = self.columns[self.slots]
        mask = columns < n_columns
        dense = np.zeros((len(self.lengths), n_columns), np.float32)
        dense[rows[mask], columns[mask]] = self.values[mask]
        return dense


# Maps a block and the operand values for its columns to a scalar and an array of the operand's shape.
Kernel = Callable[[SparseBlock, np.ndarray], tuple[float, np.ndarray]]
# Maps a block and its operand values to a small, fixed-shape array.
SummaryFn = Callable[[SparseBlock, np.ndarray], np.ndarray]
# Maps a block and its operand values to a batch of output rows.
ReportFn = Callable[[SparseBlock, np.ndarray], pa.RecordBatch]
# Reads the blocks in a record batch, pairing each with the operand values for its columns.
BlockReader = Callable[[pa.RecordBatch], Iterator[tuple[SparseBlock, np.ndarray]]]


def choose_group_count(
    spark: SparkSession, n_entries: int, n_columns: int, size: int
) -> int:
    """Choose the number of block groups (one per task) for an operand with ``size`` values per column.

    Each task may read the entire operand and return a result of the same size. Parallelism is therefore capped so each
    task has about as many entries as the operand has values, keeping data transfer proportional to the entry count.
    The cap is exceeded only if the operand is larger than ``GROUP_VALUES`` and cannot be sent in full to one task.
    """
    preferred_count = min(
        math.ceil(n_entries / (n_columns * size)), spark.sparkContext.defaultParallelism
    )
    if n_columns * size <= GROUP_VALUES:
        return preferred_count
    return max(preferred_count, math.ceil(n_entries * size / GROUP_VALUES))


def assign_groups(blocks: DataFrame, n_groups: int) -> DataFrame:
    """Add a ``group`` column, assigned round-robin within each partition and offset by the partition id."""
    position = monotonically_increasing_id() % 2**33 + spark_partition_id()
    return blocks.withColumn("group", (position % n_groups).cast("int"))


def _partial_sums(
    rows: DataFrame, reader: BlockReader, kernel: Kernel, n_columns: int, size: int
) -> DataFrame:
    """Pre-aggregate the kernel results by column within each task and return them as ``RANGE_SCHEMA`` rows."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        sums = np.zeros((n_columns, size))
        is_used = np.zeros(n_columns, bool)
        for block, operand in (pair for batch in batches for pair in reader(batch)):
            scalar, column_sums = kernel(block, operand)
            total += scalar
            sums[block.columns] += column_sums.T
            is_used[block.columns] = True
        keys = np.append(SCALAR_KEY, np.flatnonzero(is_used))
        vectors = np.vstack([np.full(size, total), sums[is_used]])
        ranges, starts = np.unique(
            (keys - SCALAR_KEY) * size // RANGE_VALUES, return_index=True
        )
        yield from map(
            _serialize_range,
            ranges,
            np.split(keys, starts[1:]),
            np.split(vectors, starts[1:]),
        )

    return rows.drop("private_names").mapInArrow(sum_partition, RANGE_SCHEMA)


def _serialize_range(
    range_no: int, keys: np.ndarray, vectors: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "range_no": [range_no],
            "keys": [keys.tobytes()],
            "vectors": [vectors.tobytes()],
        }
    )


def _deserialize_ranges(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for range_no, packed_keys, vectors in zip(*batch.columns):
        keys = np.frombuffer(packed_keys.as_buffer(), np.int64)
        yield range_no.as_py(), keys, np.frombuffer(vectors.as_buffer()).reshape(
            len(keys), -1
        )


def _scatter_add(
    indices: np.ndarray, parts: Sequence[np.ndarray], n_bins: int
) -> np.ndarray:
    """Sum the row vectors of all ``parts`` by their ``indices``, returning one column per index."""
    coordinates = zip(*(part.T for part in parts))
    return np.stack(
        [np.bincount(indices, np.concatenate(chunks), n_bins) for chunks in coordinates]
    )


def _sum_by_key(partials: DataFrame) -> DataFrame:
    """Merge partial sums into one row per key range, incrementally so memory does not grow with the task count."""

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _deserialize_ranges(batch))
        for range_no, range_rows in itertools.groupby(rows, lambda row: row[0]):
            _, keys, vectors = row = next(range_rows)
            n_bins = math.ceil(RANGE_VALUES / vectors.shape[1])
            sums = np.zeros((n_bins, vectors.shape[1]))
            used_keys = np.full(n_bins, SCALAR_KEY - 1)
            for _, keys, vectors in itertools.chain([row], range_rows):
                sums[keys % n_bins] += vectors
                used_keys[keys % n_bins] = keys
            yield _serialize_range(
                range_no,
                used_keys[used_keys >= SCALAR_KEY],
                sums[used_keys >= SCALAR_KEY],
            )

    return (
        partials.repartition("range_no")
        .sortWithinPartitions("range_no")
        .mapInArrow(merge_partials, RANGE_SCHEMA)
    )


def _sum_block_summaries(
    rows: DataFrame,
    n_partitions: int,
    reader: BlockReader,
    summary_fn: SummaryFn,
    shape: tuple[int, ...],
) -> np.ndarray:
    rows = rows.drop("private_names")
    return sum_matrices(
        rows,
        n_partitions,
        lambda batch: sum(summary_fn(*pair) for pair in reader(batch)),
        shape,
    )


def _map_blocks_to_table(
    rows: DataFrame, reader: BlockReader, report: ReportFn, schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (report(*pair) for batch in batches for pair in reader(batch))

    return checkpoint(rows.mapInArrow(map_partition, schema))


@dataclass(frozen=True)
class BroadcastPasses:
    """Solver passes that broadcast the operand array. The caller must check that it fits the model budget."""

    blocks: DataFrame
    n_columns: int
    n_blocks: int
    n_partial_sums: int
    n_partitions: int
    space: ArraySpace

    @classmethod
    @contextmanager
    def over(
        cls, blocks: DataFrame, n_columns: int, depth: int = 1
    ) -> Iterator["BroadcastPasses"]:
        with session_settings(blocks.sparkSession, FEW_BLOCKS), cached(blocks):
            used_keys_df = blocks.select(
                spark_partition_id().alias("partition"), explode("columns").alias("key")
            )
            counts = used_keys_df.agg(
                approx_count_distinct(xxhash64("partition", "key")),
                F.max("partition") + 1,
            ).first()
            yield cls(blocks, n_columns, blocks.count(), *counts, ArraySpace(depth))

    def zeros(self) -> np.ndarray:
        return np.zeros((1, self.space.depth * self.n_columns))

    def frame(self, vector: np.ndarray) -> DataFrame:
        """Convert a vector to a ``key, vector`` DataFrame with one row per matrix column."""
        data = {
            "key": np.arange(self.n_columns),
            "vector": to_list_array(vector.reshape(-1, self.n_columns).T),
        }
        return self.blocks.sparkSession.createDataFrame(pa.table(data))

    def run(self, kernel: Kernel, operand: np.ndarray) -> tuple[float, np.ndarray]:
        """Apply the kernel to every block and return the sums of its scalar and array results."""
        size = operand.size // self.n_columns
        with self._feeding(operand) as reader:
            partials = _partial_sums(self.blocks, reader, kernel, self.n_columns, size)
            if self.n_partial_sums * (size + 1) * VALUE_BYTES > get_model_budget(
                partials.sparkSession
            ):
                partials = _sum_by_key(partials)
            _, keys, vectors = zip(*_deserialize_ranges(partials.toArrow()))
        sums = _scatter_add(
            np.concatenate(keys) - SCALAR_KEY, vectors, self.n_columns + 1
        )
        return sums[0, 0], sums[:, 1:].reshape(operand.shape)

    def summarize(
        self, summary_fn: SummaryFn, operand: np.ndarray, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``summary_fn`` to every block and sum the results."""
        with self._feeding(operand) as reader:
            return _sum_block_summaries(
                self.blocks, self.n_partitions, reader, summary_fn, shape
            )

    def tabulate(self, report: ReportFn, operand: np.ndarray, schema: str) -> DataFrame:
        """Apply ``report`` to every block and return the rows as a checkpointed DataFrame."""
        with self._feeding(operand) as reader:
            return _map_blocks_to_table(self.blocks, reader, report, schema)

    @contextmanager
    def _feeding(self, operand: np.ndarray) -> Iterator[BlockReader]:
        broadcast = self.blocks.sparkSession.sparkContext.broadcast(
            operand.reshape(-1, self.n_columns)
        )
        try:
            yield lambda batch: (
                (block, broadcast.value.take(block.columns, 1))
                for block in SparseBlock.unpack(batch)
            )
        finally:
            broadcast.destroy()


@dataclass(frozen=True)
class JoinPasses:
    """Join-based equivalent of ``BroadcastPasses`` for an operand of any size, stored in a DataFrame.

    Blocks are cached in groups, one group per task. Each pass sends a group the operand values for the columns its
    blocks use, in one message per slice of the operand table. The group's sums are sent back the same way.
    """

    blocks: DataFrame
    n_blocks: int
    n_partitions: int
    routes: DataFrame
    space: TableSpace

    @classmethod
    @contextmanager
    def over(
        cls,
        blocks: DataFrame,
        n_columns: int,
        depth: int = 1,
        n_vectors: int = 1,
        keys: DataFrame | None = None,
    ) -> Iterator["JoinPasses"]:
        """Set up passes of up to ``n_vectors`` vectors each. The column ``keys`` default to ``range(n_columns)``."""
        spark = blocks.sparkSession
        blocks = checkpoint(blocks)
        n_blocks, n_bytes = blocks.agg(
            count("*"), F.sum(octet_length("values"))
        ).first()
        # Use at least two groups, as Spark would reshuffle a single-partition table for every join.
        n_groups = max(
            choose_group_count(
                spark, n_bytes // VALUE_BYTES, n_columns, depth * n_vectors
            ),
            2,
        )
        space = TableSpace(
            spark.range(n_columns).toDF("key") if keys is None else keys,
            n_columns,
            depth,
        )

        # Each group has a placeholder row, sorted before its blocks, that the operand messages are joined to.
        placeholders_df = spark.range(n_groups, numPartitions=1).select(
            col("id").cast("int").alias("group")
        )
        rows = assign_groups(blocks, n_groups).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        rows = rows.withColumn("is_block", isnotnull("values")).repartitionById(
            n_groups, "group"
        )
        with session_settings(spark, FEW_BLOCKS), ExitStack() as stack:
            with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
                grouped_df = stack.enter_context(
                    cached(rows.sortWithinPartitions("group", "is_block"))
                )
            required_keys_df = grouped_df.select(
                "group", explode("columns").alias("key")
            ).distinct()
            yield cls(
                grouped_df, n_blocks, n_groups, space.routes(required_keys_df), space
            )

    def zeros(self) -> TableBundle:
        depth = self.space.depth
        return self.space.transform(lambda keys: np.zeros((depth, len(keys))))

    def frame(self, vector: TableBundle) -> DataFrame:
        return self.space.frame(vector)

    def run(self, kernel: Kernel, operand: TableBundle) -> tuple[float, TableBundle]:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reader = _RoutedBlockReader()
            pairs = (pair for batch in batches for pair in reader(batch))
            for coordinates, group_pairs in itertools.groupby(
                pairs, lambda _: reader.delivery
            ):
                total = 0.0
                sums = np.zeros_like(coordinates.by_key)
                for block, values in group_pairs:
                    scalar, column_sums = kernel(block, values)
                    total += scalar
                    sums[coordinates.places(block.columns)] += column_sums.T
                yield from coordinates.answer(total, sums)

        partials = (
            self._routed(operand)
            .drop("private_names")
            .mapInArrow(sum_partition, SUMS_SCHEMA)
        )
        return self.space.attach_sums(partials, len(operand))

    def summarize(
        self, summary_fn: SummaryFn, operand: TableBundle, shape: tuple[int, ...]
    ) -> np.ndarray:
        return _sum_block_summaries(
            self._routed(operand),
            self.n_partitions,
            _RoutedBlockReader(),
            summary_fn,
            shape,
        )

    def tabulate(
        self, report: ReportFn, operand: TableBundle, schema: str
    ) -> DataFrame:
        return _map_blocks_to_table(
            self._routed(operand), _RoutedBlockReader(), report, schema
        )

    def _routed(self, operand: TableBundle) -> DataFrame:
        messages_df = self.space.parcels(operand, self.routes).repartitionById(
            self.n_partitions, "receiver"
        )
        join_condition = (col("group") == col("receiver")) & ~col("is_block")
        return self.blocks.join(messages_df.hint("merge"), join_condition, "left")


class _RoutedBlockReader:
    """Per-task ``BlockReader`` that expects all of a group's operand messages to precede its blocks."""

    def __init__(self):
        self._parcels: list[pa.StructScalar] = []
        self.delivery: ReceivedCoordinates | None = None

    def __call__(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[SparseBlock, np.ndarray]]:
        for i, row in enumerate(batch.to_struct_array()):
            if row["receiver"].is_valid:
                self._parcels.append(row)
            elif row["is_block"].as_py():
                if self._parcels:
                    self.delivery, self._parcels = (
                        ReceivedCoordinates(self._parcels),
                        [],
                    )
                [block] = SparseBlock.unpack(batch.slice(i, 1))
                yield block, self.delivery.by_key[
                    self.delivery.places(block.columns)
                ].T.copy()
