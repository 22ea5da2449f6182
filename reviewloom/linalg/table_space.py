"""Distributed vectors stored as Spark tables, for vectors too large for one process.

Keys are hashed into slices of a few thousand. A table has one row per slice and one binary column per materialized
bundle, so all arithmetic is row-local and row size does not grow with the data. Each pass adds a table with only its
new bundles. All tables share the same partitioning and sort order, so joining them needs no shuffle.
"""

import itertools
import math
import weakref
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    flatten,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from reviewloom.linalg.reduce import sum_matrices
from reviewloom.runtime.arrow import to_list_array
from reviewloom.runtime.session import cached, checkpoint, session_settings

COORDINATES_PER_SLICE = 8192
# A solver runs hundreds of short jobs, so use more tasks than cores only if each task gets this many slices.
SLICES_PER_TASK = 256
# A parcel is a shuffle message holding a subset of one slice's keys and their coordinates, both serialized as bytes.
PARCEL_FIELDS = "slice bigint, some_keys binary, coordinates binary"
SUMS_SCHEMA = f"{PARCEL_FIELDS}, scalar double"


@dataclass(eq=False)
class TableBundle:
    """A group of ``size`` vectors. ``values`` computes a (vector, depth, key) array from a slice row's ``columns``."""

    size: int
    columns: Mapping[str, DataFrame]
    values: Callable[[pa.StructScalar], np.ndarray]

    def __len__(self) -> int:
        return self.size


class ReceivedCoordinates:
    """The deserialized messages received by one task. ``by_key`` has one row of coordinates per key."""

    def __init__(self, messages: Sequence[pa.StructScalar]):
        self._slices = [message["slice"].as_py() for message in messages]
        keys, coordinates = zip(*map(_deserialize_coordinates, messages))
        self._cuts = np.cumsum([len(message_keys) for message_keys in keys])[:-1]
        self._keys = np.concatenate(keys)
        self.by_key = np.concatenate(coordinates)
        self._order = np.argsort(self._keys)
        self._sorted_keys = self._keys[self._order]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the row indices in ``by_key`` for the given keys."""
        indices = self._order.take(
            np.searchsorted(self._sorted_keys, keys), mode="clip"
        )
        if not np.array_equal(self._keys[indices], keys):
            raise LookupError("some keys have not been delivered")
        return indices

    def answer(
        self, scalar: float, coordinates: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Split ``coordinates`` by source slice into ``SUMS_SCHEMA`` rows. Only the first row includes ``scalar``."""
        for slice_id, keys, chunk in zip(
            self._slices,
            np.split(self._keys, self._cuts),
            np.split(coordinates, self._cuts),
        ):
            yield pa.record_batch(
                {**_packed(slice_id, keys, chunk), "scalar": [float(scalar)]}
            )
            scalar = 0.0


def _packed(
    slice_id: int, keys: np.ndarray, coordinates: np.ndarray
) -> dict[str, list]:
    return {
        "slice": [slice_id],
        "some_keys": [keys.tobytes()],
        "coordinates": [coordinates.tobytes()],
    }


def _deserialize_coordinates(message: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(message["some_keys"].as_buffer(), np.int64)
    return keys, np.frombuffer(message["coordinates"].as_buffer()).reshape(
        len(keys), -1
    )


def concat_vectors_by_key() -> Column:
    """Return an aggregate expression that concatenates the ``vector`` column in ``key`` order."""
    return flatten(sort_array(collect_list(struct("key", "vector")))["vector"])


class TableSpace:
    """A ``VectorSpace`` indexed by a ``key`` column of ``n_keys`` rows. Linear combinations are evaluated lazily."""

    def __init__(self, keys: DataFrame, n_keys: int, depth: int = 1):
        self.depth = depth
        self._key_field = keys.schema["key"]
        n_slices = math.ceil(n_keys * depth / COORDINATES_PER_SLICE)
        self._slice = pmod(xxhash64("key"), n_slices).alias("slice")
        n_tasks = max(
            keys.sparkSession.sparkContext.defaultParallelism,
            n_slices // SLICES_PER_TASK,
        )
        # Use at least two partitions, since Spark would reshuffle a single-partition table for every join.
        self._n_partitions = max(2, min(n_slices, n_tasks))
        self._keys = self._arranged(
            self._by_slice(keys, sort_array(collect_list("key")).alias("keys"))
        )
        self._unstored: weakref.WeakSet[TableBundle] = weakref.WeakSet()
        self._names = map("bundle_{}".format, itertools.count())

    def attach(self, vectors: DataFrame, size: int) -> TableBundle:
        """Create a bundle from ``key, vector`` rows, one per key. Materialize it with any lazy bundles still in use."""
        depth = self.depth
        slices_df = self._by_slice(
            vectors.toDF("key", "vector"), concat_vectors_by_key().alias("added")
        )
        bundle = self._bundle(
            size,
            {"added": slices_df},
            lambda row: row["added"].values.to_numpy().reshape(-1, size * depth).T,
        )
        self._store()
        return bundle

    def routes(self, group_keys: DataFrame) -> DataFrame:
        """Build a routing table of each slice's keys per group, from distinct ``group int, key bigint`` rows."""
        groups_df = group_keys.groupBy(self._slice, "group").agg(
            sort_array(collect_list("key")).alias("keys")
        )
        return self._arranged(
            groups_df.groupBy("slice").agg(
                collect_list(struct("group", "keys")).alias("routes")
            )
        )

    def parcels(self, bundle: TableBundle, routes: DataFrame) -> DataFrame:
        """Serialize the bundle into one message per slice and group (``receiver``) pair in :meth:`routes`."""
        read_values = bundle.values

        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                keys = row["keys"].values.to_numpy()
                coordinates = read_values(row).reshape(-1, len(keys)).T.copy()
                for route in row["routes"].values or ():
                    route_keys = route["keys"].values.to_numpy()
                    message = _packed(
                        row["slice"].as_py(),
                        route_keys,
                        coordinates[np.searchsorted(keys, route_keys)],
                    )
                    yield pa.record_batch(
                        {**message, "receiver": pa.repeat(route["group"], 1)}
                    )

        return self._rows_for([bundle], routes=routes).mapInArrow(
            build_messages, f"{PARCEL_FIELDS}, receiver int"
        )

    def attach_sums(
        self, partial_sums: DataFrame, size: int
    ) -> tuple[float, TableBundle]:
        """Like :meth:`attach`, but aggregate ``SUMS_SCHEMA`` rows into a scalar total and per-key coordinate sums."""
        depth, scalar_col = self.depth, next(self._names)

        def sum_by_key(row: pa.StructScalar) -> np.ndarray:
            keys = row["keys"].values.to_numpy()
            sums = np.zeros((len(keys), size * depth))
            for message_keys, coordinates in map(
                _deserialize_coordinates, row["added"].values or ()
            ):
                sums[np.searchsorted(keys, message_keys)] += coordinates
            return sums.T

        aggregates = collect_list(struct("some_keys", "coordinates")).alias(
            "added"
        ), F.sum("scalar").alias(scalar_col)
        slices_df = (
            partial_sums.repartition(self._n_partitions, "slice")
            .groupBy("slice")
            .agg(*aggregates)
        )
        bundle = self._bundle(
            size, {"added": slices_df, scalar_col: slices_df}, sum_by_key
        )
        return (
            self._store(slices_df.schema[scalar_col]).agg(F.sum(scalar_col)).first()[0],
            bundle,
        )

    def _store(self, *extra_fields: StructField) -> DataFrame:
        """Materialize all lazy bundles still in use into one new table, passing ``extra_fields`` through."""
        bundles = {next(self._names): bundle for bundle in self._unstored}
        readers = [bundle.values for bundle in bundles.values()]
        passthrough_schema = StructType([self._keys.schema["slice"], *extra_fields])
        schema = StructType(
            [
                *passthrough_schema,
                *(StructField(name, BinaryType()) for name in bundles),
            ]
        )

        def serialize_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                packed = (
                    [reader(row).tobytes() for row in batch.to_struct_array()]
                    for reader in readers
                )
                yield pa.record_batch(
                    [*batch.select(passthrough_schema.names).columns, *packed],
                    schema.names,
                )

        table = self._arranged(
            self._rows_for(list(bundles.values())).mapInArrow(serialize_bundles, schema)
        )
        for name, bundle in bundles.items():
            bundle.columns, bundle.values = {name: table}, _make_column_reader(
                name, bundle.size, self.depth
            )
        self._unstored.clear()
        return table

    def frame(self, bundle: TableBundle) -> DataFrame:
        """Convert the bundle to a DataFrame with columns ``key, vector``."""
        read_values = bundle.values

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    keys = row["keys"].values
                    yield pa.record_batch(
                        {
                            "key": keys,
                            "vector": to_list_array(
                                read_values(row).reshape(-1, len(keys)).T
                            ),
                        }
                    )

        schema = StructType(
            [self._key_field, *StructType.fromDDL("vector array<double>")]
        )
        return self._rows_for([bundle]).mapInArrow(unpack, schema)

    def dots(
        self, left: Sequence[TableBundle], right: Sequence[TableBundle]
    ) -> np.ndarray:
        readers = _make_stacked_reader(left), _make_stacked_reader(right)
        shape = sum(map(len, left)), sum(map(len, right))
        return self._sum(
            lambda row: np.tensordot(
                *(reader(row) for reader in readers), [[1, 2]] * 2
            ),
            [*left, *right],
            shape,
        )

    def combine(
        self, bundles: Sequence[TableBundle], coefficients: np.ndarray
    ) -> TableBundle:
        read_stacked = _make_stacked_reader(bundles)
        size = len(coefficients)
        return self._bundle(
            size,
            _merge_bundle_columns(bundles),
            lambda row: np.tensordot(coefficients, read_stacked(row), 1),
        )

    def transform(
        self, function: Callable[..., np.ndarray], *vectors: TableBundle
    ) -> TableBundle:
        readers = [vector.values for vector in vectors]

        def apply(row: pa.StructScalar) -> np.ndarray:
            return function(
                row["keys"].values.to_numpy(), *(reader(row)[0] for reader in readers)
            )[np.newaxis]

        return self._bundle(1, _merge_bundle_columns(vectors), apply)

    def head(self, vector: TableBundle, n_keys: int) -> np.ndarray:
        read_values = vector.values
        shape = (self.depth, n_keys)

        def extract_partial_head(row: pa.StructScalar) -> np.ndarray:
            keys = row["keys"].values.to_numpy()
            partial_head = np.zeros(shape)
            partial_head[:, keys[keys < n_keys]] = read_values(row)[0][:, keys < n_keys]
            return partial_head

        return self._sum(extract_partial_head, [vector], shape)

    def _bundle(
        self,
        size: int,
        columns: Mapping[str, DataFrame],
        values: Callable[[pa.StructScalar], np.ndarray],
    ) -> TableBundle:
        bundle = TableBundle(size, columns, values)
        self._unstored.add(bundle)
        return bundle

    def _by_slice(self, rows: DataFrame, aggregate: Column) -> DataFrame:
        return (
            rows.select("*", self._slice)
            .repartition(self._n_partitions, "slice")
            .groupBy("slice")
            .agg(aggregate)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition and sort by slice, then checkpoint. AQE must be off to preserve the partitioning and order.

        A checkpoint also inherits its plan's size estimate, which for a join is the product of both sides. Its digit
        count would double on every pass until planning stalls. Caching first replaces it with the actual size.
        """
        with (
            session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}),
            cached(
                df.repartition(self._n_partitions, "slice").sortWithinPartitions(
                    "slice"
                )
            ) as cached_df,
        ):
            return checkpoint(cached_df)

    def _rows_for(
        self, bundles: Sequence[TableBundle], **extra_columns: DataFrame
    ) -> DataFrame:
        columns = _merge_bundle_columns(bundles) | extra_columns
        joined_df = self._keys
        for table in dict.fromkeys(columns.values()):
            joined_df = joined_df.join(table.hint("merge"), "slice", "left")
        return joined_df.select("slice", "keys", *columns)

    def _sum(
        self,
        row_fn: Callable[[pa.StructScalar], np.ndarray],
        bundles: Sequence[TableBundle],
        shape: tuple[int, int],
    ) -> np.ndarray:
        df = self._rows_for(bundles)
        return sum_matrices(
            df,
            self._n_partitions,
            lambda batch: sum(map(row_fn, batch.to_struct_array())),
            shape,
        )


def _merge_bundle_columns(bundles: Sequence[TableBundle]) -> dict[str, DataFrame]:
    return {
        column: table for bundle in bundles for column, table in bundle.columns.items()
    }


def _make_stacked_reader(
    bundles: Sequence[TableBundle],
) -> Callable[[pa.StructScalar], np.ndarray]:
    readers = [bundle.values for bundle in bundles]
    return lambda row: np.concatenate([reader(row) for reader in readers])


def _make_column_reader(
    column: str, size: int, depth: int
) -> Callable[[pa.StructScalar], np.ndarray]:
    return lambda row: np.frombuffer(row[column].as_buffer()).reshape(size, depth, -1)
