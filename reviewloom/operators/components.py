"""Distributed connected components for graphs that do not fit on one machine.

The large-star and small-star steps of Kiveris et al. (2014) contract paths of any length in few iterations. Between
iterations, each task also runs union-find on its own partition, which usually eliminates most of those iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from reviewloom.runtime.arrow import merge_batches
from reviewloom.runtime.joins import skew_join
from reviewloom.runtime.session import ScratchScope, materialize

LOCAL_LINK_BYTES = 32 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list, mapping each non-root node to its component's smallest id."""
    parent_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    with ScratchScope(edges.sparkSession) as scratch:
        while True:
            parent_edges = materialize(
                parent_edges.mapInArrow(join_locally, parent_edges.schema)
            )
            scratch.release(parent_edges)
            if _is_star_forest(parent_edges):
                return scratch.keep(parent_edges)
            parent_edges = _small_star(materialize(_large_star(parent_edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    return (
        endpoints.agg(((count("*") > 1) & bool_or(col("role") == "node")).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = skew_join(
        edges, _get_min_roots(edges).toDF("root", "lowest"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    joined = skew_join(edges, _get_min_roots(edges), "node")
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each size-bounded batch of edges, yielding one star per local component."""
    for edges in merge_batches(batches, LOCAL_LINK_BYTES):
        ids = pa.concat_arrays(edges.columns).unique().sort()
        endpoints = np.stack(
            [pc.index_in(column, ids).to_numpy() for column in edges.columns]
        )
        roots = np.arange(len(ids))
        while np.any(endpoints[0] != endpoints[1]):
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while np.any(roots != roots[roots]):
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"node": ids, "root": ids.take(roots)}).filter(
            roots != np.arange(len(ids))
        )
