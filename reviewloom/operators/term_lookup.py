"""Look up document tokens in a term table of any size.

Joining exploded tokens with the table would require two shuffles, each several times the size of the texts,
and common words would skew the join. Instead, each document stays in one row and the terms are sent to its task.
"""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, monotonically_increasing_id
from pyspark.sql.types import StructType

from reviewloom.operators.token_batches import (
    count_term_frequencies,
    distinct_tokens,
    map_tokens,
    iter_token_batches,
)
from reviewloom.runtime.arrow import from_bytes, to_bytes
from reviewloom.runtime.session import checkpoint
from reviewloom.runtime.sizing import fits_model_budget

SHARD_BITS = 16
MAX_INDEXED_TERMS = 2**17

BatchFn = Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch]


@dataclass(frozen=True)
class SingletonTerms:
    """Terms that occur in exactly one document, which make up most of a large vocabulary.

    They all share the same ``idf``, so documents from the fitted corpus need no lookup table for them.
    """

    idf: float
    stop_words: Collection[str]

    def added_for(self, batch_fn: BatchFn) -> BatchFn:
        """Wrap ``batch_fn`` so that its term table also includes the batch's singleton terms.

        In the added rows, all columns other than ``term`` and ``idf`` are null.
        """
        idf, stop_words = self.idf, list(self.stop_words)

        def apply_with_singletons(
            batch: pa.RecordBatch, terms: pa.Table
        ) -> pa.RecordBatch:
            batch_tokens = distinct_tokens(batch)
            is_known = pc.or_(
                pc.is_in(batch_tokens, terms["term"]),
                pc.is_in(batch_tokens, pa.array(stop_words, batch_tokens.type)),
            )
            singletons = batch_tokens.filter(pc.invert(is_known)).sort()
            singleton_rows = pa.table(
                {"term": singletons, "idf": np.full(len(singletons), idf)}
            )
            return batch_fn(
                batch,
                pa.concat_tables(
                    [terms, singleton_rows], promote_options="permissive"
                ).combine_chunks(),
            )

        return apply_with_singletons


class TermLookup:
    """A lookup table with one row per ``term``, sized once and reusable across document DataFrames.

    A table that fits the model budget is broadcast, avoiding a shuffle. Otherwise, the documents are split into
    shards of at most 65,536 rows, and only each shard's distinct tokens are joined with the table.
    If ``singletons`` is given, tokens missing from the table are treated as singleton terms, except for stop words.
    """

    def __init__(self, terms: DataFrame, singletons: SingletonTerms | None = None):
        self._terms = terms
        self._lone = singletons
        self._shared = None
        if fits_model_budget(terms):
            self._shared = terms.sparkSession.sparkContext.broadcast(
                terms.toArrow().combine_chunks()
            )

    def map(
        self, documents: DataFrame, batch_fn: BatchFn, schema: StructType | str
    ) -> DataFrame:
        """Call ``batch_fn`` with each batch of ``documents`` and the term rows that cover its ``tokens``."""
        if self._lone:
            batch_fn = self._lone.added_for(batch_fn)
        if self._shared is None:
            return _map_by_shard(documents, self._terms, batch_fn, schema)
        return map_tokens(
            documents,
            partial(_apply_with_broadcast_terms, self._shared, batch_fn),
            schema,
        )


def _apply_with_broadcast_terms(
    broadcast_terms: Broadcast, batch_fn: BatchFn, batch: pa.RecordBatch
) -> pa.RecordBatch:
    # Each call rebuilds an index several times the size of its terms, so filter large tables to the batch's tokens.
    terms = broadcast_terms.value
    if len(terms) > MAX_INDEXED_TERMS:
        terms = terms.filter(pc.is_in(terms["term"], distinct_tokens(batch)))
    return batch_fn(batch, terms)


def _map_by_shard(
    documents: DataFrame, terms: DataFrame, batch_fn: BatchFn, schema: StructType | str
) -> DataFrame:
    """Apply ``batch_fn`` to each document shard and its matching terms.

    Each shard is stored and shuffled as a single compressed value with dictionary-encoded tokens.
    """
    max_rows = 2**SHARD_BITS

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_token_batches(batches, max_rows):
            batch_tokens = distinct_tokens(batch)
            yield pa.record_batch(
                {
                    "packed": [to_bytes(batch)],
                    "used": pa.ListArray.from_arrays(
                        [0, len(batch_tokens)], batch_tokens
                    ),
                }
            )

    def process_shard(shard: pa.Table, shard_terms: pa.Table) -> pa.Table:
        return pa.table(
            batch_fn(from_bytes(shard["packed"][0]), shard_terms.sort_by("term"))
        )

    shards = documents.mapInArrow(serialize_shards, "packed binary, used array<string>")
    shards = checkpoint(shards.withColumn("_shard", monotonically_increasing_id()))
    lookup_keys = shards.select(
        col("_shard").alias("_for"), explode("used").alias("term")
    )
    matched_terms = lookup_keys.join(terms.hint("merge"), "term")
    return (
        shards.drop("used")
        .groupBy("_shard")
        .cogroup(matched_terms.groupBy("_for"))
        .applyInArrow(process_shard, schema)
    )


def compute_normalized_tfidf(
    tokens: pa.ListArray, terms: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's document indices, row indices into ``terms`` and TF-IDF weights, ordered by document.

    Tokens missing from ``terms`` are dropped before each document vector is L2-normalized.
    """
    token_to_term = (
        pc.index_in(tokens.values.dictionary, terms["term"]).fill_null(-1).to_numpy()
    )
    doc_indices, term_indices, term_counts = count_term_frequencies(
        tokens, token_to_term
    )
    weights = term_counts * terms["idf"].to_numpy()[term_indices]
    return (
        doc_indices,
        term_indices,
        weights / np.sqrt(np.bincount(doc_indices, weights**2))[doc_indices],
    )
