"""Tokenize documents into dictionary-encoded Arrow batches.

Materializing a string for every token occurrence in Spark costs far more than all downstream processing.
Texts are therefore passed to tasks unsplit and tokenized there, one batch at a time.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    is_valid_utf8,
    length,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from reviewloom.functions.text import tokenize
from reviewloom.runtime.arrow import from_bytes, merge_batches, split_batches, to_bytes

TEXT_BATCH_BYTES = 4 * 2**20
MAX_BATCH_ROWS = 2**16
PACKED_COL = "_packed"
# Lowercases ASCII and replaces non-token characters with spaces. Non-ASCII bytes are unchanged.
TOKEN_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() or chr(b) == "_" else ord(" ") for b in range(256)
).lower()


def with_token_string(documents: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``tokens`` string that :func:`iter_token_batches` splits to match ``tokenize``.

    Only non-ASCII texts need Spark's Unicode rules; they are tokenized up front and rejoined with spaces.
    """
    text = col("text").cast("string")
    is_ascii = (octet_length(text) == length(text)) & is_valid_utf8(text)
    token_string = when(is_ascii, text).otherwise(array_join(tokenize(text), " "))
    return documents.withColumn("tokens", token_string).drop("text")


def iter_token_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = MAX_BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded batches with dictionary-encoded ``tokens`` lists from strings, lists or packed batches."""
    for batch in split_batches(merge_batches(batches, TEXT_BATCH_BYTES), max_rows):
        if PACKED_COL in batch.column_names:
            yield from map(from_bytes, batch[PACKED_COL])
        else:
            col_index = batch.schema.get_field_index("tokens")
            yield from (
                chunk.set_column(
                    col_index, "tokens", _dictionary_encode(chunk["tokens"])
                )
                for chunk in _split_by_text_size(batch)
            )


def _split_by_text_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a large batch on row boundaries, since tokenization needs many times the input size in memory."""
    tokens = batch["tokens"]
    n_chunks = batch["tokens"].nbytes // TEXT_BATCH_BYTES
    lengths = (
        tokens.value_lengths()
        if pa.types.is_list(tokens.type)
        else pc.binary_length(tokens)
    )
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) * n_chunks // sizes.sum()
    _, starts, n_rows = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, n_rows)


def map_tokens(
    documents: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch that :func:`iter_token_batches` yields for ``documents``."""
    return documents.mapInArrow(
        lambda batches: map(batch_fn, iter_token_batches(batches)), schema
    )


def pack_tokens(documents: DataFrame) -> DataFrame:
    """Serialize each batch to one compressed value that is cheap to store and avoids re-tokenizing."""
    return map_tokens(
        documents,
        lambda batch: pa.record_batch({PACKED_COL: [to_bytes(batch)]}),
        f"{PACKED_COL} binary",
    )


def distinct_tokens(batch: pa.RecordBatch) -> pa.Array:
    return batch["tokens"].values.dictionary


def count_term_frequencies(
    tokens: pa.ListArray, token_to_term: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document indices, term indices and counts, sorted by document and term.

    ``token_to_term`` maps each distinct token to a term index. Tokens with a negative index are skipped.
    """
    term_indices = token_to_term[tokens.values.indices.to_numpy()]
    is_known = term_indices >= 0
    doc_term_keys = (
        tokens.value_parent_indices().to_numpy()[is_known] << 32
        | term_indices[is_known]
    )
    unique_keys, term_counts = np.unique(doc_term_keys, return_counts=True)
    return unique_keys >> 32, unique_keys & (2**32 - 1), term_counts


def _dictionary_encode(tokens: pa.Array) -> pa.ListArray:
    if pa.types.is_list(tokens.type):
        values = tokens.flatten()
        end_offsets = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy())
    else:
        values, end_offsets = _split_tokens(tokens.cast(pa.string()).fill_null(""))
    offsets = np.append(0, end_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.dictionary_encode(), mask=tokens.is_null()
    )


def _split_tokens(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat array of all tokens and the cumulative token count at the end of each text."""
    padded_texts = pc.binary_join_element_wise(texts, "", " ")
    text_ends = np.cumsum(pc.binary_length(padded_texts).to_numpy())
    data = (
        padded_texts.buffers()[2][: text_ends[-1]]
        .to_pybytes()
        .translate(TOKEN_TRANSLATION_TABLE)
    )
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    offsets = pa.py_buffer(np.append(boundaries, len(data)).astype(np.int32))
    words_and_separators = pa.StringArray.from_buffers(
        len(boundaries), offsets, pa.py_buffer(data)
    )
    token_indices = 2 * np.flatnonzero(boundaries[1::2] - boundaries[::2] > 1)
    return words_and_separators.take(token_indices), np.searchsorted(
        boundaries[token_indices], text_ends
    )
