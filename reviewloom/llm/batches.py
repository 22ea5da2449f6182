"""Array helpers for executor-side code, vectorized with NumPy and designed to keep task memory usage low."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BATCH_BYTES = 2**20

# The multipliers of the MurmurHash3 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for multiplier in HASH_MULTIPLIERS:
        values ^= values >> 33
        values *= multiplier
    return values ^ (values >> 33)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``len(texts) + 1`` offsets. Assumes there are no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of the values between consecutive ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to their start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundaries of the runs of consecutive rows that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each group. Return each merged range's first row index and end.

    Group ids must start at 0, positions must be below 2**32, and rows must be sorted by group and start.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    group_offsets = group_ids.astype(np.int64) << 33
    running_max_end = np.maximum.accumulate(ends + group_offsets)
    first_rows = np.flatnonzero(
        np.append(True, (starts + group_offsets)[1:] > running_max_end[:-1])
    )
    return first_rows, np.maximum.reduceat(ends, first_rows)


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into consecutive non-empty slices, each exceeding ``budget`` by at most the size of its last row."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_bounds(lengths_to_offsets(sizes)[:-1] // budget).tolist()
        )
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    budget: int = TEXT_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``budget`` bytes in ``column``."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(
                pc.binary_length(batch[column]).to_numpy(), budget
            )
        )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. The input must be sorted by the numeric ``keys``."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(
            find_run_bounds(*(pending[key].to_numpy() for key in keys))[-2]
        )
        if last_group_start:
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None:
        yield pending
