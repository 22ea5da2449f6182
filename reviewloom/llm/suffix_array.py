"""Maximal repeat detection in a bounded set of strings using an enhanced suffix array (Abouelhoda et al., 2004).

Suffixes with a common prefix are adjacent in the suffix array, forming longest common prefix (LCP) intervals that nest
as a tree. The prefix that defines an interval is right-maximal. If the interval is also left-diverse (the bytes before
its suffixes are not all the same), the prefix is a maximal repeat, and the interval lists all its occurrences.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SEPARATOR = 0
SYMBOL_BITS, SYMBOLS_PER_KEY = 9, 7
COMPARISON_BATCH_SIZE = 2**21


class LcpInterval(NamedTuple):
    """Suffixes in ``[start, end)`` that share a ``length``-byte prefix; ``first_doc`` is their smallest document id."""

    start: int
    end: int
    length: int
    first_doc: int


def to_symbols(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Encode bytes as symbols 1 to 256 and insert a separator after each string."""
    return np.insert(data.astype(np.uint16) + 1, bounds[1:], SEPARATOR)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each iteration sorts only the suffixes that are still tied."""
    n = len(symbols)
    keys = np.zeros(n, np.int64)
    padded = np.pad(symbols + 1, (0, SYMBOLS_PER_KEY))
    for offset in range(SYMBOLS_PER_KEY):
        keys = keys << SYMBOL_BITS | padded[offset : offset + n]
    suffixes = np.arange(n)
    indices = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)
    prefix_length = SYMBOLS_PER_KEY
    while len(indices):
        key_order = np.argsort(keys)
        active_suffixes = suffixes[indices[key_order]]
        keys = keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        new_ranks = np.maximum.accumulate(indices * is_boundary[:-1]) + 1
        suffixes[indices], ranks[active_suffixes] = active_suffixes, new_ranks
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        keys = new_ranks[tied] * (n + 1) + ranks.take(
            active_suffixes[tied] + prefix_length, mode="clip"
        )
        indices = indices[tied]
        prefix_length = 2 * prefix_length
    return suffixes


def compute_lcp_and_left_diversity(
    symbols: np.ndarray, suffixes: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP length and left-diversity flag for each suffix and its predecessor in ``suffixes``.

    Prefixes stop at separators, and lengths below ``min_length`` are set to 0. The start of a string is always
    left-diverse. Only left-diverse pairs are compared; other LCPs are derived from the pair one text position earlier.
    """
    prev_symbols = symbols[suffixes - 1]
    left_diverse = np.append(True, prev_symbols[1:] != prev_symbols[:-1]) | (
        prev_symbols == SEPARATOR
    )
    indices = np.flatnonzero(left_diverse)[1:]
    for offset in {min_length - 1, min_length // 2}:
        current, previous = (
            symbols.take(suffixes[idx] + offset, mode="clip")
            for idx in (indices, indices - 1)
        )
        indices = indices[current == previous]
    ends = np.zeros(len(suffixes), np.int64)
    ends[suffixes[indices]] = suffixes[indices] + _common_prefix_lengths(
        symbols, suffixes[indices], suffixes[indices - 1]
    )
    lcp = np.maximum.accumulate(ends)[suffixes] - suffixes
    return np.where(lcp >= min_length, lcp, 0), left_diverse


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, pending, step = np.zeros(len(left), np.int64), np.arange(len(left)), 16
    while len(pending):
        step = max(1, min(2 * step, COMPARISON_BATCH_SIZE // len(pending)))
        offsets = lengths[pending, np.newaxis] + np.arange(step)
        lhs, rhs = (
            symbols.take(starts[pending, np.newaxis] + offsets, mode="clip")
            for starts in (left, right)
        )
        mismatches = (lhs != rhs) | (lhs == SEPARATOR)
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), step)
        pending = pending[~has_mismatch]
    return lengths


def find_candidate_suffixes(lcp: np.ndarray, left_diverse: np.ndarray) -> np.ndarray:
    """Return the suffix indices of left-diverse top-level intervals. Only these can contain a maximal repeat."""
    interval_ids = np.cumsum(lcp == 0)
    is_diverse = np.zeros(len(lcp) + 1, bool)
    is_diverse[interval_ids[left_diverse & (lcp > 0)]] = True
    return np.flatnonzero(is_diverse[interval_ids])


def iter_maximal_intervals(
    lcp: list[int], left_diverse: list[bool], doc_ids: list[int]
) -> Iterator[LcpInterval]:
    """Traverse the LCP interval tree with a stack and yield the left-diverse intervals in post-order."""
    stack = []
    for end, (doc_id, next_lcp, next_diverse) in enumerate(
        zip(doc_ids, [*lcp[1:], 0], [*left_diverse[1:], False]), 1
    ):
        start = end - 1
        first_doc = doc_id
        is_diverse = False
        while stack and stack[-1][0] >= next_lcp:
            length, start, popped_first_doc, popped_diverse = stack.pop()
            first_doc = min(first_doc, popped_first_doc)
            is_diverse = is_diverse or popped_diverse
            if length > next_lcp and is_diverse:
                yield LcpInterval(start, end, length, first_doc)
        if next_lcp:
            stack.append((next_lcp, start, first_doc, is_diverse or next_diverse))


def iter_longest_previous_matches(
    intervals: Iterable[LcpInterval], doc_ids: list[int]
) -> Iterator[tuple[int, LcpInterval]]:
    """Yield each suffix index with its innermost interval that also contains an earlier document, if one exists."""
    pending, n_seen = [], 0
    for interval in intervals:
        pending += [
            (index, doc_ids[index], [index]) for index in range(n_seen, interval.end)
        ]
        n_seen, unmatched = interval.end, []
        while pending and pending[-1][0] >= interval.start:
            _, doc_id, indices = pending.pop()
            if doc_id > interval.first_doc:
                yield from ((index, interval) for index in indices)
            else:
                smaller, unmatched = sorted((indices, unmatched), key=len)
                unmatched += smaller
        pending.append((interval.start, interval.first_doc, unmatched))
