"""Feature extraction for the text quality model: ratios for the labeling functions, and hashed features."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from reviewloom.llm.batches import (
    sliding_uint64,
    find_run_bounds,
    mix64,
    flatten_text_bytes,
)

# One bit flag per byte class. Non-ASCII bytes count as lowercase letters to avoid penalizing any writing system.
SPACE = 0
LOWER = 1
UPPER = 2
DIGIT = 4
PUNCTUATION = 8
SYMBOL = 16
CLASS_MEMBERS = {
    SPACE: string.whitespace,
    LOWER: string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    PUNCTUATION: ".,;:?'\"()-",
}
BYTE_CLASSES = bytes(
    next(
        (flag for flag, members in CLASS_MEMBERS.items() if chr(code) in members),
        SYMBOL,
    )
    for code in range(256)
)
SIGNAL_LEVELS = np.arange(0.05, 1, 0.05)
LEVEL_VALUE = 0.5


class TextSignals:
    """Quality signals for a batch of texts, tokenized on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        data, bounds = flatten_text_bytes(texts)
        data = np.insert(data, bounds, ord(" "))
        classes = np.frombuffer(data.tobytes().translate(BYTE_CLASSES), np.uint8)
        is_space = classes == SPACE
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
        )
        bounds = bounds + np.arange(len(bounds))
        self.classes = classes
        self.byte_starts = bounds[:-1]
        self.n_words = np.diff(np.searchsorted(starts, bounds))
        self.rows = np.repeat(np.arange(len(texts)), self.n_words)
        self.word_classes = np.bitwise_or.reduceat(classes, starts)
        first_class = classes[starts].astype(np.int64)
        last_class = classes[ends - 1].astype(np.int64)
        self.shapes = first_class << 16 | last_class << 8 | self.word_classes
        # Hash each word using only its length and its first and last eight bytes.
        lengths = ends - starts
        windows = sliding_uint64(data)
        unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = windows[starts] << unused_bits
        tail = windows[np.maximum(ends - 8, starts)] << unused_bits
        self.words = mix64(mix64(head) + tail + lengths.astype(np.uint64))

    @cached_property
    def ratios(self) -> dict[str, np.ndarray]:
        """Per-text ratios between 0 and 1. All of them are low for ordinary prose."""
        lower, upper, digits, punctuation, symbols = (
            np.add.reduceat(
                self.classes == byte_class, self.byte_starts, dtype=np.int32
            )
            for byte_class in (LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL)
        )
        n_nonspace = np.maximum(lower + upper + digits + punctuation + symbols, 1)
        n_words = np.maximum(self.n_words, 1)
        case_flags = self.word_classes & (LOWER | UPPER)
        is_bigram = self.rows[1:] == self.rows[:-1]
        bigram_rows = self.rows[1:][is_bigram]
        bigrams = (self.words[:-1] * 3 + self.words[1:])[is_bigram]
        repeats_previous = is_bigram & (self.words[1:] == self.words[:-1])
        n_distinct, top_count = self._distinct_and_top(self.rows, self.words)
        n_distinct_repeats, _ = self._distinct_and_top(
            self.rows[1:][repeats_previous], self.words[1:][repeats_previous]
        )
        n_distinct_bigrams, _ = self._distinct_and_top(bigram_rows, bigrams)
        return {
            "symbol_bytes": symbols / n_nonspace,
            "non_letter_bytes": (digits + punctuation + symbols) / n_nonspace,
            "capital_letters": upper / np.maximum(lower + upper, 1),
            "symbol_words": self._count(self.rows[self.word_classes >= SYMBOL])
            / n_words,
            "lone_marks": self._count(
                self.rows[self.word_classes & (LOWER | UPPER | DIGIT) == 0]
            )
            / n_words,
            "capital_words": self._count(self.rows[case_flags == UPPER]) / n_words,
            "stuttered_words": self._count(self.rows[1:][repeats_previous]) / n_words,
            "tripled_words": self._count(
                self.rows[2:][repeats_previous[1:] & repeats_previous[:-1]]
            )
            / n_words,
            "stuttered_vocabulary": n_distinct_repeats / np.maximum(n_distinct, 1),
            "repeats_of_top_word": (top_count - 1) / n_words,
            "repeated_pairs": (self._count(bigram_rows) - n_distinct_bigrams) / n_words,
        }

    def features(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (rows, buckets, values) for word and word-shape frequencies and exceeded ratio thresholds."""
        exceeds_threshold = np.hstack(
            [ratio[:, np.newaxis] > SIGNAL_LEVELS for ratio in self.ratios.values()]
        )
        threshold_rows, threshold_ids = np.nonzero(exceeds_threshold)
        hashes = np.concatenate([self.words, mix64(self.shapes), mix64(~threshold_ids)])
        word_weights = 1 / self.n_words[self.rows]
        values = np.concatenate(
            [word_weights, word_weights, np.full(len(threshold_ids), LEVEL_VALUE)]
        )
        buckets = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
        return np.concatenate([self.rows, self.rows, threshold_rows]), buckets, values

    def _count(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=len(self.n_words))

    def _distinct_and_top(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct hash count and the count of its most frequent hash (at least 1)."""
        keys = np.sort(rows << 32 | (hashes >> 32).view(np.int64))
        bounds = find_run_bounds(keys)
        top_counts = np.ones(len(self.n_words), np.int64)
        distinct_rows = keys[bounds[:-1]] >> 32
        np.maximum.at(top_counts, distinct_rows, np.diff(bounds))
        return self._count(distinct_rows), top_counts
