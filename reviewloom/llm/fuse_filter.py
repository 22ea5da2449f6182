"""Static binary fuse filters (Graf and Lemire, 2022): about 18 bits per key, and no false negatives.

Each key hashes to one cell in each of three consecutive segments. Cell values are assigned so that those three XOR
to the key's 16-bit fingerprint, giving a false positive rate of 1 in 65,536.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from reviewloom.llm.batches import mix64

ARITY = 3
CELL_TYPE = np.dtype("<u2")
MAX_SEGMENT_BITS = 18


class FuseFilter(NamedTuple):
    seed: int
    segment_bits: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from 64-bit keys, retrying with the next seed in the rare case that construction fails."""
        keys = np.unique(keys)
        log_size = math.log(max(len(keys), 2))
        # Segment length and size factor recommended by the paper for arity 3.
        segment_bits = min(int(log_size / math.log(3.33) + 2.25), MAX_SEGMENT_BITS)
        cells_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        n_segments = max(math.ceil(len(keys) * cells_per_key / 2**segment_bits), ARITY)
        attempts = (
            cls(seed, segment_bits, np.zeros(n_segments << segment_bits, CELL_TYPE))
            for seed in count(1)
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, cell_indices = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys.astype(np.uint64) + mix64(np.array([self.seed])))
        first_segments = (hashes >> 32) * (
            (len(self.cells) >> self.segment_bits) - ARITY + 1
        ) >> 32
        steps = np.arange(ARITY, dtype=np.uint64)[:, np.newaxis]
        offsets = (mix64(hashes) >> (steps * MAX_SEGMENT_BITS)) & (
            2**self.segment_bits - 1
        )
        return hashes.astype(CELL_TYPE), (
            (first_segments + steps) << self.segment_bits | offsets
        ).astype(np.int64)

    def _fill(self, keys: np.ndarray) -> bool:
        """Iteratively peel keys from singleton cells, then assign those cells in reverse. Return True on success."""
        fingerprints, cell_indices = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(
            key_index_sums, cell_indices.ravel(), np.tile(np.arange(len(keys)), ARITY)
        )
        layers = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            layers.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, ARITY))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        for peeled, target_cells in reversed(layers):
            self.cells[target_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[cell_indices[:, peeled]]
            )
        return not key_counts.any()
