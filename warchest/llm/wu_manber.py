"""Multi-pattern matching with block shifts (Wu and Manber, 1994) over sequences of token IDs."""

from __future__ import annotations

import numpy as np

BLOCK_SIZE = 3

# Symbols per lane in the vectorised scan. Each lane has its own cursor, and all cursors advance together.
LANE_SIZE = 256

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Multi-pattern matcher. The rows of ``patterns`` must be distinct, equal-length sequences of unsigned integers."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_SIZE, self.length)
        self._hash_bits = len(patterns).bit_length() + 3

        # Shift table: for each block hash, how far the cursor can advance without skipping the end of a match.
        self._shifts = np.full(
            1 << self._hash_bits, min(self.length - self._block + 1, 255), np.uint8
        )
        symbols = patterns.ravel()
        ends = np.arange(self.length - 1, patterns.size, self.length)
        for shift in reversed(range(self._shifts[0])):
            self._shifts[self._block_hashes(symbols, ends - shift)] = shift

        keys = self._bucket_keys(symbols, ends)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match in ``symbols``. Matches may overlap."""
        ends = self.stops(symbols)
        keys = self._bucket_keys(symbols, ends)
        bucket_pos = np.searchsorted(self._keys, keys)
        bucket_end = np.searchsorted(self._keys, keys, "right")
        starts = ends - self.length + 1
        matched_ids = np.full(len(ends), -1)
        pending = np.flatnonzero(bucket_pos < bucket_end)
        while len(pending):
            pattern_ids = self._bucketed[bucket_pos[pending]]
            is_match = (
                symbols[starts[pending, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            bucket_pos[pending] += 1
            pending = pending[~is_match & (bucket_pos[pending] < bucket_end[pending])]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(symbols), LANE_SIZE)
        limits = np.minimum(cursors + LANE_SIZE, len(symbols))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.ones(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + symbols[ends - offset]) * _ODD_MULTIPLIER
        return (hashes >> np.uint64(64 - self._hash_bits)).view(np.int64)

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build lookup keys from the suffix hash, which selects a bucket, and the prefix hash, which filters it."""
        return self._block_hashes(symbols, ends) << 32 | self._block_hashes(
            symbols, ends - self.length + self._block
        )
