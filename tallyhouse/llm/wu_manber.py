"""Wu-Manber multi-pattern search (1994) over arrays of token IDs.

A cursor points to the last token of a candidate match, and the block ending there determines its
shift. Patterns are compared only when the shift is zero, and only those matching both the suffix
and prefix hashes. The scan is vectorized, with one cursor per segment of the text.
"""

from collections.abc import Iterator

import numpy as np

BLOCK_WORDS = 3
SEGMENT_WORDS = 256
SLOTS_PER_BLOCK = 16
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WuManberMatcher:
    """Search a token sequence for the rows of ``patterns``, which are distinct and equal-length."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(BLOCK_WORDS, (self.length + 1) // 2)
        self.bits = min(24, (SLOTS_PER_BLOCK * patterns.size).bit_length())

        tokens = patterns.ravel()
        ends = np.arange(self.length - 1, len(tokens), self.length)
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(tokens, ends - shift)] = shift
        keys = self._keys(tokens, ends)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def search(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start positions, pattern indices)."""
        ends = self.stops(tokens)
        keys = self._keys(tokens, ends)
        entry = np.searchsorted(self.keys, keys)
        limit = np.searchsorted(self.keys, keys, "right")
        while (pending := entry < limit).any():
            ends = ends[pending]
            entry = entry[pending]
            limit = limit[pending]
            starts = ends - self.length + 1
            pattern_ids = self.order[entry]
            is_match = np.ones(len(ends), bool)
            for offset in range(self.length):
                is_match &= (
                    tokens[starts + offset] == self.patterns[pattern_ids, offset]
                )
            yield starts[is_match], pattern_ids[is_match]
            entry = np.where(is_match, limit, entry + 1)

    def stops(self, tokens: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(tokens), SEGMENT_WORDS)
        limits = np.minimum(cursors + SEGMENT_WORDS, len(tokens))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(tokens, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_ends)

    def _slots(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the block ending at each position to a shift table slot."""
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (hashes + tokens[ends - offset]) * GOLDEN_RATIO
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _keys(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine each window's suffix and prefix block hashes into a lookup key."""
        prefixes = self._slots(tokens, ends - self.length + self.block)
        return self._slots(tokens, ends) << self.bits | prefixes
