"""Wu-Manber multi-pattern search for equal-length sequences of word IDs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelsmith.llm.batches import counts_to_group_indices, concat_ranges, mix64

MAX_BLOCK_WORDS = 3
SLOTS_PER_PATTERN = 8
# Segments of this many words are scanned in lockstep, so each step is one vectorized operation.
SCAN_SEGMENT_LENGTH = 128


@dataclass(frozen=True)
class PatternSet:
    """A set of distinct patterns, one per row of ``patterns``, and their search tables.

    ``shifts`` maps the hash of the word block ending at a position to the distance the search can skip
    without missing a match. ``keys`` is sorted by the hash of each pattern's last block (its bucket), then
    by the hash of the preceding words. ``order`` holds the pattern index for each key.
    """

    patterns: np.ndarray
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, patterns: np.ndarray) -> PatternSet:
        """Build the search tables from a matrix with one pattern per row."""
        num_patterns, length = patterns.shape
        block_size = min(MAX_BLOCK_WORDS, (length + 1) // 2)
        table_size = 1 << max(16, (num_patterns * SLOTS_PER_PATTERN).bit_length())
        shifts = np.full(
            table_size, length - block_size + 1, np.min_scalar_type(length)
        )
        for end in range(block_size, length + 1):
            shifts[_hash_rows(patterns[:, end - block_size : end]) % table_size] = (
                length - end
            )
        keys = _bucket_keys(patterns, block_size, table_size)
        order = np.argsort(keys).astype(np.int32)
        return cls(patterns, block_size, shifts, keys[order], order)

    @property
    def length(self) -> int:
        """The number of words in each pattern."""
        return self.patterns.shape[1]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and pattern indices of all matches in ``text``, including overlaps."""
        starts = self.possible_ends(text) - self.length + 1
        windows = text[starts[:, None] + np.arange(self.length)]
        keys = _bucket_keys(windows, self.block, len(self.shifts))
        lower_bounds = self.keys.searchsorted(keys)
        counts = self.keys.searchsorted(keys, "right") - lower_bounds
        window_indices = counts_to_group_indices(counts)
        pattern_indices = self.order[concat_ranges(lower_bounds, counts)]
        is_match = (windows[window_indices] == self.patterns[pattern_indices]).all(
            axis=1
        )
        return starts[window_indices[is_match]], pattern_indices[is_match]

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        positions = np.arange(self.length - 1, len(text), SCAN_SEGMENT_LENGTH)
        segment_ends = np.minimum(positions + SCAN_SEGMENT_LENGTH, len(text))
        candidates = [positions[:0]]
        while len(positions):
            shifts = self.shifts[
                _hash_rows(text[positions[:, None] + np.arange(1 - self.block, 1)])
                % len(self.shifts)
            ]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, segment_ends = (
                positions[positions < segment_ends],
                segment_ends[positions < segment_ends],
            )
        return np.concatenate(candidates)


def _hash_rows(word_ids: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each row."""
    return word_ids.astype(np.uint64) @ mix64(np.arange(word_ids.shape[1])) >> 32


def _bucket_keys(windows: np.ndarray, block_size: int, table_size: int) -> np.ndarray:
    return (_hash_rows(windows[:, -block_size:]) % table_size) << 32 | _hash_rows(
        windows[:, :-block_size]
    )
