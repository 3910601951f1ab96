"""Shingle sets and parity sketches: executor-side routines for the Jaccard similarity join.

A parity sketch has a fixed number of cells, and each shingle is XORed into the cell selected by its
hash. Shingles common to two sets affect both sketches identically, so the Hamming distance between the
sketches (the number of differing cells) is a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from panelsmith.llm.batches import (
    counts_to_offsets,
    counts_to_group_indices,
    concat_ranges,
    find_run_starts,
    mix64,
    split_words,
)

MIN_CELLS = 32
# Allocate more cells than the pigeonhole principle requires so that a set can drop its most frequent keys.
CELLS_PER_DIFFERENCE = 1.5
FILTER_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``threshold``."""

    words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie above 0 and up to 1."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Any text with words has at least one shingle."""
        words = split_words(texts)
        offsets = counts_to_offsets(words.counts + self.words)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        hashes = padded
        for step in range(1, self.words):
            hashes = mix64(hashes[:-1]) + padded[step:]
        shingle_counts = np.maximum(
            words.counts - self.words + 1, np.minimum(words.counts, 1)
        )
        sorted_shingles = (
            np.sort(hashes[offset : offset + count])
            for offset, count in zip(offsets[:-1], shingle_counts, strict=True)
        )
        return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]

    def bands(self, size: int) -> range:
        """Return the size bands to probe for a set of this size. Each pair is joined in its smaller set's band."""
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        return range(min_match_size.bit_length(), size.bit_length() + 1)

    def most_differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and any matching set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def sketch_keys(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return one join key per cell of the set's sketch in ``band``, and the number of keys that can be dropped.

        Matching sets differ in at most ``d`` cells, so they share one of their first ``d + 1`` cells under any global
        order (prefix filtering). Empty cells sort last and are emitted only when there are too few non-empty ones.
        """
        if not len(shingles):
            return np.empty(0, np.int64), 0
        max_band_size = (1 << band) - 1
        num_cells = max(
            MIN_CELLS,
            int(CELLS_PER_DIFFERENCE * (self.most_differences(max_band_size) + 1)),
        )
        prefix_length = self.most_differences(min(len(shingles), max_band_size)) + 1
        cells = (shingles >> 32) * np.uint64(num_cells) >> 32
        run_starts = find_run_starts(cells)
        cells = cells[run_starts]
        parities = np.bitwise_xor.reduceat(shingles, run_starts)
        if len(cells) < prefix_length:
            empty_cells = np.setdiff1d(np.arange(num_cells, dtype=np.uint64), cells)[
                : prefix_length - len(cells)
            ]
            cells = np.concatenate([cells, empty_cells])
            parities = np.concatenate([parities, np.zeros_like(empty_cells)])
        return (parities ^ mix64(cells << 8 | band)).view(np.int64), len(
            cells
        ) - prefix_length

    def allows(
        self, num_differences: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets match, given the size of their symmetric difference and the sum of their sizes."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return num_differences * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        return self.allows(
            len(np.setxor1d(left, right, assume_unique=True)), len(left) + len(right)
        )

    def merged_labels(
        self, shingle_sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Merge the clusters of matching sets, keeping the smallest label. Pairs in the same cluster are skipped."""
        labels = labels.copy()
        for i, j in self.candidates(shingle_sets, labels):
            min_label, max_label = sorted((labels[i], labels[j]))
            if min_label != max_label and self.links(shingle_sets[i], shingle_sets[j]):
                labels[labels == max_label] = min_label
        return labels

    def candidates(
        self, shingle_sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs with different labels that pass the Hamming distance filter. Labels may change mid-iteration."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sketches = build_bit_sketches(shingle_sets)
        for i in range(len(shingle_sets) - 1):
            candidate_indices = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            distances = np.bitwise_count(sketches[candidate_indices] ^ sketches[i]).sum(
                axis=1, dtype=np.int64
            )
            yield from (
                (i, j)
                for j in candidate_indices[
                    self.allows(distances, sizes[candidate_indices] + sizes[i])
                ]
            )


def build_bit_sketches(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build equal-width parity sketches with one bit per cell, packed into one row of 64-bit words per set."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    width = int(sizes.max()) * FILTER_BITS_PER_SHINGLE // 64 + 1
    shingles = np.concatenate(shingle_sets)
    word_indices = counts_to_group_indices(sizes) * width + (
        (shingles >> 32) * np.uint64(width) >> 32
    ).view(np.int64)
    run_starts = find_run_starts(word_indices)
    sketches = np.zeros(len(shingle_sets) * width, np.uint64)
    sketches[word_indices[run_starts]] = np.bitwise_xor.reduceat(
        np.uint64(1) << (shingles & 63), run_starts
    )
    return sketches.reshape(len(shingle_sets), width)
