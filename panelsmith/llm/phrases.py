"""Prefix-free parsing and suffix sorting: executor-side routines for substring deduplication.

A *window* is a suffix of a text, truncated to the minimum duplicate length. A *trigger* is a position
selected with probability ``1 / modulus`` by a rolling hash of the next few bytes; triggers split a text
into *phrases*. Each window consists of the remainder of the phrase it starts in (a suffix of a
dictionary entry), followed by the parse from the next trigger onward. Sorting the dictionary suffixes
and the parse suffixes therefore determines the order of all windows (Boucher et al., 2019).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from panelsmith.llm.batches import (
    concat_text_bytes,
    counts_to_group_indices,
    concat_ranges,
    find_run_starts,
    mix64,
)

TRIGGER_BYTES = 10
# Number of windows parsed per segment, small enough for the working arrays to fit in the CPU cache.
SEGMENT_BYTES = 1 << 15
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases for windows of ``length`` bytes. About one position in ``modulus`` is a trigger."""

    length: int
    modulus: int

    def __post_init__(self) -> None:
        if self.length < 1 or self.modulus < 1:
            raise ValueError("The length and the modulus must be positive.")

    @property
    def lead(self) -> int:
        """The minimum number of bytes between a window's trigger and the end of the window."""
        return max(1, self.length // 3)

    def parse(self, texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        """Parse the texts and yield their phrases as columnar batches.

        ``row`` is the text's index, ``start`` the phrase's byte offset in the text, ``windows`` the number of windows
        starting in the phrase and ``head`` the distance to its trigger. ``lead`` is a fingerprint of the first
        :attr:`lead` bytes from the trigger, and ``context`` is a fingerprint of all bytes covered by the windows.
        """
        data, text_offsets = concat_text_bytes(texts)
        window_stops = np.maximum(text_offsets[1:] - self.length + 1, text_offsets[:-1])
        boundaries = np.concatenate([text_offsets, window_stops])
        for segment_start, segment_stop in _pieces(
            text_offsets, len(data) - self.length + 1
        ):
            prefix_sums = self._prefix_sums(
                np.frombuffer(
                    data[segment_start : segment_stop + self.length - 1], np.uint8
                )
            )
            triggers = self._triggers(prefix_sums)
            inner_boundaries = (
                boundaries[
                    (boundaries > segment_start)
                    & (boundaries < segment_start + len(triggers))
                ]
                - segment_start
            )
            starts = np.sort(
                np.concatenate([find_run_starts(triggers), inner_boundaries])
            )
            window_counts = np.diff(starts, append=len(triggers))
            rows = text_offsets.searchsorted(segment_start + starts, "right") - 1
            is_valid = (window_counts > 0) & (
                segment_start + starts < window_stops[rows]
            )
            rows, starts, window_counts, triggers = (
                rows[is_valid],
                starts[is_valid],
                window_counts[is_valid],
                triggers[starts[is_valid]],
            )
            yield {
                "row": rows,
                "start": (segment_start + starts - text_offsets[rows]).astype(np.int32),
                "windows": window_counts.astype(np.int32),
                "head": (triggers - starts).astype(np.int32),
                "lead": self._fingerprints(
                    prefix_sums, triggers, triggers + self.lead
                ).view(np.int64),
                "context": self._fingerprints(
                    prefix_sums, starts, starts + window_counts + self.length - 1
                ).view(np.int64),
            }

    def first_windows(
        self, contexts: pa.Array, trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and offset within the phrase of each distinct window's first occurrence.

        ``contexts`` holds the bytes covered by each phrase's windows, in corpus order. Dictionary entries
        are read backward from the trigger so that a single sort ranks phrase suffixes of every length.
        """
        data, context_offsets = concat_text_bytes(contexts)
        byte_values = np.frombuffer(data, np.uint8)
        sizes = np.diff(context_offsets)
        triggers = context_offsets[:-1] + trigger_offsets
        depths = np.arange(self.length)
        dictionary_ranks = _prefix_ranks(
            byte_values,
            triggers[:, None] - 1 - depths,
            depths < trigger_offsets[:, None],
        )
        parse_ranks = _prefix_ranks(
            byte_values,
            triggers[:, None] + depths,
            depths < (sizes - trigger_offsets)[:, None],
        )

        window_counts = sizes - self.length + 1
        phrase_indices = counts_to_group_indices(window_counts)
        window_offsets = concat_ranges(0, window_counts)
        suffix_lengths = trigger_offsets[phrase_indices] - window_offsets
        ranks = (
            parse_ranks[phrase_indices, self.length - suffix_lengths],
            dictionary_ranks[phrase_indices, suffix_lengths],
            suffix_lengths,
        )
        sort_keys = np.ravel_multi_index(
            ranks, (len(trigger_offsets), len(trigger_offsets), self.length), order="F"
        )
        order = np.argsort(sort_keys, kind="stable")
        first_occurrences = np.sort(order[find_run_starts(sort_keys[order])])
        return phrase_indices[first_occurrences], window_offsets[first_occurrences]

    def _triggers(self, prefix_sums: np.ndarray) -> np.ndarray:
        """Return each window's first trigger that is at least :attr:`lead` bytes from the end of the window.

        Windows without one fall back to the position with the minimum hash. The choice depends only on the
        window's bytes, so identical windows are split identically, and no phrase is longer than a window.
        """
        num_positions = len(prefix_sums) - self.lead
        width = min(TRIGGER_BYTES, self.lead)
        hashes = self._fingerprints(
            prefix_sums, slice(0, num_positions), slice(width, width + num_positions)
        )
        min_keys = np.maximum(
            (hashes >> 33).view(np.int64), (1 << 31) // self.modulus
        ) << 32 | np.arange(num_positions)
        span, target_span = 1, self.length - self.lead + 1
        while span < target_span:
            step = min(span, target_span - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        return min_keys & 0xFFFFFFFF

    def _prefix_sums(self, byte_values: np.ndarray) -> np.ndarray:
        byte_hashes, powers, _ = self._hash_tables
        prefix_sums = np.zeros(len(byte_values) + 1, np.uint64)
        np.cumsum(
            byte_hashes.take(byte_values) * powers[: len(byte_values)],
            out=prefix_sums[1:],
        )
        return prefix_sums

    def _fingerprints(
        self,
        prefix_sums: np.ndarray,
        starts: np.ndarray | slice,
        stops: np.ndarray | slice,
    ) -> np.ndarray:
        return (prefix_sums[stops] - prefix_sums[starts]) * self._hash_tables[2][starts]

    @cached_property
    def _hash_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rolling hash lookup tables: a hash per byte value, and powers of the base and its inverse modulo 2**64."""
        bases = (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
        return mix64(np.arange(256)), *(
            np.full(SEGMENT_BYTES + self.length, base, np.uint64).cumprod()
            for base in bases
        )


def _pieces(text_offsets: np.ndarray, num_windows: int) -> Iterator[tuple[int, int]]:
    """Yield segments of at most :data:`SEGMENT_BYTES` windows, aligned to text boundaries where possible.

    Each text is therefore split the same way regardless of the preceding texts, which task retries rely on.
    """
    start = 0
    while start < num_windows:
        boundary = int(
            text_offsets[text_offsets.searchsorted(start + SEGMENT_BYTES, "right") - 1]
        )
        stop = min(boundary if boundary > start else start + SEGMENT_BYTES, num_windows)
        yield start, stop
        start = stop


def _prefix_ranks(
    byte_values: np.ndarray, positions: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    """Rank strings given as rows of byte positions. ``ranks[i, n]`` ranks the first ``n`` bytes of string ``i``."""
    strings = byte_values.take(positions, mode="clip") * valid_mask
    order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel())
    prefix_differs = np.logical_or.accumulate(
        strings[order[1:]] != strings[order[:-1]], axis=1
    )
    ranks = np.zeros((len(strings), strings.shape[1] + 1), np.int32)
    ranks[order[1:], 1:] = prefix_differs.cumsum(axis=0, dtype=np.int32)
    return ranks
