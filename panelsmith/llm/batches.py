"""Array views of the texts in an Arrow batch, for the work that tasks do with NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
# Text that a task works on at a time; its working arrays are some tens of times as large.
CHUNK_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """The words of several texts in one array, and how many belong to each text."""

    values: pa.LargeBinaryArray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every process."""
        encoded = self.values.dictionary_encode()
        distinct = pd.util.hash_array(
            encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )
        return distinct[encoded.indices.to_numpy()]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of rows that weigh about ``limit`` each. No row is ever cut."""
    cuts = np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *cuts.tolist(), len(weights)])
    )


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Consecutive slices of whole texts, about :data:`CHUNK_BYTES` each."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, cut by the :func:`text_slices` of their column ``text``."""
    return (batch[rows] for batch in batches for rows in slice_texts(batch["text"]))


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which they start and end. Null is empty."""
    array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return data[int(bounds[0]) : int(bounds[-1])].to_pybytes(), bounds - bounds[0]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """The maximal runs of bytes other than ``separators``, with A to Z in lower case."""
    data, bounds = concat_text_bytes(texts)
    inside = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[:-1] & inside[1:]
    continues[bounds] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    lasts = np.flatnonzero(inside & ~continues[1:])
    letters = data.translate(None, separators).lower()
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lasts - starts + 1)),
        pa.py_buffer(letters),
    ]
    return TokenizedTexts(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
        np.diff(starts.searchsorted(bounds)),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_indices(counts: np.ndarray) -> np.ndarray:
    """The group of each member of several consecutive groups: ``[2, 0, 1]`` gives ``[0, 0, 2]``."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]`` on, for every ``i``, in one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The rows that differ from the row before them in any column, the first row included."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(differs)


def to_list_array(
    values: np.ndarray | pa.Array, owners: np.ndarray, rows: int
) -> pa.ListArray:
    """One list for each of ``rows`` rows, from values that are sorted by the row that owns them."""
    return pa.ListArray.from_arrays(
        owners.searchsorted(np.arange(rows + 1)).astype(np.int32), pa.array(values)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly and without collisions; the constants are those of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
