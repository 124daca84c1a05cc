"""NumPy and Arrow helpers for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Working memory is a small multiple of this.
SLICE_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in one flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split `values` into rows of the given lengths."""
        return cls(values, _exclusive_prefix_sum(lengths))

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]]) -> RaggedArray:
        """Build a ragged array from Python lists of 32-bit integers."""
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(lists), np.int32), lengths
        )

    @classmethod
    def of_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from Arrow lists, treating nulls as empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(lists)), np.asarray(lengths))

    @classmethod
    def grouped(
        cls, row_indices: np.ndarray, values: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Group values by row index, preserving their order within each row."""
        order = np.argsort(row_indices, kind="stable")
        return cls.of_lengths(values[order], np.bincount(row_indices, minlength=n_rows))

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build one row of consecutive integers for each start and length."""
        offsets = _exclusive_prefix_sum(lengths)
        return cls(
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return per-row sums of `weights`, an integer or boolean array aligned with `values`."""
        return np.diff(_exclusive_prefix_sum(weights)[self.offsets])

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        positions = RaggedArray.ranges(starts, self.offsets[row_indices + 1] - starts)
        return RaggedArray(self.values[positions.values], positions.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], _exclusive_prefix_sum(mask)[self.offsets])

    def sorted(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        return sorted_rows

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.sorted()
        return sorted_rows.where(run_start_mask(sorted_rows.values, sorted_rows.rows))

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace, returning a word dictionary and each text's indices into it."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    dictionary, indices = dictionary_encode_lists(words)
    return dictionary, indices.where(np.asarray(pc.binary_length(words.flatten())) > 0)


def dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, RaggedArray]:
    """Return a dictionary of the distinct elements and each list's indices into it."""
    encoded = lists.flatten().dictionary_encode()
    lengths = np.asarray(pc.list_value_length(lists))
    return encoded.dictionary, RaggedArray.of_lengths(
        np.asarray(encoded.indices), lengths
    )


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_numpy(zero_copy_only=False).tolist()


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices totaling at most `limit`. An oversized row gets its own slice."""
    offsets = _exclusive_prefix_sum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_size(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices bounded by total text size in bytes."""
    return slice_by_size(np.asarray(pc.binary_length(texts).fill_null(0)))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the byte size of each batch's `text` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in slice_by_text_size(batch["text"]))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all columns are constant."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def splitmix64(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the bijective output function of the SplitMix64 generator."""
    mixed = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def _exclusive_prefix_sum(counts: np.ndarray) -> np.ndarray:
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=totals[1:], dtype=np.int64)
    return totals
