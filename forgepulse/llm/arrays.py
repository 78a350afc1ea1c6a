"""NumPy helpers for vectorized processing of many short sequences within a task."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in one flat array. Row `i` spans `offsets[i]` to `offsets[i + 1]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Convert an Arrow list array. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0)
        return cls(to_numpy(lists.flatten()), lengths_to_offsets(to_numpy(lengths)))

    @classmethod
    def from_binary(cls, blobs: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """View each binary value as a row of `dtype` values. Nulls become empty rows."""
        blobs = blobs.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = blobs.buffers()
        offsets = np.frombuffer(offsets, np.int64)[blobs.offset :][: len(blobs) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def substitute(self, table: "Ragged") -> "Ragged":
        """Replace each value with the contents of the `table` row at that index."""
        rows = table.take(self.values)
        return Ragged(rows.values, rows.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), self.values.dtype)
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), to_arrow(self.values)
        )

    def to_binary(self) -> pa.Array:
        parts = (self.offsets * self.values.itemsize, np.ascontiguousarray(self.values))
        buffers = [None, *map(pa.py_buffer, parts)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert to Arrow, reinterpreting uint64 as int64 because Spark has no unsigned types."""
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any key changes value."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    return starts[gap[:-1]], ends[gap[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(symbols: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of the n-gram of unsigned symbols at each index in `starts`."""
    hashes = np.full(len(starts), n << 40, np.uint64)
    for step in range(n):
        hashes = mix64(hashes + symbols[step:][starts])
    return hashes


def ngrams(rows: Ragged, n: int) -> Ragged:
    """Return the n-gram hashes of each row, in order."""
    counts = np.maximum(rows.lengths - n + 1, 0)
    hashes = hash_ngrams(rows.values, concat_ranges(rows.offsets[:-1], counts), n)
    return Ragged(hashes, lengths_to_offsets(counts))
