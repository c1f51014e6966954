"""Vectorized conversion of variable-length values between Arrow columns and NumPy arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

ArrowColumn = pa.Array | pa.ChunkedArray


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split a flat array into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_binary(cls, column: ArrowColumn, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Read a binary or string column as rows of ``dtype``, treating nulls as empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        """Convert to an Arrow list array holding the values of each row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def expand_runs(
    run_values: np.ndarray, starts: np.ndarray, total_length: int
) -> np.ndarray:
    """Repeat each run's value for the length of that run."""
    return np.repeat(run_values, np.diff(starts, append=total_length))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with about ``target_bytes`` in a binary column, without splitting rows."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a per-row overhead so that long runs of empty rows are also split into batches.
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 16
        )
        ends, start = np.cumsum(sizes), 0
        while start < len(ends):
            start_offset = ends[start] - sizes[start]
            stop = min(
                int(np.searchsorted(ends, start_offset + remaining_bytes)) + 1,
                len(ends),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (ends[stop - 1] - start_offset)
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)
