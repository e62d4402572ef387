"""Ragged arrays: variable-length rows stored in one flat NumPy array for vectorized batch processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most the size of their last row."""
    chunk_ids = sizes_to_bounds(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def chunk_by_bytes(values: pa.Array, limit: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(values).to_numpy(), limit)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array, dtype: str = "u1") -> "Ragged":
        """Create a zero-copy view of an Arrow string or binary array as rows of `dtype` values."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, rows: list[list[int]], dtype: str) -> "Ragged":
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            sizes_to_bounds(np.fromiter(map(len, rows), np.int64)),
        )

    def to_arrow(self) -> pa.BinaryArray:
        offsets = (self.bounds * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with `ufunc`, returning 0 for empty rows."""
        is_nonempty = self.sizes > 0
        reduced = ufunc.reduceat(self.values, self.bounds[:-1][is_nonempty])
        result = np.zeros(len(self), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return the sorted distinct values of each row and their counts within that row."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return Ragged(
            sorted_rows.values[run_starts[:-1]],
            np.searchsorted(run_starts, self.bounds),
        ), np.diff(run_starts)
