"""Ragged arrays backed by one flat array, for vectorised NumPy operations on document batches."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The first offset is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: ArrayLike) -> "Ragged":
        """Split ``values`` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow list array. Null lists become empty rows."""
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.of_sizes(values, lists.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def of_bytes(cls, rows: pa.Array, dtype: DTypeLike) -> "Ragged":
        """Reinterpret an Arrow binary or string array without nulls as rows of ``dtype``."""
        rows = rows.cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            rows.offset : rows.offset + len(rows) + 1
        ]
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stacked(cls, parts: list["Ragged"]) -> "Ragged":
        """Concatenate the rows of all parts in order."""
        values, sizes = zip(*((part.values, part.sizes) for part in parts))
        return cls.of_sizes(np.concatenate(values), np.concatenate(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in its row."""
        return np.repeat(per_row, self.sizes, axis=0)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum an array aligned with ``values`` by row. Empty rows sum to 0."""
        totals = np.zeros((len(self), *per_value.shape[1:]), per_value.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(per_value, self.offsets[:-1][non_empty])
        return totals

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, row_boundaries: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive ``row_boundaries`` into one row."""
        return Ragged(self.values, self.offsets[row_boundaries])

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, with their counts in that row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        run_starts = np.flatnonzero(self.opens_run(values))
        distinct = Ragged(values[run_starts], np.searchsorted(run_starts, self.offsets))
        return distinct, np.diff(run_starts, append=len(values))

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        return self.counted()[0]

    def opens_run(self, per_value: np.ndarray) -> np.ndarray:
        """Return a mask of the entries that start a row or differ from the previous entry."""
        is_run_start = np.ones(len(per_value) + 1, bool)
        is_run_start[1:-1] = per_value[1:] != per_value[:-1]
        is_run_start[self.offsets] = True
        return is_run_start[:-1]

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)


def slice_by_budget(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split items into consecutive slices, each no larger than ``budget`` plus its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // budget, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]
