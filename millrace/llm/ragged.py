"""Ragged arrays: variable-length sequences stored in one flat array for vectorized processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

NUM_CODE_POINTS = 0x110000


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(
        cls, column: pa.Array | Sequence[bytes | str], dtype: str = "u1"
    ) -> RaggedArray:
        """Build one row per string or binary value, viewing its bytes as ``dtype``. Nulls become empty rows."""
        column = (
            column
            if isinstance(column, pa.Array)
            else pa.array(column, pa.large_binary())
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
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
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def edges(self) -> np.ndarray:
        """Return a boolean mask of row boundaries, including the position one past the end."""
        is_boundary = np.zeros(len(self.values) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def sums(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return RaggedArray(self.values[mask], self.offsets - dropped_before)

    def code_points(self) -> RaggedArray:
        """Decode rows of UTF-8 bytes into rows of code points."""
        continuations = np.flatnonzero((self.values & 0xC0) == 0x80)
        code_points = np.frombuffer(
            self.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return RaggedArray(
            code_points, self.offsets - np.searchsorted(continuations, self.offsets)
        )

    def utf8(self) -> RaggedArray:
        """Encode rows of code points as rows of UTF-8 bytes."""
        multibyte = np.flatnonzero(self.values >= 0x80)
        extra_bytes = lengths_to_offsets(
            1 + (self.values[multibyte] >= 0x800) + (self.values[multibyte] >= 0x10000)
        )
        data = np.frombuffer(
            self.values.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8
        )
        return RaggedArray(
            data, self.offsets + extra_bytes[np.searchsorted(multibyte, self.offsets)]
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


class CharacterTable:
    """A lookup table that applies a function to arrays of code points, caching the result for each character."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._table = np.empty(0, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if not len(self._table):
            self._table = np.full(NUM_CODE_POINTS, -1, np.int32)
        results = self._table.take(code_points)
        uncached = np.flatnonzero(np.bincount(code_points[results < 0]))
        if not len(uncached):
            return results
        self._table[uncached] = [
            self._function(chr(code_point)) for code_point in uncached
        ]
        return self._table.take(code_points)
