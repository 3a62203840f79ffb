"""NumPy views of variable-length Arrow values, for vectorised processing of whole batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including index 0 for non-empty input."""
    changed = np.arange(len(columns[0])) == 0
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_slices(column: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values in ``column``."""
    return (
        slice(start, end)
        for start, end in pairwise([*run_starts(column).tolist(), len(column)])
    )


def positions_in_runs(column: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its run of equal values."""
    starts = run_starts(column)
    return concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(column)))


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices with a total size of about ``budget``, exceeding it by at most one item."""
    return run_slices(lengths_to_offsets(sizes)[:-1] // budget)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative ``keys`` and the inverse indices, like ``np.unique``."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    # Packing each index into the low bits of its key and sorting is several times faster than an argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    keys, is_first, inverse = (
        packed >> index_bits,
        np.ones(len(keys), bool),
        np.empty(len(keys), np.int64),
    )
    np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
    inverse[packed & (1 << index_bits) - 1] = is_first.cumsum() - 1
    return keys.compress(is_first), inverse


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixer for unsigned 64-bit values with full avalanche."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.ListArray) -> "Ragged":
        """Build a ragged array from a list column. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def concatenate(cls, parts: list["Ragged"]) -> "Ragged":
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        selected = Ragged.of_bytes(self.to_binary().take(indices))
        return Ragged(
            selected.values.view(self.values.dtype),
            selected.offsets // self.values.itemsize,
        )

    def merge_rows(self, row_splits: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive indices in ``row_splits``."""
        return Ragged(self.values, self.offsets[row_splits])

    def to_binary(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
