"""Vectorized array helpers for processing a batch of texts within a task."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at ``indices``, in the given order."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``amounts``, which holds one integer per value."""
        return np.diff(sizes_to_offsets(amounts)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always true."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Apply ``np.minimum`` or ``np.maximum`` over a sliding window of ``width`` values, by repeated doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lists_to_ragged(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow column of numeric lists to a ragged array. The column must not contain nulls."""
    column = _combine_chunks(column)
    return Ragged(
        column.flatten().to_numpy(), sizes_to_offsets(column.value_lengths().to_numpy())
    )


def bytes_to_ragged(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow string or binary column to a ragged byte array. The column must not contain nulls."""
    column = _combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_to_binary(rows: Ragged) -> pa.Array:
    """Convert rows of fixed-size values to an Arrow binary column."""
    offsets = (rows.offsets * rows.values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows.values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each ``data[start:end]``. Slices must not be empty."""
    lane_counts = (ends - starts + 7) // 8
    lane_idx = concat_ranges(0, lane_counts)
    positions = np.repeat(starts, lane_counts) + 8 * lane_idx
    lanes = (
        read_uint64_windows(data)[positions]
        & LOW_BYTE_MASKS[np.minimum(np.repeat(ends, lane_counts) - positions, 8)]
    )
    sums = np.add.reduceat(
        mix64(lanes + (lane_idx + 1).view(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_offsets(lane_counts)[:-1],
    )
    return mix64(sums + (ends - starts).astype(np.uint64))


def build_normalization_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps the separators to spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


def hash_words(texts: Ragged, table: bytes) -> tuple[Ragged, np.ndarray]:
    """Return the word hashes of each text and the length of each word in bytes.

    Texts are first normalized with ``table``, from :func:`build_normalization_table`.
    """
    data = np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return (
        Ragged(hash_slices(data, starts, ends), np.searchsorted(starts, texts.offsets)),
        ends - starts,
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's shingles of ``width`` words. A shorter text with at least one word yields one shingle."""
    sizes = words.sizes
    shingle_counts = np.maximum(sizes - width + 1, sizes > 0)
    starts = words.offsets[:-1] + np.arange(len(sizes)) * width
    padded = np.zeros(len(words.values) + (len(sizes) + 1) * width, np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset - width]
    return Ragged(
        mix64(hashes[concat_ranges(starts, shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )


def sorted_unique_per_row(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for index in np.flatnonzero(rows.sizes > 1).tolist():
        sorted_rows.row(index).sort()
    is_first = mark_run_starts(sorted_rows.values)
    is_first[rows.offsets[:-1][rows.sizes > 0]] = True
    return sorted_rows.where(is_first)
