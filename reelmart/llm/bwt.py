"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for collections of short strings.

Uses the column-wise construction of Bauer, Cox, Rosone and Sciortino (WABI 2012). Each pass prepends one
symbol to every string's suffix, reading the partial result from one file and writing it to the next.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem

# String terminator and row padding. Terminators sort before all symbols, in string order, and never match.
END = 0


class BwtResult(NamedTuple):
    """The preceding symbol of each sorted suffix, and its LCP length with the previous suffix."""

    bwt: np.ndarray
    lcp: np.ndarray


def _range_minima(
    values: np.ndarray, first_idx: np.ndarray, last_idx: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[first:last + 1]``. Ranges should be in mostly ascending order."""
    # reduceat also reduces the gaps between ranges. Reversing the range order avoids that work.
    bounds = np.column_stack([first_idx, last_idx])[::-1].ravel()
    return np.minimum(np.minimum.reduceat(values, bounds)[::2][::-1], values[last_idx])


class _CollectionState:
    """State kept in memory between passes: the strings and the rank of each one's longest suffix so far."""

    def __init__(self, strings: np.ndarray):
        self.strings = strings
        self.rows = np.arange(len(strings))
        self.size = len(strings)
        self.lcp_type = np.min_scalar_type(strings.shape[1])

    def empty_suffixes(self) -> BwtResult:
        return BwtResult(
            np.full(self.size, END, np.uint8), np.zeros(self.size, self.lcp_type)
        )

    def read(self, file: NativeFile) -> BwtResult:
        transform = BwtResult(
            np.empty(self.size, np.uint8), np.empty(self.size, self.lcp_type)
        )
        for array in transform:
            file.readinto(array)
        return transform

    def insert(self, column: int, transform: BwtResult) -> BwtResult:
        """Insert the suffix starting at ``column`` for every string that is long enough."""
        bwt, lcp = transform
        active = np.flatnonzero(self.strings[:, column])
        symbols = self.strings[active, column]
        rows = self.rows[active]
        bwt[rows] = symbols

        # LF mapping: suffixes with the same first symbol sort in the order that symbol occurs in the BWT.
        sort_order = np.argsort(bwt, kind="stable")
        is_extended = np.zeros(self.size, bool)
        is_extended[rows] = True
        ranks = np.flatnonzero(is_extended.take(sort_order))
        self.rows[active[np.argsort(symbols.astype(np.int64) * self.size + rows)]] = (
            ranks + len(active)
        )

        # Update the LCP of each new suffix and its successor: if the first symbols match, 1 + the LCP of the rest.
        affected_ranks = np.concatenate(
            [ranks[ranks > 0], ranks[ranks < self.size - 1] + 1]
        )
        previous_rows = sort_order[affected_ranks - 1]
        current_rows = sort_order[affected_ranks]
        same_symbol = bwt[previous_rows] == bwt[current_rows]
        new_lcp = (
            _range_minima(
                lcp, previous_rows[same_symbol] + 1, current_rows[same_symbol]
            )
            + 1
        )

        self.size += len(active)
        is_existing = np.ones(self.size, bool)
        is_existing[ranks + len(active)] = False
        result = self.empty_suffixes()
        result.bwt[is_existing], result.lcp[is_existing] = bwt, lcp
        result.lcp[affected_ranks[same_symbol] + len(active)] = new_lcp
        return result


@contextmanager
def _task_scratch_dir(parent: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary directory per task attempt, so that a retry never sees another attempt's files."""
    fs, path = FileSystem.from_uri(parent)
    task_dir = f"{path}/transform-{uuid4().hex}"
    fs.create_dir(task_dir)
    try:
        yield fs, task_dir
    finally:
        fs.delete_dir(task_dir)


def build_bwts(matrices: Sequence[np.ndarray], scratch_dir: str) -> Iterator[BwtResult]:
    """Yield the BWT of each collection, given as equal-width byte matrices with one string per row.

    Partial transforms are spilled sequentially to a file under ``scratch_dir``, so only one of
    them is in memory at a time.
    """
    collections = [_CollectionState(strings) for strings in matrices]
    width = matrices[0].shape[1]
    with _task_scratch_dir(scratch_dir) as (fs, task_dir):
        with fs.open_output_stream(f"{task_dir}/{width}") as target:
            for collection in collections:
                target.writelines(collection.empty_suffixes())
        for column in reversed(range(width)):
            previous_path = f"{task_dir}/{column + 1}"
            with fs.open_input_stream(previous_path) as source, fs.open_output_stream(
                f"{task_dir}/{column}"
            ) as target:
                for collection in collections:
                    target.writelines(
                        collection.insert(column, collection.read(source))
                    )
            fs.delete_file(previous_path)
        with fs.open_input_stream(f"{task_dir}/0") as source:
            for collection in collections:
                yield collection.read(source)


def build_inverse_suffix_array(strings: np.ndarray, bwt: np.ndarray) -> np.ndarray:
    """Build the inverse suffix array: the rank of the suffix at each string and column.

    Columns past the end of a string map to the rank of its empty suffix.
    """
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    ranks = np.empty(strings.shape[::-1], np.int32)
    current = np.arange(len(strings))
    for column in reversed(range(strings.shape[1])):
        ranks[column] = current = np.where(
            strings[:, column] != END, lf_mapping[current], current
        )
    return ranks.T
