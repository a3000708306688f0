"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most ``max_bytes`` of a column plus one more row."""
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Index ranges whose sizes add up to at most ``limit`` plus their last item."""
    before = np.cumsum(sizes) - sizes
    return pairwise([*run_starts(before // limit).tolist(), len(sizes)])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``n_rows`` that split no key."""
    rest = None
    for batch in batches:
        table = (
            pa.table(batch)
            if rest is None
            else pa.concat_tables([rest, pa.table(batch)])
        )
        starts = run_starts(table[key].to_numpy())
        for first, last in split_ranges_by_size(np.diff(starts), n_rows):
            yield table.slice(starts[first], starts[last] - starts[first])
        rest = table.slice(starts[-1]) if len(starts) else None
    if rest is not None:
        yield rest


def strings_to_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and the offsets at which they start and end."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The reverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given sizes."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def compress_integers(numbers: np.ndarray) -> bytes:
    """Small numbers have high bytes that are nearly all zero, and compress best side by side."""
    return zstandard.compress(
        numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def decompress_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return planes.reshape(8, -1).T.ravel().view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each start and size, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each item of consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values starts."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for hashes this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_starts(values)]


class Grouping:
    """Equal values brought together: the sorted distinct ``keys`` and their ``sizes``."""

    def __init__(self, values: np.ndarray):
        self.order, in_order = self._sorted(values)
        self.starts = run_starts(in_order)
        self.keys = in_order[self.starts]
        self.sizes = np.diff(self.starts, append=len(values))

    def examples(self) -> np.ndarray:
        """For each key, one of the positions that hold it."""
        return self.order[self.starts]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """From one value per position, one per key."""
        return operation.reduceat(values[self.order], self.starts)

    def expand(self, values: np.ndarray) -> np.ndarray:
        """From one value per key, one per position."""
        expanded = np.empty(len(self.order), values.dtype)
        expanded[self.order] = np.repeat(values, self.sizes)
        return expanded

    @staticmethod
    def _sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(values)
        return order, values[order]


class HashGrouping(Grouping):
    """The same for 64-bit hashes, in half the time."""

    @staticmethod
    def _sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A plain sort is far faster than ``argsort``, so the positions ride in the low bits."""
        low = np.uint64(2 ** len(values).bit_length() - 1)
        tagged = values & ~low
        tagged |= np.arange(len(values), dtype=np.uint64)
        tagged.sort()
        tagged &= low
        order = tagged.view(np.int64)
        in_order = values.take(order)
        if (in_order[1:] < in_order[:-1]).any():
            # Two hashes differ in those bits alone.
            order = order[np.argsort(in_order, kind="stable")]
            in_order = values.take(order)
        return order, in_order


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences, from those of their two parts."""
    chained = earlier * _GOLDEN_RATIO
    chained ^= chained >> np.uint64(29)
    chained *= _GOLDEN_RATIO
    chained += later
    return chained
