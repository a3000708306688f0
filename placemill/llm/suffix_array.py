"""Find maximal repeats in a small set of strings, using an enhanced suffix array in a single task.

The bottom-up traversal of the longest common prefix (LCP) interval tree follows Abouelhoda, Kurtz
and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from placemill.llm.arrays import (
    Grouping,
    combine_hashes,
    split_ranges_by_size,
    sizes_to_offsets,
    parent_indices,
    ranges,
)

# Sentinel for a preceding byte that is missing or differs between occurrences.
LEFT_DIVERSE = -1

# Number of suffixes sorted per batch.
_SUFFIXES_PER_SORT = 20_000


class Occurrences(NamedTuple):
    """Parallel arrays of repeat occurrences. Entries with the same ``group`` are contiguous."""

    group: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of ``width`` bytes."""
    if width >= 8:
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
        covered = 8
    else:
        hashes, covered = data.astype(np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, has_duplicates: np.ndarray, min_length: int
) -> Iterator[Occurrences]:
    """Yield all occurrences of maximal repeats of at least ``min_length`` bytes in distinct strings.

    A repeat is maximal if its occurrences cannot all be extended by the same byte on either side.
    A string flagged in ``has_duplicates`` is counted twice but reported once. Every string must be
    at least ``min_length`` bytes long.
    """
    text = data.tobytes()
    for positions, string_ids in _iter_candidate_suffixes(
        data, offsets, has_duplicates, min_length
    ):
        # For a duplicate, add only the full string: its other suffixes have the same preceding
        # byte as in the original.
        n_original = len(positions)
        duplicate_indices = np.flatnonzero(
            (positions == offsets[string_ids]) & has_duplicates[string_ids]
        )
        indices = np.concatenate([np.arange(n_original), duplicate_indices])
        positions, string_ids = positions[indices], string_ids[indices]

        suffixes = [
            text[start:end]
            for start, end in zip(positions.tolist(), offsets[string_ids + 1])
        ]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        lcp = [
            common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)
        ]
        order = np.array(order)
        prev_bytes = _preceding_bytes(data, offsets, positions, string_ids)[
            order
        ].tolist()

        intervals = list(left_diverse_intervals([*lcp, 0], prev_bytes, min_length))
        lengths, first_ranks, last_ranks = (
            np.array(intervals, np.int64).reshape(-1, 3).T
        )
        members = order[ranges(first_ranks, last_ranks - first_ranks + 1)]
        groups = parent_indices(last_ranks - first_ranks + 1)
        members, groups = members[members < n_original], groups[members < n_original]
        relative_offsets = positions[members] - offsets[string_ids[members]]
        yield Occurrences(
            groups, string_ids[members], relative_offsets, lengths[groups]
        )


def left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, first rank, last rank) for each maximal repeat, innermost intervals first.

    Both lists are indexed by suffix array rank: ``lcp`` holds the common prefix length with the
    next suffix, and ``prev_bytes`` the preceding byte. The stack holds the open intervals from the
    root down, each with the preceding byte common to all its suffixes seen so far.
    """
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, (depth, prev_byte) in enumerate(zip(lcp, prev_bytes)):
        first_rank = rank
        while depth < stack[-1][0]:
            length, first_rank, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else LEFT_DIVERSE
            if prev_byte == LEFT_DIVERSE:
                yield length, first_rank, rank
        if depth > stack[-1][0] and depth >= min_length:
            stack.append([depth, first_rank, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = LEFT_DIVERSE


def _iter_candidate_suffixes(
    data: np.ndarray, offsets: np.ndarray, has_duplicates: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions and string IDs of candidate suffixes, in batches that never split a repeat.

    Suffixes with the same first ``min_length`` bytes form a subtree. A subtree contains no maximal
    repeat if it is a single leaf or if all its suffixes have the same preceding byte, which prunes
    nearly all suffixes. Hash collisions only produce extra candidates.
    """
    n_suffixes = np.diff(offsets) - min_length + 1
    positions = ranges(offsets[:-1], n_suffixes)
    string_ids = parent_indices(n_suffixes)
    prev_bytes = _preceding_bytes(data, offsets, positions, string_ids)
    subtrees = Grouping(window_hashes(data, min_length)[positions])
    min_byte = subtrees.reduce(np.minimum, prev_bytes)
    max_byte = subtrees.reduce(np.maximum, prev_bytes)
    is_repeated = (subtrees.sizes > 1) | has_duplicates[string_ids[subtrees.examples()]]
    is_candidate = is_repeated & ((min_byte != max_byte) | (min_byte == LEFT_DIVERSE))
    sizes = subtrees.sizes[is_candidate]
    candidates = subtrees.order[ranges(subtrees.starts[is_candidate], sizes)]
    bounds = sizes_to_offsets(sizes)
    for start, stop in split_ranges_by_size(sizes, _SUFFIXES_PER_SORT):
        batch_indices = candidates[bounds[start] : bounds[stop]]
        yield positions[batch_indices], string_ids[batch_indices]


def _preceding_bytes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, string_ids: np.ndarray
) -> np.ndarray:
    return np.where(
        positions == offsets[string_ids],
        LEFT_DIVERSE,
        data[positions - 1].astype(np.int16),
    )


def common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8
