"""Stack-based LCP interval scan for suffix arrays where even one subtree may not fit in a task.

Suffixes are range-partitioned, sorted and scanned in blocks. An interval that touches neither block
boundary is final. Intervals touching a boundary are nested, so they split the block into a few
segments (*items*), each fully inside or fully outside any such interval. Each item can be collapsed
to a single leaf, and the items of all blocks form a much smaller suffix array that contains exactly
the remaining intervals.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring, xxhash64

from placemill.llm.arrays import (
    split_ranges_by_size,
    parent_indices,
    ranges,
    run_starts,
    slice_batches,
    rebatch_by_key,
)
from placemill.llm.corpus import stored
from placemill.llm.suffix_array import (
    LEFT_DIVERSE,
    common_prefix_length,
    left_diverse_intervals,
)

DIGEST_BYTES = 16

_BLOCK_BYTES = 16 * 1024**2
_ROWS_PER_BLOCK = 100_000

# Each row maps a leaf to a group, maps a leaf to an item, or describes the item a leaf represents.
_SCAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("leaf", "length", "item", "before")]
    + [(name, pa.binary()) for name in ("group_id", "bytes")]
)
_SCAN_DDL = (
    "leaf long, length long, item long, before long, group_id binary, bytes binary"
)

Batches = Iterator[pa.RecordBatch]


def left_diverse_groups(
    suffixes: DataFrame, min_length: int, block_rows: int
) -> DataFrame:
    """Return ``group_id``, ``length`` and ``leaf`` for every occurrence of every maximal repeat.

    ``suffixes`` is a materialized table with a unique ``leaf`` id, the suffix's ``bytes``, and its
    preceding byte (``before``). The result does not depend on ``block_rows``.
    """
    sorted_suffixes = suffixes.select("leaf", "bytes", "before").orderBy(
        "bytes", "leaf"
    )
    scanned = sorted_suffixes.mapInArrow(
        partial(_scan_blocks, min_length, block_rows), _SCAN_DDL
    )
    scanned = stored(scanned, "scanned-suffixes")
    items = scanned.filter("bytes IS NOT NULL")
    if block_rows < items.count() <= suffixes.count() // 2:
        item_groups = left_diverse_groups(items, min_length, block_rows)
    else:
        # Stop recursing: few items remain, or their depths vary too much for blocks to shrink.
        items = items.withColumn("subtree", xxhash64(substring("bytes", 1, min_length)))
        by_subtree = items.repartition("subtree").sortWithinPartitions(
            "subtree", "bytes"
        )
        scan = partial(_scan_subtrees, min_length, block_rows)
        item_groups = by_subtree.mapInArrow(scan, _SCAN_DDL)
    members = scanned.filter("item IS NOT NULL").select("leaf", "item")
    expanded = members.join(
        item_groups.selectExpr("leaf AS item", "group_id", "length"), "item"
    )
    columns = ["group_id", "length", "leaf"]
    return (
        scanned.filter("group_id IS NOT NULL")
        .select(columns)
        .union(expanded.select(columns))
    )


def _scan_blocks(min_length: int, block_rows: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "bytes", _BLOCK_BYTES):
        for start in range(0, batch.num_rows, block_rows):
            block = _SuffixBlock(batch.slice(start, block_rows), min_length)
            yield from block.occurrences(with_ends=False)
            yield from block.items()


def _scan_subtrees(min_length: int, block_rows: int, batches: Batches) -> Batches:
    for subtrees in rebatch_by_key(batches, "subtree", block_rows):
        yield from _SuffixBlock(subtrees, min_length).occurrences(with_ends=True)


class _SuffixBlock:
    """A block of consecutive sorted suffixes.

    ``shared`` is the LCP array: the length of each suffix's longest common prefix with the next,
    or 0 if that is below ``min_length``.
    """

    def __init__(self, rows: pa.RecordBatch | pa.Table, min_length: int):
        self.min_length = min_length
        self.suffixes = rows["bytes"].to_pylist()
        self.leaves = rows["leaf"].to_numpy()
        self.before = rows["before"].to_numpy()
        self.shared = np.array(
            [common_prefix_length(*pair) for pair in pairwise(self.suffixes)], np.int64
        )
        self.shared[self.shared < min_length] = 0

    def occurrences(self, with_ends: bool) -> Batches:
        lcp = [*self.shared.tolist(), 0]
        prev_bytes = self.before.tolist()
        intervals = left_diverse_intervals(lcp, prev_bytes, self.min_length)
        end = len(self.leaves) - 1
        intervals = [
            (length, a, b)
            for length, a, b in intervals
            if with_ends or (a > 0 and b < end)
        ]
        digests = (
            hashlib.sha256(self.suffixes[a][:length]).digest()
            for length, a, _ in intervals
        )
        group_ids = pa.array([digest[:DIGEST_BYTES] for digest in digests], pa.binary())
        lengths, starts, ends = np.array(intervals, np.int64).reshape(-1, 3).T
        for low, high in split_ranges_by_size(ends - starts + 1, _ROWS_PER_BLOCK):
            sizes = (ends - starts + 1)[low:high]
            leaves = self.leaves[ranges(starts[low:high], sizes)]
            groups = low + parent_indices(sizes)
            yield _build_scan_batch(
                leaves, group_id=group_ids.take(groups), length=lengths[groups]
            )

    def items(self) -> Batches:
        """Yield the block's items and their leaf-to-item mappings.

        An interval extending from a block boundary ends where the LCP reaches a new minimum.
        """
        left_splits = run_starts(np.minimum.accumulate(self.shared))
        right_splits = (
            len(self.shared) - 1 - run_starts(np.minimum.accumulate(self.shared[::-1]))
        )
        starts = np.append(0, np.union1d(left_splits, right_splits) + 1)
        sizes = np.diff(starts, append=len(self.leaves))
        min_prev, max_prev = (
            op.reduceat(self.before, starts) for op in (np.minimum, np.maximum)
        )
        prev_bytes = np.where(min_prev == max_prev, min_prev, LEFT_DIVERSE)

        can_merge = np.concatenate([[True], self.shared > 0, [True]])
        is_open = can_merge[starts] | can_merge[starts + sizes]
        starts, sizes, item_ids = (
            starts[is_open],
            sizes[is_open],
            self.leaves[starts[is_open]],
        )
        yield _build_scan_batch(
            item_ids,
            bytes=[self.suffixes[i] for i in starts],
            before=prev_bytes[is_open],
        )
        yield _build_scan_batch(
            self.leaves[ranges(starts, sizes)], item=item_ids[parent_indices(sizes)]
        )


def _build_scan_batch(leaves: np.ndarray, **columns) -> pa.RecordBatch:
    columns["leaf"] = leaves
    padded = [
        columns.get(field.name, pa.nulls(len(leaves), field.type))
        for field in _SCAN_SCHEMA
    ]
    return pa.record_batch(padded, _SCAN_SCHEMA)
