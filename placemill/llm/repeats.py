"""Exact detection and removal of long repeated substrings using sharded suffix arrays.

A *window* is ``min_length`` consecutive UTF-8 bytes of one text. Its *anchor* (a minimizer) is the
minimum hash of its substrings of a third of that length, so identical windows have the same anchor
regardless of position. Consecutive windows with the same anchor form a *segment*. Segments whose
anchor occurs only once cannot contain a repeat, so their bytes are never shuffled. The rest are
partitioned by anchor, and each task searches a bounded number of them at a time for maximal repeats
using a suffix array.

An anchor inside boilerplate may be *skewed*, with more segments than one task should hold. Its
distinct segments are then processed recursively as separate texts, with the whole window as the
anchor. Any remaining skew comes from copies of a single window, which are deduplicated. The scan
therefore finds every repeat, and results do not depend on ``max_segments``.

Null text is treated as empty, matches never cross document boundaries, and empty input produces
empty output. IDs are handled as in ``corpus.deduplicate_by_id``. Other columns are ignored,
regardless of their names.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from placemill.llm.arrays import (
    Grouping,
    strings_to_buffers,
    parent_indices,
    ranges,
    run_starts,
    slice_batches,
    rebatch_by_key,
)
from placemill.llm.corpus import select_texts_with_unique_ids, stored
from placemill.llm.interval_tree import DIGEST_BYTES, left_diverse_groups
from placemill.llm.suffix_array import LEFT_DIVERSE, find_maximal_repeats, window_hashes
from placemill.operators.dedupe import union_all
from placemill.operators.joins import lookup

MIN_LENGTH = 200

# Maximum number of segments per anchor in a single suffix array.
MAX_SEGMENTS = 10_000

# Hashing this many windows at a time keeps the arrays in the CPU cache.
_HASH_STEP = 32 * 1024
_SLICE_BYTES = 4 * 1024**2
_SEGMENTS_PER_SCAN = 1000

Batches = Iterator[pa.RecordBatch]


def repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_segments: int = MAX_SEGMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each repeat occurrence as ``group_id``, ``doc_id``, byte ``start`` and ``length``.

    A group contains all occurrences of one byte sequence in the corpus. Groups are maximal across
    the corpus: their occurrences cannot all be extended by the same byte on either side. If a
    subset of the occurrences shares a longer match, that subset forms an additional group.
    """
    texts = select_texts_with_unique_ids(docs, id_col, text_col)
    spans = _repeated_spans(texts, min_length, max_segments)
    starts = _group_starts(texts, spans, min_length)
    # A repeat never extends past the run of repeated bytes in which it starts.
    runs = _merge_spans(spans).selectExpr("doc_id", "end AS ends")
    size = array_min(F.filter("ends", lambda end: end > col("start"))) - col("start")
    suffixes = _with_bytes(
        texts, starts.join(runs, "doc_id").withColumn("size", size), "before"
    )
    suffixes = stored(
        suffixes.withColumn("leaf", monotonically_increasing_id()), "suffixes"
    )
    groups = left_diverse_groups(suffixes, min_length, max_segments)
    return groups.join(suffixes, "leaf").select("group_id", "doc_id", "start", "length")


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_segments: int = MAX_SEGMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove all bytes covered by a repeat, including its first occurrence.

    Returns one row per document: ``doc_id``, ``n_bytes``, the merged ``removed`` spans as ``start``
    and ``end`` byte offsets, and the remaining content in ``kept``. The ``kept`` column is binary
    because a removal may split a multi-byte character.
    """
    texts = select_texts_with_unique_ids(docs, id_col, text_col)
    spans = _repeated_spans(texts, min_length, max_segments)
    # Use a sort-merge join because both sides grow with the corpus.
    cleaned = texts.join(
        _merge_spans(spans).hint("merge"), "doc_id", "left"
    ).mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, start array<long>, end array<long>, kept binary",
    )
    return cleaned.select(
        "doc_id", "n_bytes", arrays_zip("start", "end").alias("removed"), "kept"
    )


def _repeated_spans(
    texts: DataFrame, min_length: int, max_segments: int, level: int = 0
) -> DataFrame:
    """Return the span of each segment's repeats (``start``, ``end``) and their ``last_start``."""
    if min_length < 1 or max_segments < 1:
        raise ValueError("min_length and max_segments must be at least 1")
    anchor_length = min_length if level else min_length // 3 + 1
    # By the third recursion level each window has at most two representatives, so no skew remains.
    limit = max_segments if level < 2 else None
    non_skewed, skewed = _find_shared_segments(texts, min_length, anchor_length, limit)
    spans = non_skewed.mapInArrow(
        partial(_scan_covered_spans, min_length),
        "doc_id long, start long, end long, last_start long",
    )
    if skewed is None:
        return stored(spans, "repeated-spans")

    # Materialize the skewed and non-skewed branches together so the texts are shuffled only once.
    skewed = skewed.drop("anchor").withColumn("segment", _digest(col("bytes")))
    combined = stored(union_all([spans, skewed]), "repeated-spans")
    spans = combined.filter("segment IS NULL").select(spans.columns)
    skewed = combined.filter("segment IS NOT NULL").select(skewed.columns)
    distinct = skewed.groupBy("segment", col("bytes").alias("text")).count()
    distinct = stored(
        distinct.withColumn("id", monotonically_increasing_id()), "distinct-bytes"
    )
    # Two copies of a segment are enough to represent any number of duplicates.
    id_expr = "explode(IF(count > 1, array(id, ~id), array(id))) AS doc_id"
    representatives = distinct.selectExpr(id_expr, "text")
    relative_spans = _repeated_spans(
        representatives, min_length, max_segments, level + 1
    )
    relative_spans = relative_spans.groupBy(col("doc_id").alias("id")).agg(
        F.min("start").alias("low"),
        F.max("end").alias("high"),
        F.max("last_start").alias("last"),
    )
    joined = lookup(
        skewed,
        relative_spans.join(distinct.select("id", "segment"), "id"),
        "segment",
        "inner",
    )
    return spans.union(
        joined.selectExpr("doc_id", "start + low", "start + high", "start + last")
    )


def _group_starts(texts: DataFrame, spans: DataFrame, min_length: int) -> DataFrame:
    """Find windows that begin a maximal repeat: ``doc_id``, ``start`` and the byte ``before``.

    The scan cannot see the byte preceding a segment, so it also reports repeats that begin earlier.
    """
    windows = spans.select(
        "doc_id", explode(sequence("start", "last_start")).alias("at")
    )
    lookbehind = least("at", lit(1))
    windows = windows.withColumns(
        {"start": col("at") - lookbehind, "size": lookbehind + min_length}
    )
    first_byte = conv(F.hex(substring("bytes", 1, 1)), 16, 10).cast("long")
    windows = _with_bytes(texts, windows, "at").select(
        "doc_id",
        col("at").alias("start"),
        when(col("at") > 0, first_byte).otherwise(LEFT_DIVERSE).alias("before"),
        _digest(substring("bytes", -min_length, min_length)).alias("window"),
    )
    windows = stored(windows, "repeated-windows")
    is_left_diverse = (F.min("before") != F.max("before")) | (
        F.min("before") == LEFT_DIVERSE
    )
    flagged = windows.groupBy("window").agg(
        (is_left_diverse & (count("*") > 1)).alias("starts_group")
    )
    return lookup(windows, flagged.filter("starts_group"), "window", "left_semi")


def _with_bytes(texts: DataFrame, byte_ranges: DataFrame, tag_col: str) -> DataFrame:
    """Read ``bytes`` for each (``doc_id``, ``start``, ``size``), keeping the numeric ``tag_col``."""
    segments = collect_list(struct(tag_col, "start", "size")).alias("segments")
    extracted = texts.join(
        byte_ranges.groupBy("doc_id").agg(segments), "doc_id"
    ).mapInArrow(_read_segments, "tag long, doc_id long, start long, bytes binary")
    return extracted.withColumnRenamed("tag", tag_col)


def _find_shared_segments(
    texts: DataFrame, min_length: int, anchor_length: int, max_segments: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return segments with a repeated anchor as (non-skewed sorted by anchor, skewed or None)."""
    segments = texts.mapInArrow(
        partial(_locate_segments, min_length, anchor_length),
        "anchor long, doc_id long, start long, size long, votes long",
    )
    # One row per anchor and batch carries the count. The other rows are known to repeat, so salt
    # them to keep a frequent anchor from skewing a partition.
    salt = when(col("votes") == 0, xxhash64("doc_id", "start"))
    anchor_count = F.sum("votes").over(Window.partitionBy("anchor", salt))
    shared = stored(
        segments.withColumn("votes", anchor_count).filter("votes != 1"),
        "shared-segments",
    )

    skewed_anchors = shared.filter(col("votes") > max_segments).select("anchor")
    skewed = None
    if max_segments and not skewed_anchors.isEmpty():
        skewed_anchors = stored(skewed_anchors, "crowded-anchors")
        skewed = _with_bytes(
            texts, shared.join(skewed_anchors, "anchor", "left_semi"), "anchor"
        )
        shared = shared.join(skewed_anchors, "anchor", "left_anti")
    non_skewed = _with_bytes(texts, shared, "anchor")
    return non_skewed.repartition("anchor").sortWithinPartitions("anchor"), skewed


def _locate_segments(min_length: int, anchor_length: int, batches: Batches) -> Batches:
    hashes_per_window = min_length - anchor_length + 1
    for batch in batches:
        data, offsets = strings_to_buffers(batch["text"])
        if len(data) < min_length:
            continue
        boundaries, anchors, recurs = _anchor_runs(
            data, anchor_length, hashes_per_window
        )
        starts = np.union1d(boundaries, offsets[offsets < len(data)])
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - min_length + 1
        )
        # Split runs longer than `hashes_per_window` windows, which only occur in periodic text.
        n_splits = (
            np.maximum(ends - starts + hashes_per_window - 1, 0) // hashes_per_window
        )
        parents = parent_indices(n_splits)
        starts = starts[parents] + hashes_per_window * ranges(0, n_splits)
        ends = ends[parents]
        rows = rows[parents]
        runs = np.searchsorted(boundaries, starts, "right") - 1
        # Count a segment twice if its anchor recurs within it, as it may contain an internal repeat.
        by_anchor = Grouping(anchors[runs])
        counts = np.zeros(len(runs), np.int64)
        counts[by_anchor.examples()] = (
            by_anchor.sizes + recurs[runs[by_anchor.examples()]]
        )
        yield pa.record_batch(
            {
                "anchor": anchors[runs].view(np.int64),
                "doc_id": batch["doc_id"].take(rows),
                "start": starts - offsets[rows],
                "size": np.minimum(ends - starts, hashes_per_window) + min_length - 1,
                "votes": counts,
            }
        )


def _anchor_runs(
    data: np.ndarray, anchor_length: int, hashes_per_window: int
) -> tuple[np.ndarray, ...]:
    """Return each same-anchor run's start, its anchor, and whether the anchor recurs within it."""
    overlap = anchor_length + hashes_per_window - 2
    chunks = []
    for offset in range(0, len(data) - overlap, _HASH_STEP):
        # Chunks overlap by one window so that every window is compared with its predecessor.
        hashes = window_hashes(
            data[offset : offset + _HASH_STEP + overlap + 1], anchor_length
        )
        minima, covered = hashes, 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        boundaries = run_starts(minima)
        is_recurrence = np.append(False, hashes[hashes_per_window:] == minima[:-1])
        chunks.append(
            (
                boundaries + offset,
                minima[boundaries],
                np.logical_or.reduceat(is_recurrence, boundaries),
            )
        )
    starts, anchors, recurs = map(np.concatenate, zip(*chunks))
    boundaries = run_starts(anchors)
    return (
        starts[boundaries],
        anchors[boundaries],
        np.logical_or.reduceat(recurs, boundaries),
    )


def _read_segments(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        data, offsets = strings_to_buffers(batch["text"])
        rows = parent_indices(pc.list_value_length(batch["segments"]).to_numpy())
        tags, starts, sizes = batch["segments"].flatten().flatten()
        text, buffer_starts = data.tobytes(), offsets[rows] + starts.to_numpy()
        bounds = zip(
            buffer_starts.tolist(), (buffer_starts + sizes.to_numpy()).tolist()
        )
        yield pa.record_batch(
            {
                "tag": tags,
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "bytes": pa.array(
                    [text[start:end] for start, end in bounds], pa.binary()
                ),
            }
        )


def _scan_covered_spans(min_length: int, batches: Batches) -> Batches:
    """Scan distinct segments for repeats, in batches that never split an anchor.

    A segment is shorter than two windows, so all occurrences within it merge into a single span.
    """
    for segments in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_SCAN):
        encoded = pc.dictionary_encode(segments["bytes"].combine_chunks())
        string_ids = encoded.indices.to_numpy()
        starts = segments["start"].to_numpy()
        min_start = np.full(len(encoded.dictionary), 2 * min_length)
        max_end = np.zeros_like(min_start)
        max_start = np.zeros_like(min_start)
        has_duplicates = np.bincount(string_ids) > 1
        for occurrences in find_maximal_repeats(
            *strings_to_buffers(encoded.dictionary), has_duplicates, min_length
        ):
            np.minimum.at(min_start, occurrences.string, occurrences.offset)
            np.maximum.at(
                max_end, occurrences.string, occurrences.offset + occurrences.length
            )
            np.maximum.at(max_start, occurrences.string, occurrences.offset)
        spans = {
            "doc_id": segments["doc_id"].to_numpy(),
            "start": starts + min_start[string_ids],
            "end": starts + max_end[string_ids],
            "last_start": starts + max_start[string_ids],
        }
        yield pa.record_batch(spans).filter(max_end[string_ids] > 0)


def _digest(value: Column) -> Column:
    return substring(unhex(sha2(value, 256)), 1, DIGEST_BYTES)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``start`` and ``end`` arrays.

    With starts and ends sorted independently, a gap occurs exactly where a start exceeds the
    previous end.
    """
    starts, ends = col("starts"), col("ends")
    bounds = [
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    ]
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    by_document = spans.groupBy("doc_id").agg(*bounds)
    return by_document.select(
        "doc_id", merged_starts.alias("start"), merged_ends.alias("end")
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = batch["text"].cast(pa.binary())
        starts, ends = batch["start"].fill_null([]), batch["end"].fill_null([])
        cleaned_texts = [
            b"".join(text[a:b] for a, b in zip([0, *end], [*start, len(text)]))
            for text, start, end in zip(
                texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "start": starts,
                "end": ends,
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
