"""Select documents that resemble a target corpus using importance resampling.

A text's *features* are its unigrams and bigrams, each hashed into a bucket. A bucket's *gain* is
the log ratio of its smoothed probabilities in the target and in the corpus, and a document's
*weight* is the mean gain of its features. Adding Gumbel noise and taking the top scores samples
without replacement (Xie et al., "Data selection for language models via importance resampling",
2023). Logarithms use fixed-point integers scaled by 1000, so results do not depend on partitioning.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    concat,
    conv,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    log,
    row_number,
    sha2,
    substring,
    when,
    xxhash64,
)

from placemill.llm.arrays import (
    Grouping,
    strings_to_buffers,
    sizes_to_offsets,
    ranges,
    slice_batches,
    buffers_to_strings,
)
from placemill.llm.corpus import select_texts, stored
from placemill.llm.crc import crc32_of_slices

N_BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20

# Bounded because the driver collects one count per bucket and every task gets one gain per bucket.
MAX_BUCKETS = 2**20

_LOG_SCALE = 1000
_SLICE_BYTES = 2 * 1024**2
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

Batches = Iterator[pa.RecordBatch]


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    n_buckets: int = N_BUCKETS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each input row.

    Samples ``percent`` percent (rounded down) of the rows with at least ``min_words`` words.
    Sampled rows are ranked from 1 by descending score, then ascending id. Other ranks are null.

    Null text has no features and a weight of 0. Duplicate rows are counted and ranked separately.
    Rows with a null id contribute to the corpus counts, but are neither scored nor sampled. An
    empty target is treated as a uniform distribution over buckets, and an empty corpus yields
    empty output. Other columns are ignored regardless of their names.
    """
    if not (0 <= percent <= 100 and 1 <= n_buckets <= MAX_BUCKETS):
        raise ValueError(
            f"percent must be from 0 to 100, and n_buckets from 1 to {MAX_BUCKETS}"
        )
    hashed = stored(
        _hash_features(select_texts(docs, id_col, text_col), n_buckets),
        "feature-buckets",
    )
    target_texts = select_texts(
        target.select(lit(0).alias("doc_id"), target[text_col].alias("text"))
    )
    gains = _compute_log_ratios(
        _histogram(hashed, n_buckets),
        _histogram(_hash_features(target_texts, n_buckets), n_buckets),
    )
    weighted = hashed.mapInArrow(
        partial(_compute_weights, gains),
        "doc_id long, n_words long, n_features long, weight long",
    )
    scored = weighted.withColumn(
        "score", col("weight") + _gumbel_noise(seed, col("doc_id"))
    )
    ranked = _rank_by_score(stored(scored, "importance-scores"), percent, min_words)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def filter_sampled_documents(
    docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows whose id was sampled by ``importance_resample``, with columns unchanged."""
    sampled_ids = ranked.filter("rank IS NOT NULL").select("doc_id")
    return docs.join(sampled_ids, docs[id_col] == sampled_ids[0], "left_semi")


def feature_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and all feature buckets, interleaving unigrams and bigrams."""
    word_bytes, word_offsets, n_words = _tokenize_words(texts)
    words = pc.dictionary_encode(buffers_to_strings(word_bytes, word_offsets))
    word_ids, (vocab_bytes, offsets) = words.indices.to_numpy(), strings_to_buffers(
        words.dictionary
    )
    vocab_hashes = crc32_of_slices(vocab_bytes, offsets[:-1], np.diff(offsets) - 1)

    bigram_pos = ranges(sizes_to_offsets(n_words)[:-1], np.maximum(n_words - 1, 0))
    bigrams = Grouping(
        word_ids[bigram_pos] * np.int64(len(vocab_hashes)) + word_ids[bigram_pos + 1]
    )
    distinct_pos = bigram_pos[bigrams.examples()]
    starts = word_offsets[distinct_pos]
    bigram_hashes = crc32_of_slices(
        word_bytes, starts, word_offsets[distinct_pos + 2] - starts - 1
    )

    buckets = np.full((len(word_ids), 2), -1, np.int32)
    buckets[:, 0] = (vocab_hashes % n_buckets)[word_ids]
    buckets[bigram_pos, 1] = bigrams.expand(bigram_hashes % n_buckets)
    return n_words, buckets[buckets >= 0].astype(_bucket_dtype(n_buckets))


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated words, their offsets, and each text's word count."""
    data, offsets = strings_to_buffers(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    is_word = _IS_WORD_BYTE[data]
    ends = np.flatnonzero(is_word[:-1] & ~is_word[1:]) + 1
    data[ends], is_word[ends] = ord(" "), True
    word_bytes = data[is_word]
    word_offsets = np.append(0, np.flatnonzero(word_bytes == ord(" ")) + 1)
    return (
        word_bytes,
        word_offsets,
        np.diff(ends.searchsorted(offsets + np.arange(len(offsets)))),
    )


def _bucket_dtype(n_buckets: int) -> np.dtype:
    return np.min_scalar_type(n_buckets - 1)


def _hash_features(texts: DataFrame, n_buckets: int) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and feature ``buckets`` (packed integers) for each text."""

    def hash_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            n_words, buckets = feature_buckets(batch["text"], n_buckets)
            offsets = (
                sizes_to_offsets(np.maximum(2 * n_words - 1, 0)) * buckets.itemsize
            )
            packed = buffers_to_strings(buckets.view(np.uint8), offsets)
            columns = {"doc_id": batch["doc_id"], "n_words": n_words, "buckets": packed}
            yield pa.record_batch(columns)

    return texts.mapInArrow(hash_features, "doc_id long, n_words long, buckets binary")


def _histogram(hashed: DataFrame, n_buckets: int) -> list[int]:
    """Count the features in each bucket. Each task pre-aggregates to at most one row per bucket."""

    def count_buckets(batches: Batches) -> Batches:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches, "buckets", _SLICE_BYTES):
            buckets = strings_to_buffers(batch["buckets"])[0].view(
                _bucket_dtype(n_buckets)
            )
            counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = hashed.select("buckets").mapInArrow(
        count_buckets, "bucket long, count long"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("count").collect())
    return [totals.get(bucket, 0) for bucket in range(n_buckets)]


def _compute_log_ratios(corpus_hist: list[int], target_hist: list[int]) -> np.ndarray:
    corpus_size, target_size = (
        float(sum(hist) + len(hist)) for hist in (corpus_hist, target_hist)
    )
    ratios = (
        (target_count + 1) * corpus_size / ((corpus_count + 1) * target_size)
        for corpus_count, target_count in zip(corpus_hist, target_hist)
    )
    return np.array(
        [math.floor(_LOG_SCALE * math.log(ratio)) for ratio in ratios], np.int32
    )


def _compute_weights(gains: np.ndarray, batches: Batches) -> Batches:
    dtype = _bucket_dtype(len(gains))
    for batch in slice_batches(batches, "buckets", _SLICE_BYTES):
        data, offsets = strings_to_buffers(batch["buckets"])
        offsets = offsets // dtype.itemsize
        n_features = np.diff(offsets)
        totals = np.diff(sizes_to_offsets(gains[data.view(dtype)])[offsets])
        with_counts = batch.drop_columns("buckets").append_column(
            "n_features", n_features
        )
        yield with_counts.append_column("weight", totals // np.maximum(n_features, 1))


def _gumbel_noise(seed: int, doc_id: Column) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_LOG_SCALE * log(-log(uniform)))


def _rank_by_score(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Rank the top candidates by numbering rows within each score and adding cumulative counts.

    Only the per-score counts go through a single partition. The noise spreads even duplicates of
    one text over thousands of scores, and logarithms of 64-bit counts allow little more than
    100,000 distinct scores.
    """
    is_candidate = (col("n_words") >= min_words) & isnotnull("score")
    scored = scored.withColumn("level", when(is_candidate, col("score")))
    desc_window = Window.orderBy(desc("level"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    score_counts = scored.filter(is_candidate).groupBy("level").count()
    score_counts = score_counts.select(
        "level",
        (F.sum("count").over(desc_window) - col("count")).alias("n_above"),
        call_function(
            "div", F.sum("count").over(full_window) * percent, lit(100)
        ).alias("quota"),
    )
    joined = scored.join(
        broadcast(score_counts.filter("n_above < quota")), "level", "left"
    )
    # Rows that cannot be sampled need no rank, so salt them across partitions to avoid skew.
    salt = when(isnull("quota"), xxhash64("doc_id", "n_features", "weight"))
    tie_window = Window.partitionBy("level", salt).orderBy("doc_id", "n_features")
    rank = col("n_above") + row_number().over(tie_window)
    return joined.withColumn("rank", when(rank <= col("quota"), rank))
