"""Grade text quality with an ordinal regression model trained on rated examples."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    xxhash64,
)

from placemill.llm.arrays import (
    strings_to_buffers,
    distinct,
    split_ranges_by_size,
    parent_indices,
    buffers_to_strings,
)
from placemill.llm.corpus import select_texts, bounded_sample, stored
from placemill.llm.ordinal import SparseMatrix, fit_ordinal, tail_probabilities
from placemill.llm.words import hash_strings, split_words

MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 48 * 1024**2

_WORD_SLOTS = 2**18
_NO_SLOT = -1
_BYTE_SLOTS = 256
_N_FEATURES = _WORD_SLOTS + _BYTE_SLOTS + 1
_BATCH_BYTES = 2 * 1024**2

# Punctuation is stripped from words, so "trash," and "trash" map to the same feature.
_PUNCTUATION = b".,;:!?\"'()"
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))

# Word prefixes (stems) are also features, so the model generalizes across inflected forms.
_STEM_LENGTHS = (3, 5, 7)


@dataclass(frozen=True)
class QualityModel:
    """The grades in ascending order, a threshold for each but the first, and 2 MB of weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def assess(self, text: Column, min_grade: float) -> Column:
        """Return a struct of ``expected_grade`` and ``tail_probability``, P(grade >= min_grade).

        Null text is treated as empty. A model trained on no ratings has no basis for rejecting a
        text, so it returns a null expected grade and a probability of 1.
        """
        if not len(self.grades):
            return expr(
                "named_struct('expected_grade', double(NULL), 'tail_probability', 1D)"
            )

        @arrow_udf("expected_grade double, tail_probability double")
        def assess_texts(texts: pa.Array) -> pa.Array:
            scores = np.concatenate(
                [batch.times(self.weights) for batch in _iter_feature_batches(texts)]
            )
            tail_probs = tail_probabilities(
                scores, np.array([-np.inf, *self.thresholds, np.inf])
            )
            expected_grades = -np.diff(tail_probs) @ self.grades
            columns = [
                expected_grades,
                tail_probs[:, self.grades.searchsorted(min_grade)],
            ]
            return pa.StructArray.from_arrays(
                columns, ["expected_grade", "tail_probability"]
            )

        return assess_texts(coalesce(text, lit("")))


def fit(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    penalty: float = 0.002,
    id_col: str = "doc_id",
    text_col: str = "text",
    grade_col: str = "grade",
) -> QualityModel:
    """Fit a model on the documents that ``ratings`` labels with one of a few ordinal grades.

    Training runs in a single task on a deterministic random sample of the rated documents, capped
    at ``max_examples`` untruncated texts and ``max_example_bytes`` in total. Ratings with a null id
    or grade, or with no matching document, are ignored. Each distinct grade of a document is one
    training example.
    """
    examples = _sample_training_examples(
        docs.select(id_col, text_col).toDF("doc_id", "text"),
        ratings.select(id_col, grade_col).toDF("doc_id", "grade").dropna().distinct(),
        max_examples,
        max_example_bytes,
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample := list(batches):
            model = _fit_model(pa.Table.from_batches(sample), penalty)
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in vars(model).items()}
            )

    schema = "grades binary, thresholds binary, weights binary"
    (fields,) = examples.coalesce(1).mapInArrow(fit_partition, schema).collect() or [
        (b"",) * 3
    ]
    return QualityModel(*map(np.frombuffer, fields))


def grade(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the ``assess`` fields and ``kept`` for each row, without a shuffle.

    Rows with a null or duplicate id are graded normally. Empty input gives empty output, and other
    columns are ignored, whatever their names.
    """
    texts = select_texts(docs, id_col, text_col)
    predictions = texts.select(
        "doc_id", model.assess(texts["text"], min_grade).alias("verdict")
    )
    meets_threshold = col("verdict.tail_probability") >= min_probability
    return predictions.select("doc_id", "verdict.*", meets_threshold.alias("kept"))


def select(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Filter to the rows that ``grade`` marks as ``kept``, preserving all columns."""
    prediction = model.assess(docs[text_col], min_grade)
    return docs.filter(prediction["tail_probability"] >= min_probability)


def _sample_training_examples(
    docs: DataFrame, ratings: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample rated documents by id first, so only the sampled texts leave the scan stage."""
    ratings = stored(ratings.join(docs, "doc_id", "left_semi"), "ratings")
    sampled_ratings = bounded_sample(ratings, "doc_id", ratings.count(), max_rows)
    examples = select_texts(docs).join(broadcast(sampled_ratings), "doc_id")
    examples = stored(
        examples.filter(octet_length("text") <= max_bytes).distinct(), "rated-texts"
    )
    window = Window.orderBy(xxhash64("doc_id"), "doc_id", "grade", "text")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_rows = count("*").over(running_window)
    n_bytes = F.sum(octet_length("text")).over(running_window)
    within_limits = (n_rows <= max_rows) & (n_bytes <= max_bytes)
    return (
        examples.withColumn("fits", within_limits)
        .filter("fits")
        .select("grade", "text")
    )


def _fit_model(examples: pa.Table, penalty: float) -> QualityModel:
    grades, ranks = np.unique(
        examples["grade"].to_numpy().astype(float), return_inverse=True
    )
    weights = np.zeros(_N_FEATURES)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), weights)

    batches = [
        batch
        for chunk in examples["text"].chunks
        for batch in _iter_feature_batches(chunk)
    ]
    scales = _compute_feature_scales(batches, ranks)
    active_features = np.flatnonzero(scales)
    column_map = np.cumsum(scales > 0, dtype=np.int32) - 1
    for i, batch in enumerate(batches):
        rows, columns, values = (
            field[scales[batch.columns] > 0] for field in batch[:3]
        )
        batches[i] = SparseMatrix(
            rows, column_map[columns], values * scales[columns], batch.n_rows
        )
    coefficients, thresholds = fit_ordinal(
        batches, len(active_features), ranks, penalty
    )
    weights[active_features] = coefficients * scales[active_features]
    return QualityModel(grades, thresholds, weights)


def _iter_feature_batches(texts: pa.Array) -> Iterator[SparseMatrix]:
    sizes = pc.binary_length(texts).to_numpy() + _BYTE_SLOTS
    return (
        _extract_features(texts[start:stop])
        for start, stop in split_ranges_by_size(sizes, _BATCH_BYTES)
    )


def _extract_features(texts: pa.Array) -> SparseMatrix:
    """Extract length-normalized hashed words and stems, byte frequencies and word repetition ratio.

    A word counts once, and a stem once per distinct word form in the text: a single form may be
    noise, while several indicate a topic.
    """
    data, offsets = strings_to_buffers(texts)
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    words, n_words = split_words(buffers_to_strings(cleaned, offsets).view(pa.string()))

    row_word_pairs = distinct(parent_indices(n_words) << 32 | words.indices.to_numpy())
    word_rows = row_word_pairs >> 32
    word_indices = row_word_pairs & 0xFFFFFFFF
    n_repeated = n_words - np.bincount(word_rows, minlength=len(texts))
    slots = _hash_to_slots(words.dictionary)[:, word_indices]
    cells, n_forms = np.unique(
        (word_rows << 32 | slots)[slots != _NO_SLOT], return_counts=True
    )
    word_rows, slots = cells >> 32, cells & 0xFFFFFFFF
    word_values = n_forms / np.sqrt(np.bincount(word_rows)[word_rows])

    n_bytes = np.diff(offsets)
    cells = np.repeat(np.arange(len(texts)) * _BYTE_SLOTS, n_bytes) + data
    byte_counts = np.bincount(cells, minlength=len(texts) * _BYTE_SLOTS).reshape(
        -1, _BYTE_SLOTS
    )
    ratios = np.column_stack(
        [
            np.sqrt(byte_counts / np.maximum(n_bytes, 1)[:, None]),
            (n_repeated / np.maximum(n_words, 1)) ** 2,
        ]
    )
    ratio_rows, ratio_columns = np.nonzero(ratios)
    return SparseMatrix(
        np.concatenate([word_rows, ratio_rows], dtype=np.int32),
        np.concatenate([slots, _WORD_SLOTS + ratio_columns], dtype=np.int32),
        np.concatenate([word_values, ratios[ratios > 0]], dtype=np.float32),
        len(texts),
    )


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Hash words to feature slots: one row for whole words, and one per stem length.

    Only words longer than a stem length have that stem. Stems and words use different bits of the
    hash, so a benign word isn't confused with an identically spelled stem.
    """
    rows = [hash_strings(words).view(np.int64) % _WORD_SLOTS]
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(pc.utf8_slice_codeunits(words, 0, length))
        slots = (hash_strings(stems.dictionary).view(np.int64) >> 32) % _WORD_SLOTS
        has_stem = lengths.to_numpy() > length
        rows.append(np.where(has_stem, slots[stems.indices.to_numpy()], _NO_SLOT))
    return np.stack(rows)


def _compute_feature_scales(
    batches: list[SparseMatrix], ranks: np.ndarray
) -> np.ndarray:
    """Compute per-feature scales that let predictive words get large weights from few examples.

    A word's scale is the log ratio of its frequency in one grade versus the rest (Wang and Manning
    2012), minus two standard errors, squared. Words with no significant link to the grade get 0.
    """
    counts = np.zeros((ranks.max() + 1, _N_FEATURES), np.int32)
    for batch, batch_ranks in zip(
        batches, np.split(ranks, np.cumsum([batch.n_rows for batch in batches]))
    ):
        np.add.at(
            counts.ravel(),
            batch_ranks[batch.rows] * _N_FEATURES + batch.columns,
            np.int32(1),
        )
    totals = counts.sum(axis=0)
    scales = np.zeros(_N_FEATURES)
    for class_counts, class_size in zip(counts, np.bincount(ranks)):
        prior = class_size / len(ranks)
        class_counts, rest_counts = (
            class_counts + prior,
            totals - class_counts + 1 - prior,
        )
        log_ratio = np.abs(
            np.log(class_counts / prior) - np.log(rest_counts / (1 - prior))
        )
        scales = np.maximum(
            scales, log_ratio - 2 * np.sqrt(1 / class_counts + 1 / rest_counts)
        )
    scales[_WORD_SLOTS:] = 1
    return (scales**2).astype(np.float32)
