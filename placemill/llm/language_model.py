"""A distributed n-gram language model, trained on a whole corpus, that need not fit on one machine.

All n-grams are stored in hash shards, without pruning. To score a block of texts, its n-grams are
looked up in the shards and compiled into the part of the backoff automaton that its texts can
reach, which is then traversed once. Nothing that grows with the corpus is broadcast or collected.

The tokens of a text are its lowercased words (ASCII only) and one end token. A leading start token
is used only as context. Tokens and n-grams are identified by their hashes. Columns other than the
id and the text are ignored, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from placemill.llm.automaton import Automaton, NGrams
from placemill.llm.corpus import select_texts, stored
from placemill.llm.ngram_counts import Corpus, Tokens, exchange_counts
from placemill.llm.parcels import Shards, unpack_counts
from placemill.llm.words import read_blocks
from placemill.operators.dedupe import union_all

ORDER = 3

# Absolute discount, subtracted from each n-gram count to reserve mass for unseen continuations.
DISCOUNT = 0.75

# Score blocks in this many materialised waves, so the full shuffle is never on disk at once.
_N_WAVES = 2

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram ``counts``, one row per order and shard, and the token totals of the training data.

    The counts are independent of ``discount``, so it can be changed without recounting.
    """

    counts: DataFrame
    order: int
    discount: float
    shard_bits: int
    n_tokens: int
    n_distinct: int

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        metadata_cols = [
            lit(value).alias(name)
            for name, value in vars(self).items()
            if name != "counts"
        ]
        self.counts.write.partitionBy("n").parquet(f"{path}/counts", compression="zstd")
        self.counts.sparkSession.range(1).select(metadata_cols).write.parquet(
            f"{path}/totals"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        metadata = spark.read.parquet(f"{path}/totals").first().asDict()
        return cls(spark.read.parquet(f"{path}/counts"), **metadata)


def train(
    docs: DataFrame,
    order: int = ORDER,
    discount: float = DISCOUNT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` across all rows.

    Null texts are treated as empty, and duplicate rows are counted each time. A model trained on
    no rows assigns probability 1 to every text.
    """
    return _fit_model(Corpus.of(select_texts(docs, id_col, text_col)), order, discount)[
        0
    ]


def score(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per input row.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same using only the
    automaton's root: a unigram model with add-0.5 smoothing and one extra entry for all
    out-of-vocabulary tokens. A null text is treated as empty, so only its end token is scored. Rows
    with a null or duplicate id are scored normally, and empty input returns an empty DataFrame.
    """
    corpus = Corpus.of(others=select_texts(docs, id_col, text_col))
    _, replies = exchange_counts(corpus, model.order, model.shard_bits, model.counts)
    return _compute_scores(corpus, replies, model)


def train_and_score(
    docs: DataFrame,
    is_learned: Column,
    order: int = ORDER,
    discount: float = DISCOUNT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[LanguageModel, DataFrame]:
    """``train`` on rows where ``is_learned`` is true and ``score`` all, with half the shuffles."""
    is_learned = is_learned.eqNullSafe(True)
    splits = (
        select_texts(docs.filter(condition), id_col, text_col)
        for condition in (is_learned, ~is_learned)
    )
    corpus = Corpus.of(*splits)
    model, replies = _fit_model(corpus, order, discount)
    return model, _compute_scores(corpus, replies, model)


def _fit_model(
    corpus: Corpus, order: int, discount: float
) -> tuple[LanguageModel, DataFrame]:
    """Fit the model and return it with the count lookup replies for each block of the corpus."""
    if order < 1 or not 0 < discount <= 1:
        raise ValueError("order must be at least 1, and discount above 0 and at most 1")
    shard_bits = Shards.holding(corpus.n_tokens).bits
    counts, replies = exchange_counts(corpus, order, shard_bits)
    n_keys, total = counts.filter("n = 1").agg(F.sum("n_keys"), F.sum("total")).first()
    # Exclude the start token, which is counted once per text but only used as context.
    n_tokens = (total or 0) - corpus.n_learned_texts
    n_distinct = (n_keys or 1) - 1
    return (
        LanguageModel(counts, order, discount, shard_bits, n_tokens, n_distinct),
        replies,
    )


def _compute_scores(
    corpus: Corpus, replies: DataFrame, model: LanguageModel
) -> DataFrame:
    model = replace(model, counts=None)

    def score_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        ((_, doc_ids, words),) = read_blocks([block])
        tokens = Tokens(words)
        counts, followers = _unpack_replies(block_replies, 1)
        unigram_probs = (counts + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1))
        higher_orders = list(
            _known_ngrams(tokens, counts > 0, block_replies, model.order)
        )
        automaton = Automaton.compile(
            unigram_probs, counts, followers, higher_orders, model.discount
        )

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[tokens.starts] = 0
            return np.add.reduceat(values, tokens.starts)

        return pa.table(
            {
                "doc_id": doc_ids,
                "n_tokens": words.sizes + 1,
                "n_known": sum_per_text(np.minimum(counts, 1)[tokens.numbers]),
                "base_score": sum_per_text(np.log10(unigram_probs)[tokens.numbers]),
                "score": sum_per_text(automaton.traverse(tokens.numbers)),
            }
        )

    wave_scores = []
    for wave in range(_N_WAVES):
        is_in_wave = pmod(xxhash64("block"), _N_WAVES) == wave
        cogrouped = corpus.beside(replies, is_in_wave, share=1 / _N_WAVES)
        wave_scores.append(
            stored(cogrouped.applyInArrow(score_block, _SCORES_SCHEMA), "scores")
        )
    return union_all(wave_scores)


def _unpack_replies(replies: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts and follower counts of a block's distinct n-grams, sorted by hash."""
    ngram_replies = replies.filter(pc.equal(replies["n"], n)).sort_by("shard")
    return unpack_counts(ngram_replies["counts"]), unpack_counts(
        ngram_replies["followers"]
    )


def _known_ngrams(
    tokens: Tokens, is_known: np.ndarray, replies: pa.Table, order: int
) -> Iterator[NGrams]:
    # For each position, the id of the known (n-1)-gram that starts there, or -1.
    lower_ids = np.where(is_known[tokens.numbers], tokens.numbers, -1)
    for n in range(2, order + 1):
        (positions, grouping), (counts, followers) = tokens.ngrams(n), _unpack_replies(
            replies, n
        )
        # Number the states in text order for memory locality during traversal.
        known_indices = np.flatnonzero(counts)
        occurrences, known_indices = np.divmod(
            np.sort(grouping.examples()[known_indices] << 32 | known_indices), 2**32
        )
        starts = positions[occurrences]
        # A known n-gram can only have an unknown prefix or suffix after a hash collision.
        is_valid = (lower_ids[starts] >= 0) & (lower_ids[starts + 1] >= 0)
        known_indices = known_indices[is_valid]
        starts = starts[is_valid]
        last_tokens = tokens.numbers[starts + n - 1]
        yield NGrams(
            lower_ids[starts],
            lower_ids[starts + 1],
            last_tokens,
            counts[known_indices],
            followers[known_indices],
        )
        if n < order:
            ngram_ids = np.full(len(counts), -1)
            ngram_ids[known_indices] = np.arange(len(known_indices))
            lower_ids = np.full(len(lower_ids), -1)
            lower_ids[positions] = grouping.expand(ngram_ids)
