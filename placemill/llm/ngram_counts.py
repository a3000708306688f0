"""Count the n-grams of a corpus in hash shards, and look up the global counts for each block.

There is one exchange per order, highest first. Each block sends each shard a message with its
distinct n-grams, plus their counts if it is a training block. The shard sums the counts and then
replies to each message with the totals, so training and scoring share a shuffle.

Smoothing also needs the number of distinct *followers* of each context. The shard marks one block
as the first to contain each n-gram. That block counts it towards the n-gram's context and sends the
sums with the next lower order. No shard ever collects all continuations of a frequent word.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from placemill.llm.arrays import (
    HashGrouping,
    combine_hashes,
    compress_integers,
    decompress_integers,
    sizes_to_offsets,
    ranges,
    run_starts,
)
from placemill.llm.corpus import stored
from placemill.llm.parcels import Shards, answers, pack, message_schema, unpack_counts
from placemill.llm.words import TokenizedTexts, read_blocks, word_blocks
from placemill.operators.dedupe import union_all

# Words never contain spaces, so they cannot be confused with the start and end tokens.
_BOUNDARY_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(token) for token in (b" start", b" end")], np.uint64
)

# At this key width, a higher-order n-gram collides within its shard with probability below 1e-8.
_NGRAM_KEY_BYTES = 6

# Target number of shards or blocks per task, until the task count reaches _MAX_TASKS.
_GROUPS_PER_TASK = 3
_MAX_TASKS = 2**17

# A shard streams its messages in two phases, so it never has to hold them all in memory.
_ADD, _ANSWER = 0, 1

# A row with a block id is a reply to that block. A row without one holds all n-grams of the shard.
_RESPONSE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("block", "shard", "n_keys", "total")]
    + [(name, pa.binary()) for name in ("key_steps", "counts", "followers", "firsts")]
)
_RESPONSE_DDL = """block long, shard long, n_keys long, total long, key_steps binary, counts binary,
    followers binary, firsts binary"""

Batches = Iterator[pa.RecordBatch]


class Corpus(NamedTuple):
    """Materialised blocks of tokenized text. Blocks with an odd id are training data."""

    blocks: DataFrame
    n_blocks: int
    n_tokens: int
    n_learned_texts: int

    @classmethod
    def of(
        cls, training: DataFrame | None = None, others: DataFrame | None = None
    ) -> "Corpus":
        """Build a corpus from DataFrames of ``doc_id`` and ``text``, tokenizing each once."""
        blocks = union_all(
            [
                word_blocks(texts).withColumn("block", 2 * col("block") + is_training)
                for is_training, texts in enumerate([others, training])
                if texts is not None
            ]
        )
        totals = blocks.selectExpr(
            "count(*)", "sum(n_words + size(doc_ids))", "sum(block % 2 * size(doc_ids))"
        )
        return cls(blocks, *(total or 0 for total in totals.first()))

    def beside(
        self, replies: DataFrame, condition: Column, share: float = 1
    ) -> PandasCogroupedOps:
        """Cogroup the blocks matching ``condition`` (about ``share`` of all) with their replies."""
        grouped_blocks, grouped_replies = (
            _repartition_by_key(
                df.where(condition), "block", int(share * self.n_blocks)
            ).groupBy("block")
            for df in (self.blocks, replies)
        )
        return grouped_blocks.cogroup(grouped_replies)


class Exchange(NamedTuple):
    """The ``counts`` by order ``n`` and shard, and the ``replies`` by order, shard and block."""

    counts: DataFrame
    replies: DataFrame


class Tokens:
    """A block's texts as one flat token sequence, with start and end tokens around each text."""

    def __init__(self, words: TokenizedTexts):
        vocabulary = HashGrouping(np.concatenate([words.hashes, _BOUNDARY_HASHES]))
        self.hashes = vocabulary.keys
        self.sizes = words.sizes + 2
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        token_ids = vocabulary.expand(np.arange(len(vocabulary.keys)))
        self.numbers = np.full(self.sizes.sum(), token_ids[-1])
        self.numbers[self.starts] = token_ids[-2]
        self.numbers[ranges(self.starts + 1, words.sizes)] = token_ids[words.numbers]

    def ngrams(self, n: int) -> tuple[np.ndarray, HashGrouping]:
        """Return the start position of each n-gram and a grouping of their hashes, for n >= 2."""
        hashes = tokens = self.hashes[self.numbers]
        for length in range(1, n):
            hashes = combine_hashes(hashes[:-1], tokens[length:])
        positions = ranges(self.starts, np.maximum(self.sizes - n + 1, 0))
        return positions, HashGrouping(hashes[positions])

    def counts(
        self, n: int, at: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and their counts, overall or ``at`` given starts."""
        if n == 1:
            token_ids = self.numbers if at is None else self.numbers[at]
            return self.hashes, np.bincount(token_ids, minlength=len(self.hashes))
        positions, grouping = self.ngrams(n)
        if at is None:
            return grouping.keys, grouping.sizes
        is_counted = np.zeros(len(self.numbers), bool)
        is_counted[at] = True
        running_counts = sizes_to_offsets(is_counted[positions].take(grouping.order))
        return grouping.keys, np.diff(
            running_counts[grouping.starts], append=running_counts[-1]
        )


def exchange_counts(
    corpus: Corpus, order: int, shard_bits: int, known_counts: DataFrame | None = None
) -> Exchange:
    """Count n-grams in the training blocks, or use ``known_counts``, and reply to every block."""
    # If the corpus is larger than the model, replicate each shard to spread the lookups.
    n_replicas = 2 ** max(Shards.holding(corpus.n_tokens).bits - shard_bits, 0)
    is_training, results = col("block") % 2 == 1, []
    for n in range(order, 0, -1):
        shards = Shards(shard_bits, _NGRAM_KEY_BYTES) if n > 1 else Shards(shard_bits)
        schema = message_schema("keys", "counts", "followers")
        messages = [
            corpus.blocks.mapInArrow(partial(_build_block_messages, shards, n), schema)
        ]
        if known_counts is not None:
            ngram_counts = known_counts.where(col("n") == n)
            messages.append(
                ngram_counts.mapInArrow(
                    partial(_build_known_count_messages, shards), schema
                )
            )
        elif results:
            cogrouped = corpus.beside(
                results[-1].select("block", "shard", "firsts"), is_training
            )
            followers = cogrouped.applyInArrow(
                _make_follower_counter(shards, n), message_schema("followers")
            )
            messages.append(stored(followers, f"{n}-gram-followers", "zstd"))
        sorted_messages = _order_for_serving(
            union_all(messages), 2**shard_bits, n_replicas
        )
        responses = sorted_messages.mapInArrow(
            partial(_serve_lookups, shards, known_counts is None), _RESPONSE_DDL
        )
        results.append(stored(responses, f"{n}-grams", "zstd").withColumn("n", lit(n)))
    responses = union_all(results)
    common_cols = ["n", "shard", "counts", "followers"]
    return Exchange(
        responses.where("block IS NULL").select(
            *common_cols, "key_steps", "n_keys", "total"
        ),
        responses.where("block IS NOT NULL").select(*common_cols, "block"),
    )


def _repartition_by_key(df: DataFrame, key: str, n_groups: int) -> DataFrame:
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_groups // _GROUPS_PER_TASK, 2 * n_cores)
    return df.repartition(min(n_tasks, n_groups + 1, _MAX_TASKS), key)


def _order_for_serving(
    messages: DataFrame, n_shards: int, n_replicas: int
) -> DataFrame:
    """Partition messages by shard replica (``server``) and sort counts before lookup requests."""
    is_request = isnotnull("block")
    payload_cols = ["keys", "counts", "followers"]
    assigned_replica = array(pmod(F.hash("block"), n_replicas))
    replicas = when(is_request, assigned_replica).otherwise(
        sequence(lit(0), lit(n_replicas - 1))
    )
    routed = messages.withColumn("server", explode(replicas))
    routed = routed.withColumn("server", col("server") * n_shards + col("shard"))
    phases = array(when(isnotnull("counts"), _ADD), when(is_request, _ANSWER))
    return (
        _repartition_by_key(routed, "server", n_shards * n_replicas)
        .groupBy("server", "shard", "block")
        .agg(*(any_value(name, True).alias(name) for name in payload_cols))
        .withColumn("turn", explode(array_compact(phases)))
        .sortWithinPartitions("server", "turn")
    )


def _build_block_messages(shards: Shards, n: int, batches: Batches) -> Batches:
    for block_id, _, words in read_blocks(batches):
        keys, counts = Tokens(words).counts(n)
        messages = shards.parcels(
            keys, block_id, **({"counts": counts} if block_id % 2 else {})
        )
        yield _select_with_null_padding(
            messages, ["block", "shard", "keys", "counts", "followers"]
        )


def _build_known_count_messages(shards: Shards, batches: Batches) -> Batches:
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
            keys = (
                decompress_integers(row["key_steps"][0].as_py())
                .view(np.uint64)
                .cumsum()
            )
            payload = {
                name: unpack_counts(row[name]) for name in ("counts", "followers")
            }
            message = shards.parcels(keys, **payload)
            yield _select_with_null_padding(
                message.drop_columns("block"), message.schema.names
            )


def _make_follower_counter(shards: Shards, n: int):
    def count_followers(block: pa.Table, replies: pa.Table) -> pa.Table:
        ((block_id, _, words),) = read_blocks([block])
        tokens = Tokens(words)
        is_first = unpack_counts(replies.sort_by("shard")["firsts"]) > 0
        positions, higher_ngrams = tokens.ngrams(n + 1)
        keys, followers = tokens.counts(
            n, at=positions[higher_ngrams.examples()[is_first]]
        )
        return pa.table(
            shards.parcels(keys, block_id, followers=followers).drop_columns("keys")
        )

    return count_followers


def _serve_lookups(shards: Shards, keeps_totals: bool, batches: Batches) -> Batches:
    def split_into_runs() -> Batches:
        for batch in batches:
            starts = run_starts(
                2 * batch["server"].to_numpy() + batch["turn"].to_numpy()
            )
            yield from (
                batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
            )

    for (_, shard), runs in groupby(
        split_into_runs(), lambda run: (run["server"][0], run["shard"][0])
    ):
        shard_counts = _ShardCounts(shards)
        for messages in runs:
            if messages["turn"][0].as_py() == _ADD:
                shard_counts.add(messages)
            else:
                yield _select_with_null_padding(
                    shard_counts.answer(messages), _RESPONSE_SCHEMA.names
                )
        if keeps_totals:
            yield _select_with_null_padding(
                shard_counts.as_row(shard.as_py()), _RESPONSE_SCHEMA.names
            )


class _ShardCounts:
    """Counts of one shard's distinct n-grams. Value arrays have an extra slot for unknown keys."""

    def __init__(self, shards: Shards):
        self.shards = shards
        self.keys = np.zeros(0, np.uint64)
        self.counts = self.followers = np.zeros(1, np.int64)
        self.has_first = np.zeros(1, bool)

    def add(self, messages: pa.RecordBatch) -> None:
        grouping = HashGrouping(
            np.concatenate([self.keys, self.shards.keys(messages)[0]])
        )

        def merge_counts(totals: np.ndarray, packed: pa.Array) -> np.ndarray:
            if packed.null_count:
                return np.zeros(len(grouping.keys) + 1, np.int64)
            values = np.concatenate([totals[:-1], unpack_counts(packed)])
            return np.append(grouping.reduce(np.add, values), 0)

        self.keys, self.has_first = grouping.keys, np.zeros(
            len(grouping.keys) + 1, bool
        )
        self.counts = merge_counts(self.counts, messages["counts"])
        self.followers = merge_counts(self.followers, messages["followers"])

    def answer(self, messages: pa.RecordBatch) -> pa.RecordBatch:
        lookup_keys, offsets = self.shards.keys(messages)
        indices = self.keys.searchsorted(lookup_keys)
        indices[np.append(self.keys, np.uint64(0))[indices] != lookup_keys] = len(
            self.keys
        )

        is_training = np.repeat(
            messages["counts"].is_valid().to_numpy(False), np.diff(offsets)
        )
        candidates = np.flatnonzero(is_training)
        selected = np.full(len(self.counts), -1)
        selected[indices[candidates]] = candidates
        is_first = np.zeros(len(lookup_keys), np.uint8)
        is_first[selected[(selected >= 0) & ~self.has_first]] = 1
        self.has_first |= selected >= 0
        payload = {
            "counts": self.counts[indices],
            "followers": self.followers[indices],
            "firsts": is_first,
        }
        return answers(messages, offsets, **payload).to_batches()[0]

    def as_row(self, shard: int) -> pa.RecordBatch:
        offsets = np.array([0, len(self.keys)])
        return pa.record_batch(
            {
                "shard": [shard],
                "n_keys": [len(self.keys)],
                "total": [self.counts.sum()],
                "key_steps": [
                    compress_integers(np.diff(self.keys, prepend=np.uint64(0)))
                ],
                "counts": pack(self.counts[:-1], offsets),
                "followers": pack(self.followers[:-1], offsets),
            }
        )


def _select_with_null_padding(
    batch: pa.RecordBatch, names: list[str]
) -> pa.RecordBatch:
    """Select the named columns, filling any missing ones with nulls."""

    def get_column(name: str) -> pa.Array:
        is_present = name in batch.schema.names
        return (
            batch[name]
            if is_present
            else pa.nulls(batch.num_rows, _RESPONSE_SCHEMA.field(name).type)
        )

    return pa.record_batch(list(map(get_column, names)), names)
