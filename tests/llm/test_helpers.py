from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.llm.arrays import rebatch_by_key
from placemill.llm.corpus import bounded_sample, deduplicate_by_id, stored
from placemill.llm.parcels import Shards, pack, unpack_counts
from placemill.llm.tiles import BOTH, LEFT, RIGHT, replicate_to_tiles
from placemill.llm.words import split_words
from tests.llm.support import documents, table, words_of


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**62))))
def test_packed_counts_round_trip(count_lists):
    values = np.array([value for counts in count_lists for value in counts], np.int64)
    packed = pack(values, np.cumsum([0, *map(len, count_lists)]))
    assert [
        unpack_counts(packed[n : n + 1]).tolist() for n in range(len(count_lists))
    ] == count_lists
    assert unpack_counts(packed).tolist() == values.tolist()


@pytest.mark.parametrize("key_bytes", [4, 6, 8])
def test_packed_keys_preserve_high_bits(key_bytes):
    keys = np.sort(np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64))
    shards = Shards(5, key_bytes)
    truncated_bits = np.uint64(max(64 - 5 - 8 * key_bytes, 0))
    packed = pa.table(shards.parcels(keys))
    unpacked = np.concatenate(
        [shards.keys(packed[n : n + 1])[0] for n in range(len(packed))]
    )
    assert (unpacked == keys >> truncated_bits << truncated_bits).all()


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 aAÉ\0")))
def test_arrow_tokenization_matches_regex(texts):
    words, word_counts = split_words(pa.array(texts, pa.string()))
    assert word_counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.to_pylist() == [word for text in texts for word in words_of(text)]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), min_size=1).map(sorted),
    st.integers(1, 7),
    st.integers(1, 7),
)
def test_rebatching_never_splits_a_key_across_batches(keys, batch_rows, n_rows):
    batches = pa.table({"key": keys}).to_batches(batch_rows)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", n_rows)
    ]
    assert sum(rebatched, []) == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_tiles_cover_cross_label_pairs_once_and_skip_same_label_pairs(spark):
    labels = [1] * 200 + [2] * 30 + [3] * 2 + [None] * 12
    rows = [(7, member, label) for member, label in enumerate(labels)] + [
        (8, 0, 1),
        (8, 1, 1),
    ]
    tiles = defaultdict(lambda: defaultdict(list))
    for row in replicate_to_tiles(
        table(spark, rows, "bucket long, member long, label long"), 8
    ).collect():
        tiles[row.bucket, row.tile][row.side].append(row.member)
    pair_counts = Counter(
        tuple(sorted(pair))
        for sides in tiles.values()
        for pair in (*combinations(sides[BOTH], 2), *product(sides[LEFT], sides[RIGHT]))
    )
    pairs = combinations(range(len(labels)), 2)
    assert pair_counts == Counter(
        (a, b) for a, b in pairs if labels[a] != labels[b] or a >= 230
    )
    assert (
        max(len(side) for sides in tiles.values() for side in sides.values()) <= 3 * 8
    )


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs = documents(spark, ["a", None], [(0, "b"), (0, None), (1, None), (None, "c")])
    deduped_df = deduplicate_by_id(docs, "doc_id", "text")
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (0, "b"),
        (1, None),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 9000, 1, n), "id", 9000, 50).collect()
        for n in (1, 5)
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


def test_materializes_to_checkpoint_dir_without_changing_settings(spark):
    original_settings = spark.conf.getAll
    (path,) = stored(spark.range(5).repartition(1), "step").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path
    assert all(
        spark.conf.get(name) == value for name, value in original_settings.items()
    )
