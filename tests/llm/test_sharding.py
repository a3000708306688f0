import random
import zlib
from collections import Counter, defaultdict

import xxhash
from pyspark.sql.functions import col, octet_length

from placemill.llm import sharding
from placemill.llm.queries import shard_manifest
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents
from tests.support.plans import get_physical_plan
from tests.support.rows import read_table


def loads(sizes, shards):
    totals = Counter()
    for size, shard in zip(sizes, shards):
        totals[shard] += size
    return totals


def shard_skew(totals):
    return (max(totals.values()) - min(totals.values())) * len(totals) / totals.total()


def update(docs_df, slot_map_dir, n_shards):
    columns = col("text"), col("doc_id"), octet_length("text")
    return sharding.update_slot_map(docs_df, *columns, str(slot_map_dir), n_shards)


def reference_hash(*values):
    """Reproduce Spark's multi-column xxhash64, where each hash seeds the next."""
    hashed = 42
    for value in values:
        raw = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        hashed = xxhash.xxh64_intdigest(raw, hashed)
    return hashed


def test_only_hot_key_is_salted_and_shards_match_slot_map(spark, tmp_path):
    hot_key = "the same text"
    n_slots = sharding.N_SLOTS
    candidates = (f"neighbour {n}" for n in range(60_000))
    colliding_keys = [
        t
        for t in candidates
        if reference_hash(t) % n_slots == reference_hash(hot_key) % n_slots
    ]
    texts = [
        *[hot_key] * 3000,
        *colliding_keys * 2,
        *(f"text {n}" for n in range(6000)),
    ]
    docs_df = documents(spark, texts)
    slot_map = update(docs_df, tmp_path, 8)
    assert len(colliding_keys) >= 10 and slot_map == sharding.load_slot_map(
        spark, str(tmp_path)
    )
    sharded_df = docs_df.select("doc_id", slot_map.shard(col("text"), col("doc_id")))
    hashes = (
        reference_hash(*[text, n][: 1 + (text == hot_key)])
        for n, text in enumerate(texts)
    )
    assert sorted(sharded_df.collect()) == list(
        enumerate(slot_map.shards[h % n_slots] for h in hashes)
    )


def test_empty_input_returns_empty_manifest(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert shard_manifest(spark, str(tmp_path)).count() == 0


def test_rebalance_keeps_data_movement_near_minimum():
    rng = random.Random(0)
    sizes = [rng.randrange(1000) for _ in range(4096)]
    old_shards = sharding.rebalance(sizes, 24, None)
    for n_shards, min_moved_fraction in ((24, 0), (25, 1 / 25), (20, 4 / 24)):
        new_shards = sharding.rebalance(sizes, n_shards, old_shards)
        moved_size = sum(
            size for size, old, new in zip(sizes, old_shards, new_shards) if old != new
        )
        assert set(new_shards) == set(range(n_shards))
        assert shard_skew(loads(sizes, new_shards)) <= sharding.TOLERANCE
        assert moved_size <= 1.1 * min_moved_fraction * sum(sizes)


def test_slot_map_versions_are_retained_and_written_only_on_change(spark, tmp_path):
    docs_df = documents(spark, [f"text {n}" for n in range(2000)])
    initial_map = update(docs_df, tmp_path, 4)
    assert update(docs_df, tmp_path, 4) == initial_map
    (tmp_path / "version=2").mkdir()
    assert sharding.load_slot_map(spark, str(tmp_path)) == initial_map
    resized_map = update(docs_df, tmp_path, 5)
    assert (initial_map.version, resized_map.version) == (1, 3)
    assert [sharding.load_slot_map(spark, str(tmp_path), n) for n in (1, None)] == [
        initial_map,
        resized_map,
    ]


def test_shards_are_balanced_with_hot_key_and_edge_cases(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *["the same text"] * 3000,
        *(f"text {n % 3000}" for n in range(6000)),
    ]
    docs_df = documents(spark, texts, [(None, "no id"), (4, "one")])
    slot_map = update(docs_df, tmp_path / "maps", 8)
    assert len(slot_map.scattered) == 1
    shard_col = slot_map.shard(col("text"), col("doc_id"))
    sharding.write_shards(docs_df, shard_col, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(rows) == len(texts) + 2 and {row.shard for row in rows} == {"x"}
    sizes = [len((row.text or "").encode()) for row in rows]
    assert shard_skew(loads(sizes, [row.shard_ for row in rows])) <= sharding.TOLERANCE


def test_duplicate_rows_get_distinct_row_numbers(spark):
    sharded_df = spark.range(500).selectExpr("nullif(id % 3, 2) shard", "id % 5 value")
    numbers_by_shard = defaultdict(list)
    for row in sharding.number_within_shards(sharded_df, "shard", "number").collect():
        numbers_by_shard[row.shard].append(row.number)
    assert len(numbers_by_shard) == 3
    assert all(
        sorted(numbers) == list(range(len(numbers)))
        for numbers in numbers_by_shard.values()
    )


def test_empty_input_distributes_slots_evenly(spark, tmp_path):
    assert set(Counter(update(documents(spark, []), tmp_path, 8).shards).values()) == {
        512
    }


def test_sample_manifest_is_correct_and_uses_native_operators(spark, sample_dir):
    manifest_df = shard_manifest(spark, sample_dir)
    assert not any(
        keyword in get_physical_plan(manifest_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    result = index_by_id(manifest_df)
    shards_by_text = defaultdict(set)
    for doc in read_table(sample_dir, "documents"):
        row, text_bytes = result[doc["doc_id"]], doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        shards_by_text[text_bytes].add(row["shard"])
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    shards = [row["shard"] for row in result.values()]
    assert shard_skew(loads([row["size"] for row in result.values()], shards)) < 0.01
    shard_slots = sorted((row["shard"], row["slot"]) for row in result.values())
    assert shard_slots == [
        (shard, n) for shard in range(24) for n in range(shards.count(shard))
    ]
