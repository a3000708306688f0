"""Sharding by fixed virtual slots, with a persisted, versioned slot-to-shard map.

Each record's key hashes permanently to one of a few thousand slots. A small map assigns slots to
shards, so rebalancing updates a few entries and moves only the records in those slots. Records are
processed entirely with Spark expressions.

Records with the same key share a shard, and null is treated as a regular key. The exception is a
hot key that alone exceeds the mean shard size. The map lists its hash in ``scattered``, and its
records are salted with their IDs. Other keys in the same slot are unaffected. Empty input produces
a map with evenly distributed slots. Columns are passed as expressions to avoid name collisions.
"""

import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, pmod, when, xxhash64

from placemill.llm.running import with_shuffled_running_total
from placemill.sources.files import Folder

N_SLOTS = 4096

# Rebalancing stops once shard sizes differ by at most this fraction of the mean size.
TOLERANCE = 0.01


@dataclass(frozen=True)
class SlotMap:
    """The shard assigned to each slot (``shards``) and the hashes of hot keys (``scattered``)."""

    version: int
    n_shards: int
    shards: tuple[int, ...]
    scattered: frozenset[int]

    def slot(self, key: Column, record_id: Column) -> Column:
        return _slot_id(key, record_id, len(self.shards), self.scattered)

    def shard(self, key: Column, record_id: Column) -> Column:
        """Return each record's shard. The map is a plan literal, so no join or shuffle is needed."""
        return _array_literal(self.shards)[self.slot(key, record_id)].cast("int")


def update_slot_map(
    records: DataFrame,
    key: Column,
    record_id: Column,
    size: Column,
    folder: str,
    n_shards: int,
    n_slots: int = N_SLOTS,
) -> SlotMap:
    """Compute slot sizes, rebalance the latest map in ``folder``, and save a new version if changed.

    ``n_slots`` is fixed by the first version. Null sizes count as 0, and rows are not deduplicated.
    """
    spark = records.sparkSession
    previous_map = load_slot_map(spark, folder)
    n_slots = len(previous_map.shards) if previous_map else n_slots
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"n_shards must be between 1 and the {n_slots} slots")

    def compute_slot_sizes(hot_key_hashes: frozenset[int]) -> list[int]:
        slots = records.groupBy(_slot_id(key, record_id, n_slots, hot_key_hashes)).agg(
            F.sum(size)
        )
        sizes = dict(slots.collect())
        return [sizes.get(slot) or 0 for slot in range(n_slots)]

    hot_key_hashes = previous_map.scattered if previous_map else frozenset()
    sizes = compute_slot_sizes(hot_key_hashes)
    target_size = sum(sizes) / n_shards
    if oversized_slots := [
        slot for slot, slot_size in enumerate(sizes) if slot_size > target_size
    ]:
        candidates = records.filter(
            _slot_id(key, record_id, n_slots, hot_key_hashes).isin(oversized_slots)
        )
        key_sizes = (
            candidates.groupBy(xxhash64(key)).agg(F.sum(size)).toDF("hash", "weight")
        )
        # Safe to collect: fewer than n_shards keys can exceed the mean shard size.
        hot_key_hashes |= {
            row.hash for row in key_sizes.filter(col("weight") > target_size).collect()
        }
        sizes = compute_slot_sizes(hot_key_hashes)

    shards = rebalance(sizes, n_shards, previous_map.shards if previous_map else None)
    version = max(_list_versions(Folder(spark, folder)), default=0) + 1
    updated_map = SlotMap(version, n_shards, shards, hot_key_hashes)
    if (
        previous_map
        and replace(updated_map, version=previous_map.version) == previous_map
    ):
        return previous_map
    _save_slot_map(spark, updated_map, sizes, folder)
    return updated_map


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load the given version or the latest committed one. Return None if there is no map yet."""
    map_folder = Folder(spark, folder)
    committed = (
        v
        for v in _list_versions(map_folder)
        if map_folder.exists(f"version={v}/_SUCCESS")
    )
    if not (version := version or max(committed, default=None)):
        return None
    slots = sorted(spark.read.parquet(map_folder / f"version={version}").collect())
    hot_key_hashes = frozenset(
        key_hash for slot in slots for key_hash in slot.scattered_keys
    )
    return SlotMap(
        version, slots[0].n_shards, tuple(slot.shard for slot in slots), hot_key_hashes
    )


def rebalance(
    sizes: list[int], n_shards: int, previous_shards: tuple[int, ...] | None
) -> tuple[int, ...]:
    """Assign slots to shards, staying as close to ``previous_shards`` as a balanced load allows.

    Unassigned slots go to the least-loaded shard, largest first. Then the slot that best evens out
    the two loads is moved from an overloaded shard to the least-loaded one, until no move helps.
    """
    slots_by_shard = [[] for _ in range(n_shards)]
    loads = [0] * n_shards

    def assign_slot(slot: int, shard: int) -> None:
        slots_by_shard[shard].append(slot)
        loads[shard] += sizes[slot]

    unassigned = []
    for slot, shard in enumerate(previous_shards or [n_shards] * len(sizes)):
        if shard < n_shards:
            assign_slot(slot, shard)
        else:
            unassigned.append(slot)
    for slot in sorted(unassigned, key=sizes.__getitem__, reverse=True):
        # Balance empty slots by slot count so that future records are spread evenly.
        costs = loads if sizes[slot] else [len(slots) for slots in slots_by_shard]
        assign_slot(slot, costs.index(min(costs)))

    while move := _find_best_move(slots_by_shard, loads, sizes):
        slot, source, target = move
        slots_by_shard[source].remove(slot)
        loads[source] -= sizes[slot]
        assign_slot(slot, target)
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return tuple(shard_by_slot[slot] for slot in range(len(sizes)))


def number_within_shards(df: DataFrame, shard_col: str, output_col: str) -> DataFrame:
    """Add consecutive zero-based row numbers within each shard, in a deterministic random order.

    The order depends on all columns, so ``df`` should be a narrow manifest.
    """
    return with_shuffled_running_total(df, shard_col, lit(1), df.columns, output_col)


def write_shards(
    records: DataFrame, shard: Column, folder: str, shard_col: str = "shard"
) -> None:
    """Write Parquet to a new folder, partitioned by shard. Spark splits large shards across tasks."""
    while shard_col.lower() in map(str.lower, records.columns):
        shard_col += "_"
    sharded = records.withColumn(shard_col, shard).hint("rebalance", shard_col)
    sharded.write.partitionBy(shard_col).parquet(folder)


def _slot_id(
    key: Column, record_id: Column, n_slots: int, hot_key_hashes: frozenset[int]
) -> Column:
    key_hash = xxhash64(key)
    salted_hash = xxhash64(key, record_id)
    slot_hash = when(key_hash.isin(sorted(hot_key_hashes)), salted_hash).otherwise(
        key_hash
    )
    return pmod(slot_hash, n_slots).cast("int")


def _find_best_move(
    slots_by_shard: list[list[int]], loads: list[int], sizes: list[int]
) -> tuple[int, int, int] | None:
    target = loads.index(min(loads))
    allowed_gap = TOLERANCE * sum(loads) / len(loads)
    for source in sorted(range(len(loads)), key=loads.__getitem__, reverse=True):
        if (gap := loads[source] - loads[target]) <= allowed_gap:
            return None
        if candidates := [
            slot for slot in slots_by_shard[source] if 0 < sizes[slot] < gap
        ]:
            return (
                min(candidates, key=lambda slot: abs(gap - 2 * sizes[slot])),
                source,
                target,
            )
    return None


def _array_literal(values) -> Column:
    """Build an array literal, passing it to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), "array<long>")


def _list_versions(map_folder: Folder) -> list[int]:
    return [
        int(name.partition("=")[2])
        for name in map_folder.names()
        if name.startswith("version=")
    ]


def _save_slot_map(
    spark: SparkSession, slot_map: SlotMap, sizes: list[int], folder: str
) -> None:
    slot = col("id").cast("int")
    hot_key_hashes = _array_literal(sorted(slot_map.scattered))
    spark.range(len(sizes), numPartitions=1).select(
        slot.alias("slot"),
        _array_literal(slot_map.shards)[slot].cast("int").alias("shard"),
        _array_literal(sizes)[slot].alias("n_bytes"),
        F.filter(hot_key_hashes, lambda key: pmod(key, len(sizes)) == slot).alias(
            "scattered_keys"
        ),
        lit(slot_map.n_shards).alias("n_shards"),
    ).write.parquet(f"{folder}/version={slot_map.version}")
