"""Shuffle hashed keys and their counts as batched messages instead of one row per key.

A corpus has as many n-grams as words, so one Spark row per n-gram would shuffle several times the
corpus size. Instead, each block sorts and pre-aggregates its keys, then sends each shard a single
message (one row) with all its keys for that shard. Even a hot key costs only one entry per block.
A shard responds with values in the same order, so the keys don't need to be shuffled back.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from placemill.llm.arrays import strings_to_buffers, run_starts, buffers_to_strings

# Upper bound on the average number of keys per shard. A task holds one shard at a time.
_KEYS_PER_SHARD = 1_000_000
_MIN_SHARD_BITS = 4


@dataclass(frozen=True)
class Shards:
    """Partitions keys by their top ``bits``; the next ``key_bytes`` identify a key in its shard.

    The shard count grows with the corpus, so the collision rate of truncated keys stays constant
    until all 64 bits are in use.
    """

    bits: int
    key_bytes: int = 8

    @classmethod
    def holding(cls, n_keys: int, key_bytes: int = 8) -> "Shards":
        return cls(
            max((n_keys // _KEYS_PER_SHARD).bit_length(), _MIN_SHARD_BITS), key_bytes
        )

    def parcels(
        self, keys: np.ndarray, block: int = 0, **values: np.ndarray
    ) -> pa.RecordBatch:
        """Pack sorted keys into one row per shard: ``block``, ``shard``, ``keys`` and values."""
        shard_ids = (keys >> np.uint64(64 - self.bits)).view(np.int64)
        starts = run_starts(shard_ids)
        offsets = np.append(starts, len(keys))
        truncated_keys = (keys << np.uint64(self.bits)).view(self._layout)["key"].copy()
        return pa.record_batch(
            {
                "block": np.full(len(starts), block),
                "shard": shard_ids[starts],
                "keys": buffers_to_strings(
                    truncated_keys.view(np.uint8), offsets * self.key_bytes
                ),
                **{name: pack(column, offsets) for name, column in values.items()},
            }
        )

    def keys(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Unpack one shard's messages into zero-padded keys and per-message offsets."""
        data, offsets = strings_to_buffers(messages["keys"])
        keys = np.zeros(len(data) // self.key_bytes, np.uint64)
        if len(keys):
            keys.view(self._layout)["key"] = data.view(self._layout["key"])
            keys >>= np.uint64(self.bits)
            keys |= np.uint64(messages["shard"][0].as_py() << (64 - self.bits))
        return keys, offsets // self.key_bytes

    @property
    def _layout(self) -> np.dtype:
        """Structured dtype that exposes the high ``key_bytes`` of a 64-bit integer."""
        return np.dtype({"key": (f"V{self.key_bytes}", 8 - self.key_bytes)})


def message_schema(*value_cols: str) -> str:
    return ", ".join(
        ["block long", "shard long", *(f"{name} binary" for name in value_cols)]
    )


def answers(messages: pa.Table, offsets: np.ndarray, **values: np.ndarray) -> pa.Table:
    """Build the response to each message: its ``block`` and ``shard``, and one value per key."""
    packed = {name: pack(column, offsets) for name, column in values.items()}
    return pa.table({"block": messages["block"], "shard": messages["shard"], **packed})


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each offset range to binary: hashes (uint64) as eight bytes, counts as varints."""
    if values.dtype == np.uint64:
        return buffers_to_strings(values.view(np.uint8), offsets * 8)
    pending = np.flatnonzero(values >= 128)
    remaining = values[pending]
    positions, continuation_bytes = [], []
    final_bytes = values.astype(np.uint8)
    while len(pending):
        positions.append(pending)
        continuation_bytes.append((remaining & 127 | 128).astype(np.uint8))
        remaining = remaining >> 7
        final_bytes[pending] = remaining
        pending = pending[remaining >= 128]
        remaining = remaining[remaining >= 128]
    if not positions:
        return buffers_to_strings(final_bytes, offsets)
    positions = np.concatenate(positions)
    data = np.insert(final_bytes, positions, np.concatenate(continuation_bytes))
    return buffers_to_strings(
        data, offsets + np.searchsorted(np.sort(positions), offsets)
    )


def unpack_counts(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, _ = strings_to_buffers(packed)
    ends = np.flatnonzero(data < 128)
    counts = data[ends].astype(np.int64)
    # Index -1 wraps around to the last byte, which always terminates a varint.
    pending = np.flatnonzero(data[ends - 1] >= 128)
    positions = ends[pending] - 1
    while len(pending):
        counts[pending] = counts[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] >= 128
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return counts


def unpack_hashes(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return strings_to_buffers(packed)[0].view(np.uint64)
