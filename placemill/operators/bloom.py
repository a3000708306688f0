"""A Bloom filter stored as a small table, used to drop rows at scan time before a shuffle join.

This is a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007): all bits for a key fall in one 64-bit word. Building it therefore takes a single
aggregation, and probing it takes a single broadcast join lookup.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Four keys per word gives a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4

# Maximum rows (two numbers each) in the broadcast table, regardless of the key count.
MAX_WORDS = 2**21

# Above this load the false positive rate exceeds 50% and the filter is no longer worth its cost.
_MAX_KEYS_PER_WORD = 30
_BITS_PER_KEY = 4


def apply_bloom_filter(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in ``known``, plus false positives, without shuffling ``rows``.

    Must be followed by an exact join. The false positive rate stays low until the filter reaches
    ``MAX_WORDS`` words, then rises until the filter is skipped entirely. ``known`` is read twice,
    so it should be materialized.
    """
    keys = known.select(
        known[key].cast(rows.schema[key].dataType).alias("key")
    ).dropna()
    n_keys = keys.count()
    if n_keys > MAX_WORDS * _MAX_KEYS_PER_WORD:
        return rows
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index, mask = _word_index_and_mask(keys["key"], n_words)
    bloom_filter = keys.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    word_index, mask = _word_index_and_mask(rows[key], n_words)
    might_contain = (bloom_filter["word"] == word_index) & (
        bloom_filter["bits"].bitwiseOR(mask) == bloom_filter["bits"]
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def _word_index_and_mask(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bitmask.

    Each bit position uses six bits of the hash, and the word index uses the rest.
    """
    hash_parts = [
        shiftrightunsigned(xxhash64(key), 6 * i) for i in range(_BITS_PER_KEY + 1)
    ]
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, (part % 64).cast("int"))
        for part in hash_parts[:-1]
    )
    return hash_parts[-1] % n_words, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
