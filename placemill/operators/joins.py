"""Equi-joins that handle key skew on the left side."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from placemill.operators.bloom import apply_bloom_filter
from placemill.operators.columns import ColumnNames, to_name_list
from placemill.operators.dedupe import keep_first
from placemill.operators.sizing import input_bytes, get_conf_bytes
from placemill.sources.scratch import materialize

# Keys are salted so that each bucket has at most 1/SALT_SHARES of the rows. Fewer than SALT_SHARES
# keys can exceed that fraction, which bounds the list of hot keys that is collected and broadcast.
SALT_SHARES = 10_000
_MIN_ROWS_PER_SALT = 1000

# Streaming input cannot be counted up front, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 16

# Below this size, the shuffle costs about as much as the extra pass needed to avoid it.
MIN_PREFILTER_BYTES = 1024**3

# Target number of list items ``join_lists_salted`` outputs per salt bucket, and per task on average.
PIECE_ITEMS = 100_000
_TASK_ITEMS = 500_000

_KEY_HASH = "_key_hash"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    how: str = "left",
    salt_by: ColumnNames | None = None,
    store_first: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``table``, distributing hot keys across tasks.

    A small table is left for Spark to broadcast. For a larger one, hot keys are salted by
    ``salt_by``, the columns that identify a row. Detecting hot keys takes an extra pass, so
    ``rows`` should be materialized first if it is expensive to compute.

    Without ``salt_by``, adaptive query execution (AQE) splits skewed partitions. It does so only
    when both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning, which fails for a table that was just grouped by the join key. Adding the key's
    hash to the join keys gives the join its own partitioning, so both conditions always hold.
    """
    keys = to_name_list(on)
    left, right = _with_key_hash(rows, keys), _with_key_hash(table, keys)
    if salt_by and not _can_broadcast(table):
        if rows.isStreaming:
            sides = (
                side.withColumn("_pieces", lit(STREAM_SALT_BUCKETS))
                for side in (left, right)
            )
            left, right = _salt_join_sides(*sides, to_name_list(salt_by))
        else:
            left = materialize(left, "lookup") if store_first else left
            if hot_keys := _find_hot_keys(left):
                hot_keys_df = broadcast(rows.sparkSession.createDataFrame(hot_keys))
                sides = (
                    side.join(hot_keys_df, _KEY_HASH, "left") for side in (left, right)
                )
                left, right = _salt_join_sides(*sides, to_name_list(salt_by))
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def join_lists_salted(
    rows: DataFrame,
    lists: DataFrame,
    on: ColumnNames,
    list_col: str,
    salt_by: ColumnNames,
) -> DataFrame:
    """Left join the array column ``list_col`` from ``lists``, which must have one row per key.

    A long list shared by many rows makes the output far larger than either input, so partitions
    are sized by output volume. Lists are replicated to rows after the last shuffle, so write the
    result without shuffling it again. ``rows`` is read twice.
    """
    keys = to_name_list(on)
    left = _with_key_hash(rows, keys)
    right = materialize(
        _with_key_hash(lists, keys).withColumn("_size", size(list_col)), "lists"
    )
    key_counts = left.groupBy(_KEY_HASH).count()
    key_stats = key_counts.join(right.select(_KEY_HASH, "_size"), _KEY_HASH, "left")
    output_sizes = materialize(
        key_stats.withColumn("load", expr("count * greatest(_size, 1)")), "loads"
    )
    n_salts = least("count", ceil(col("load") / PIECE_ITEMS)).alias("_pieces")
    hot_keys_df = materialize(
        output_sizes.select(_KEY_HASH, n_salts).filter("_pieces > 1"), "heavy-keys"
    )
    total_items = output_sizes.agg(F.sum("load")).first()[0] or 0
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, total_items // _TASK_ITEMS
    )
    sides = (
        side.join(hot_keys_df, _KEY_HASH, "left")
        for side in (left, right.drop("_size"))
    )
    left, right = (
        side.repartition(n_partitions, *keys, _KEY_HASH)
        for side in _salt_join_sides(*sides, to_name_list(salt_by))
    )
    return left.join(right.hint("merge"), [*keys, _KEY_HASH], "left").drop(_KEY_HASH)


def with_salt(rows: DataFrame, on: ColumnNames, salt_by: ColumnNames) -> DataFrame:
    """Add ``piece``, a hash of the key that is salted into several values for hot keys."""
    rows = _with_key_hash(rows, to_name_list(on))
    if hot_keys := _find_hot_keys(rows):
        hot_keys_df = broadcast(rows.sparkSession.createDataFrame(hot_keys))
        with_salt_counts = rows.join(hot_keys_df, _KEY_HASH, "left")
        rows, _ = _salt_join_sides(
            with_salt_counts, with_salt_counts, to_name_list(salt_by)
        )
    return rows.withColumnRenamed(_KEY_HASH, "piece")


def semi_join(
    rows: DataFrame,
    known: DataFrame,
    on: ColumnNames,
    salt_by: ColumnNames | None = None,
) -> DataFrame:
    """Return the rows whose key is in ``known``. Null keys never match."""
    return lookup(
        rows, known.select(to_name_list(on)).distinct(), on, "left_semi", salt_by
    )


def anti_join(rows: DataFrame, known: DataFrame, on: ColumnNames) -> DataFrame:
    """Return the rows whose key is not in ``known``. Rows with a null key are kept."""
    return lookup(rows, known.select(to_name_list(on)).distinct(), on, "left_anti")


def prefilter(rows: DataFrame, key: str, needed: Callable[[], DataFrame]) -> DataFrame:
    """Filter ``rows`` to the ``needed`` keys at scan time, if the input is large.

    This lets a resumed job avoid shuffling rows it has already processed. A Bloom filter is used
    when there are too many keys to broadcast. Rows with other keys may remain, so the caller must
    still apply an exact join.
    """
    if input_bytes(rows) <= MIN_PREFILTER_BYTES:
        return rows
    keys = materialize(needed().select(key).distinct(), "needed-keys")
    if _can_broadcast(keys):
        return rows.join(broadcast(keys), key, "left_semi")
    return apply_bloom_filter(rows, key, keys)


def overlay_first_match(
    rows: DataFrame, details: DataFrame, on: ColumnNames, order_by: str
) -> DataFrame:
    """Enrich each row with the first ``details`` row for its key and add a ``matched`` flag.

    Both sides must have the ordering column ``order_by``. For any other shared column, the matched
    value overwrites the original, even if it is null.
    """
    first_details = keep_first(details, on, order_by).drop(order_by)
    left_cols = set(rows.columns)
    value_cols = [
        name for name in first_details.columns if name not in to_name_list(on)
    ]
    matches = first_details.select(
        *to_name_list(on), struct(*value_cols).alias("_match")
    )
    match = col("_match")
    matched = match.isNotNull()
    updates = {
        name: (
            when(matched, match[name]).otherwise(col(name))
            if name in left_cols
            else match[name]
        )
        for name in value_cols
    }
    joined = lookup(rows, matches, on, salt_by=order_by)
    return joined.withColumns({**updates, "matched": matched}).drop("_match")


def _can_broadcast(table: DataFrame) -> bool:
    return input_bytes(table) <= get_conf_bytes(
        table, "spark.sql.autoBroadcastJoinThreshold"
    )


def _find_hot_keys(rows: DataFrame) -> pa.Table:
    """Return the hash and salt bucket count of each key that needs more than one bucket."""
    key_counts = rows.groupBy(_KEY_HASH).count()
    rows_per_salt = key_counts.agg(
        greatest(F.sum("count") / SALT_SHARES, lit(_MIN_ROWS_PER_SALT))
    )
    salt_counts = key_counts.select(
        _KEY_HASH, ceil(col("count") / rows_per_salt.scalar()).alias("_pieces")
    )
    return salt_counts.filter("_pieces > 1").toArrow()


def _salt_join_sides(
    rows: DataFrame, table: DataFrame, salt_by: list[str]
) -> list[DataFrame]:
    """Hash ``rows`` into ``_pieces`` salt buckets per key and replicate ``table`` rows to each."""
    n_salts = coalesce("_pieces", lit(1)).cast("long")
    salts = pmod(xxhash64(*salt_by), n_salts), explode(sequence(lit(0), n_salts - 1))
    return [
        side.withColumn("_salt", salt)
        .withColumn(_KEY_HASH, xxhash64(_KEY_HASH, "_salt"))
        .drop("_pieces", "_salt")
        for side, salt in zip((rows, table), salts)
    ]


def _with_key_hash(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.withColumn(_KEY_HASH, xxhash64(*keys))
