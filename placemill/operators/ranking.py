"""Rank rows within groups without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from placemill.operators.columns import ColumnNames, to_name_list
from placemill.operators.joins import SALT_SHARES
from placemill.operators.sizing import input_bytes, get_conf_bytes

# Range of unique ordering values ranked as one block, which bounds the window partition size.
BLOCK_SIZE = 32_768

# A group is salted once this many of its rows could otherwise be shuffled to a single task.
MAX_GROUP_ROWS = 1_000_000


def top_per_group(
    rows: DataFrame,
    key: ColumnNames,
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. The last sort column must be unique.

    Spark applies a small limit in every task before the shuffle, leaving a skewed group with
    ``limit`` rows per input split. If that is still too many, or the limit is too large for this
    optimization, group sizes are counted. The few oversized groups are salted and reduced to a
    partial top-N before the final ranking, while all others still need only one shuffle.
    """
    keys = to_name_list(key)

    def select_top_n(df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(*keys, *salt).orderBy(*order_by)
        return df.withColumn(rank, row_number().over(window)).filter(col(rank) <= limit)

    n_splits = (
        input_bytes(rows) // get_conf_bytes(rows, "spark.sql.files.maxPartitionBytes")
        + 1
    )
    pushdown_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n_splits * limit > MAX_GROUP_ROWS or limit > pushdown_threshold:
        if hot_keys := _find_skewed_groups(rows, keys):
            is_hot = xxhash64(*keys).isin(hot_keys)
            n_salts = MAX_GROUP_ROWS // max(limit, 1) + 1
            partial_top_n = select_top_n(
                rows.filter(is_hot), pmod(xxhash64(order_by[-1]), n_salts)
            )
            rows = rows.filter(~is_hot).union(partial_top_n.select(rows.columns))
    return select_top_n(rows)


def number_subgroups(
    rows: DataFrame, key: str, subkey: str, order_by: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``subgroup_end`` and ``subgroup_rank``, ordering by the unique integer ``order_by``.

    Rows are numbered from 1 within each key. ``subgroup_end`` is the highest row number among the
    key's rows with the same ``subkey``, and ``subgroup_rank`` is the row's rank within that
    subgroup. Neither key may be null.

    Rows are ranked locally within blocks of ``order_by`` values. Only the block sizes are gathered
    per key, and their running sums convert local ranks to global ones. ``rows`` is read three times.
    """
    block_keys = [key, "_block"]
    subgroup_keys = [key, "_block", subkey]
    local_ranks = rows.withColumn(
        "_block", expr(f"`{order_by}` div {block_size}")
    ).withColumns(
        {
            "_in_block": row_number().over(
                Window.partitionBy(block_keys).orderBy(order_by)
            ),
            "_in_part": row_number().over(
                Window.partitionBy(subgroup_keys).orderBy(order_by)
            ),
        }
    )
    subgroup_stats = local_ranks.groupBy(subgroup_keys).agg(
        count("*").alias("_size"), F.max("_in_block").alias("_end")
    )
    block_stats = subgroup_stats.groupBy(block_keys).agg(F.max("_end").alias("_size"))
    block_offsets = block_stats.select(
        *block_keys, _block_offset([key]).alias("_block_start")
    )
    last_row_number = col("_block_start") + col("_end")
    subgroup_offsets = subgroup_stats.join(block_offsets, block_keys).select(
        *subgroup_keys,
        _block_offset([key, subkey]).alias("_part_start"),
        F.max(last_row_number)
        .over(Window.partitionBy(key, subkey))
        .alias("subgroup_end"),
    )
    rank = col("_part_start") + col("_in_part")
    return local_ranks.join(subgroup_offsets, subgroup_keys).select(
        *rows.columns, "subgroup_end", rank.alias("subgroup_rank")
    )


def _find_skewed_groups(rows: DataFrame, keys: list[str]) -> list[int]:
    """Return the key hashes of groups too large for one task, always fewer than ``SALT_SHARES``."""
    group_sizes = rows.groupBy(xxhash64(*keys).alias("key")).count()
    skew_threshold = group_sizes.agg(
        greatest(F.sum("count") / SALT_SHARES, lit(MAX_GROUP_ROWS))
    ).scalar()
    return [
        group.key
        for group in group_sizes.filter(col("count") > skew_threshold).collect()
    ]


def _block_offset(keys: list[str]) -> Column:
    return F.sum("_size").over(Window.partitionBy(keys).orderBy("_block")) - col(
        "_size"
    )
