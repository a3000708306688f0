"""Ordered window functions over groups that may be far too large for a single task.

Rows are range-partitioned by key and sort order into *blocks* of roughly equal size. Most groups
fit in one block, while a skewed group spans many and may be split even between equal timestamps.
Windows are evaluated within each block, then combined with partial aggregates from the other
blocks, which take one row per block boundary.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from placemill.operators.columns import ColumnNames, to_name_list
from placemill.sources.scratch import materialize

Aggregates = Mapping[str, Callable[[str], Column]]

# Functions that merge a block-local aggregate with the same aggregate over other blocks.
_COMBINE = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}

# Event order at equal timestamps: values enter the frame, rows read it, then values leave it.
_ENTERS, _LOOKS, _LEAVES = range(3)


def with_cumulative_aggregates(
    df: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    earlier: Aggregates | None = None,
    later: Aggregates | None = None,
) -> DataFrame:
    """Replace the named columns with aggregates over the group's preceding or following rows.

    Supports ``F.sum``, ``F.min`` and ``F.max``. Aggregates exclude the current row and are null
    when there are no values. Null keys form their own group, and nulls sort first.
    """
    keys, order_cols, earlier, later = (
        to_name_list(key),
        to_name_list(order_by),
        earlier or {},
        later or {},
    )
    aggregates = {**earlier, **later}

    def build_window_exprs(
        partition_cols: list[str], sort_cols: list[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        asc_window = window.orderBy(sort_cols)
        desc_window = window.orderBy(*map(desc, sort_cols))
        return {
            name: agg_func(name).over(asc_window if name in earlier else desc_window)
            for name, agg_func in aggregates.items()
        }

    # Range boundaries are sampled, so materialize to give both consumers below the same blocks.
    blocks = df.repartitionByRange(*keys, *order_cols).withColumn(
        "_block", spark_partition_id()
    )
    blocks = materialize(blocks, "ordered-blocks").withColumn("_group", struct(*keys))
    block_keys = ["_group", "_block"]
    cross_block_aggs = (
        blocks.groupBy(block_keys)
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregates.items()))
        .withColumns(build_window_exprs(["_group"], ["_block"]))
        .withColumn("_n_blocks", count("*").over(Window.partitionBy("_group")))
        .filter("_n_blocks > 1")
        .select(*block_keys, struct(*aggregates).alias("_carried"))
    )
    # Only a block's first and last group can span blocks, so at most two rows per block are broadcast.
    windowed = blocks.withColumns(build_window_exprs(block_keys, order_cols)).join(
        broadcast(cross_block_aggs), block_keys, "left"
    )
    combined = {
        name: _COMBINE[agg_func](col(name), col("_carried")[name])
        for name, agg_func in aggregates.items()
    }
    return windowed.withColumns(combined).select(df.columns)


def with_row_numbers(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_cumulative_aggregates(
        df.withColumn(output_col, lit(1)), key, order_by, earlier={output_col: F.sum}
    )
    return counted.withColumn(output_col, zeroifnull(output_col) + 1)


def with_lag_and_lead(
    df: DataFrame, key: ColumnNames, order_by: ColumnNames, value_cols: ColumnNames = ()
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the adjacent rows' ordering and value columns.

    ``order_by`` must be unique within a group. A struct is null if there is no such adjacent row.
    """
    row_struct = struct(*to_name_list(order_by), *to_name_list(value_cols))
    with_structs = df.withColumns({"previous": row_struct, "next": row_struct})
    return with_cumulative_aggregates(
        with_structs, key, order_by, earlier={"previous": F.max}, later={"next": F.min}
    )


def with_rolling_sums(
    df: DataFrame,
    key: ColumnNames,
    time_col: str,
    length_micros: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add per-group sums over a trailing window of ``length_micros`` ending at each row's timestamp.

    Both bounds are inclusive, so rows with equal timestamps get equal sums. A sum is null when
    there are no values, and rows with a null timestamp are dropped.

    Spark's built-in range frame re-aggregates the whole frame for every row. Instead, this splits
    time into tumbling windows (``_lap``) of the frame's length. A frame consists of the values that
    have entered during the current tumbling window and those yet to expire in it. Both are running
    sums, so no subtraction is needed and rounding errors do not accumulate.
    """
    keys = to_name_list(key)
    micros = unix_micros(time_col)
    event_type = col("_step")
    expiring_cols = {name: f"_leaving_{name}" for name in sums}
    event_time = micros + when(event_type == _LEAVES, length_micros).otherwise(0)
    timeline = (
        df.filter(micros.isNotNull())
        .withColumn("_step", explode(lit([_ENTERS, _LOOKS, _LEAVES])))
        .select(
            *keys,
            (event_time - pmod(event_time, length_micros)).alias("_lap"),
            event_time.alias("_at"),
            event_type,
            F.hash(*df.columns).alias("_tie"),
            when(event_type == _LOOKS, struct(*df.drop(*keys).columns)).alias("_row"),
            *(
                when(event_type == _ENTERS, value).alias(name)
                for name, value in sums.items()
            ),
            *(
                when(event_type == _LEAVES, value).alias(expiring_cols[name])
                for name, value in sums.items()
            ),
        )
    )
    running_sums = with_cumulative_aggregates(
        timeline,
        [*keys, "_lap"],
        ["_at", "_step", "_tie"],
        earlier=dict.fromkeys(sums, F.sum),
        later=dict.fromkeys(expiring_cols.values(), F.sum),
    )
    totals = (
        _COMBINE[F.sum](col(name), col(expiring_cols[name])).alias(name)
        for name in sums
    )
    result = running_sums.filter(event_type == _LOOKS).select(*keys, "_row.*", *totals)
    return result.select(*df.columns, *sums)
