"""Running totals over groups that may be too large for one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64


def with_shuffled_running_total(
    df: DataFrame,
    group_col: str,
    amount: Column,
    id_cols: list[str],
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add an exclusive running total of ``amount`` per group, in a deterministic random order.

    Rows are ordered by a hash of ``id_cols``. The leading bits of the hash split each group into
    more ranges than there are shuffle partitions. Running totals are computed within each range, so
    only a group's range subtotals are sent to a single task. Null is treated as a regular group.
    ``df`` is read twice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_hash = xxhash64(lit(seed), *id_cols)
    bucketed = df.select(
        "*",
        # Wrap the key in a struct to make the join null-safe.
        struct(group_col).alias("_group"),
        shiftright(sort_hash, 64 - n_partitions.bit_length()).alias("_range"),
        amount.cast("long").alias("_amount"),
    )

    def sum_preceding(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_amount").over(running_window) - col("_amount")

    range_keys = ["_group", "_range"]
    subtotals = bucketed.groupBy(range_keys).agg(F.sum("_amount").alias("_amount"))
    range_offset = sum_preceding(Window.partitionBy("_group").orderBy("_range")).alias(
        "_start"
    )
    local_total = sum_preceding(
        Window.partitionBy(range_keys).orderBy(sort_hash, *id_cols)
    )
    joined = bucketed.join(subtotals.select(*range_keys, range_offset), range_keys)
    return joined.select(*df.columns, (col("_start") + local_total).alias(output_col))
