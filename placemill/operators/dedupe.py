"""Deduplicate to one row per key using an explicit ordering.

These operators use aggregations rather than windows, so partial aggregation reduces each key to
one row per task before the shuffle, regardless of the number of duplicates.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, max_by, min_by, struct

from placemill.operators.columns import ColumnNames, to_name_list


def keep_first(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the first row per key by ``order_by``, preserving nulls in its other columns."""
    return _deduplicate(df, key, order_by, min_by)


def keep_last(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the last row per key by ``order_by``, preserving nulls in its other columns."""
    return _deduplicate(df, key, order_by, max_by)


def _deduplicate(
    df: DataFrame,
    key: ColumnNames,
    order_by: ColumnNames,
    agg_func: Callable[..., Column],
) -> DataFrame:
    keys = to_name_list(key)
    sort_key = col(order_by) if isinstance(order_by, str) else struct(*order_by)
    # Aggregate each column separately so that unused columns can be pruned at the scan.
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(keys).agg(*agg_exprs)


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_keys_by_origin(keys: DataFrame, origins: list[str]) -> DataFrame:
    """Pivot ``key``/``origin`` rows to one row per key, with a count column per origin.

    This compares the keys of many tables in a single shuffle instead of pairwise joins.
    """
    origin = col("origin")
    return keys.groupBy("key").agg(
        *(count_if(origin == name).alias(name) for name in origins)
    )
