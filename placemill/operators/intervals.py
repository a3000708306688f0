"""Operators for half-open time intervals, ``[start, end)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from placemill.functions.dates import floor_micros
from placemill.operators.columns import ColumnNames, to_name_list
from placemill.operators.joins import lookup

# Names of an interval's start and end timestamp columns.
Interval = tuple[str, str]


def merge_intervals(
    events: DataFrame, time_col: str, length_micros: int, key: ColumnNames = ()
) -> DataFrame:
    """Start a fixed-length interval at each event and merge overlapping or adjacent ones per key.

    Returns the key, ``start``, ``end`` and ``n_moments`` of each session. Null timestamps are
    dropped. Events in the same ``length_micros`` time bucket always merge, so each bucket is
    pre-aggregated to its first and last timestamp. Task size is then bounded by the time range
    rather than the row count.
    """
    keys = to_name_list(key)
    buckets = events.groupBy(*keys, floor_micros(time_col, length_micros)).agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        count("*").alias("_count"),
    )
    endpoints = buckets.select(
        *keys, expr("stack(2, _first, _count, _last, 0L) AS (_time, _count)")
    )
    session_window = F.session_window("_time", f"{length_micros} microseconds")
    sessions = endpoints.groupBy(*keys, session_window).agg(
        F.sum("_count").alias("n_moments")
    )
    return sessions.select(*keys, "session_window.*", "n_moments")


def overlap_join(
    left: DataFrame,
    left_interval: Interval,
    right: DataFrame,
    right_interval: Interval,
    bin_micros: int,
    on: ColumnNames = (),
) -> DataFrame:
    """Inner join on overlapping intervals and the ``on`` columns, adding ``overlap_micros``.

    Both sides are exploded into the time bins they cover, turning the range join into an equi-join.
    A pair matches in every shared bin and is deduplicated by keeping the bin where its overlap
    starts. Bin size does not affect the result; the typical left interval length is a good choice.
    Skewed bins are salted. Empty intervals and intervals with a null bound never match.
    """
    overlap_start = greatest(left_interval[0], right_interval[0])
    overlap = unix_micros(least(left_interval[1], right_interval[1])) - unix_micros(
        overlap_start
    )
    pairs = lookup(
        left.withColumn("_bin", _explode_time_bins(left_interval, bin_micros)),
        right.withColumn("_bin", _explode_time_bins(right_interval, bin_micros)),
        [*to_name_list(on), "_bin"],
        "inner",
        salt_by=left.columns,
        store_first=True,
    )
    deduplicated = pairs.filter(
        (overlap > 0) & (col("_bin") == floor_micros(overlap_start, bin_micros))
    )
    return deduplicated.drop("_bin").withColumn("overlap_micros", overlap)


def _explode_time_bins(interval: Interval, bin_micros: int) -> Column:
    start, end = map(col, interval)
    bins = sequence(
        floor_micros(start, bin_micros), unix_micros(end) - 1, lit(bin_micros)
    )
    return explode(when(start < end, bins))
