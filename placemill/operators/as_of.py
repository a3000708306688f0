"""Forward as-of join: match each row to its key's first event at or after its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, struct

from placemill.operators.dedupe import union_all
from placemill.operators.joins import lookup

_MICROS_PER_MINUTE = 60_000_000


def join_next_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    bucket_micros: int = 10 * _MICROS_PER_MINUTE,
) -> DataFrame:
    """Add an ``event`` struct with the key's earliest event at or after each row's timestamp.

    Both sides must have the ``key`` and ``time_col`` columns. Timestamp ties are broken by the
    remaining event columns. To avoid join fan-out, the timestamps of both sides are unioned into
    one timeline, which is bucketed to distribute hot keys across tasks. If a bucket has no later
    event, the first event from subsequent buckets is backfilled.
    """
    event = struct(
        time_col, *(name for name in events.columns if name not in (key, time_col))
    )
    timeline = union_all(
        [df.select(key, time_col), events.select(key, time_col, event.alias("event"))]
    )
    bucket = expr(f"unix_micros(`{time_col}`) div {bucket_micros}").alias("_bucket")
    timeline = (
        timeline.dropna(subset=[key, time_col])
        .groupBy(key, bucket, time_col)
        .agg(F.min("event").alias("event"))
    )

    later_buckets_window = (
        Window.partitionBy(key)
        .orderBy(desc("_bucket"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backfill = timeline.groupBy(key, "_bucket").agg(F.min("event").alias("event"))
    backfill = backfill.select(
        key, "_bucket", F.min("event").over(later_buckets_window).alias("_later")
    )

    next_in_bucket = F.min("event").over(
        Window.partitionBy(key, "_bucket").orderBy(desc(time_col))
    )
    next_events = timeline.withColumn("event", next_in_bucket).join(
        backfill, [key, "_bucket"]
    )
    next_events = next_events.select(
        key, time_col, coalesce("event", "_later").alias("event")
    )
    return lookup(df, next_events, [key, time_col], salt_by=df.columns)
