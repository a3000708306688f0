"""Queue wait times for profile page captures, and their overlap with throttled periods."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from placemill.functions.dates import DAY, HOUR, SECOND
from placemill.operators.as_of import join_next_event
from placemill.operators.intervals import merge_intervals, overlap_join
from placemill.plans.ledger.entries import is_valid_code
from placemill.plans.pages.captures import filter_usable_captures
from placemill.plans.run import Run
from placemill.sources.scratch import materialize
from placemill.sources.tables import PAGE_CAPTURES, WORK_LIST

THROTTLED_STATUS = 429
THROTTLED_MINUTES = 30
MAX_WAIT = DAY

# Bin width for the overlap join. A wait interval spans at most five bins.
_BIN_WIDTH = 6 * HOUR


def is_throttled() -> Column:
    return col("http_status") == THROTTLED_STATUS


def queue_times(work_list: DataFrame) -> DataFrame:
    queued = work_list.filter(is_valid_code() & isnotnull("queued_at"))
    return queued.selectExpr("row_id", "code", "queued_at AS time")


def profile_capture_times(captures: DataFrame) -> DataFrame:
    profiles = filter_usable_captures(captures, "profile")
    return profiles.selectExpr(
        "target_key AS code", "captured_at AS time", "capture_id"
    )


def compute_wait_intervals(matched: DataFrame) -> DataFrame:
    """Compute wait intervals from queued rows joined to their code's next capture (``event``).

    ``waited_until`` is the capture time if the capture occurs within a day. Otherwise the wait
    times out after one day, with null ``capture_id`` and ``wait_seconds``.
    """
    wait_micros = unix_micros("event.time") - unix_micros("time")
    within_max_wait = wait_micros <= MAX_WAIT
    wait_end = timestamp_micros(unix_micros("time") + least(wait_micros, lit(MAX_WAIT)))
    return matched.select(
        "row_id",
        "code",
        when(within_max_wait, col("event.capture_id")).alias("capture_id"),
        when(within_max_wait, floor(wait_micros / SECOND)).alias("wait_seconds"),
        col("time").alias("queued_at"),
        wait_end.alias("waited_until"),
    )


def throttled_periods(
    captures: DataFrame, minutes: int = THROTTLED_MINUTES
) -> DataFrame:
    """Return merged throttled periods. Any HTTP 429 throttles the whole site for ``minutes``."""
    throttled_captures = (
        captures.filter(is_throttled()).select("capture_id", "captured_at").distinct()
    )
    periods = merge_intervals(throttled_captures, "captured_at", minutes * 60 * SECOND)
    return periods.toDF("period_start", "period_end", "n_refusals")


def throttled_queue_waits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    minutes: int = THROTTLED_MINUTES,
) -> DataFrame:
    """Join each queued place's wait interval to the periods when the map site was throttling.

    Returns one row per overlapping wait and period, with the overlap in whole seconds.
    """
    run = Run(spark, data_dir, out_dir)
    queued = queue_times(run.load(WORK_LIST))
    captures = run.load(PAGE_CAPTURES)
    waits = compute_wait_intervals(
        join_next_event(queued, profile_capture_times(captures), "code", "time")
    )
    periods = materialize(throttled_periods(captures, minutes), "throttled-periods")
    period_bounds = "period_start", "period_end"
    return overlap_join(
        waits, ("queued_at", "waited_until"), periods, period_bounds, _BIN_WIDTH
    ).select(
        "row_id",
        "code",
        isnotnull("capture_id").alias("is_fetched"),
        *periods.columns,
        expr(f"overlap_micros div {SECOND} AS overlap_seconds"),
    )
