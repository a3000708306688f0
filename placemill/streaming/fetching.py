"""Streaming fetcher metrics: hourly progress, crawl sessions and queue latency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    session_window,
    struct,
    timestamp_micros,
    when,
)

from placemill.functions.dates import HOUR, floor_micros
from placemill.plans.pages.captures import is_usable
from placemill.plans.pages.waits import (
    MAX_WAIT,
    compute_wait_intervals,
    is_throttled,
    profile_capture_times,
    queue_times,
)
from placemill.plans.run import Run
from placemill.sources.store import Batch
from placemill.sources.tables import PAGE_CAPTURES, WORK_LIST, Table
from placemill.streaming.job import DEFAULT_MICRO_BATCHES, StreamJob

# A session ends when the gap between two captures of the same kind exceeds this duration.
SESSION_GAP = "30 minutes"

FETCH_PROGRESS = Table(
    "fetch_progress",
    """kind string, window_start timestamp, n_captures bigint, n_usable bigint,
    n_throttled bigint, n_other bigint""",
    key=("kind", "window_start"),
)
CRAWL_SESSIONS = Table(
    "crawl_sessions",
    """kind string, session_start timestamp, session_end timestamp, n_captures bigint,
    n_usable bigint, n_throttled bigint""",
)
QUEUE_LATENCY = Table(
    "queue_latency",
    "row_id bigint, code string, capture_id bigint, wait_seconds bigint, queued_at timestamp",
    key=("row_id",),
)


def capture_results(captures: DataFrame) -> DataFrame:
    """Classify each capture as usable, throttled or other."""
    result = (
        when(is_usable(), "usable").when(is_throttled(), "throttled").otherwise("other")
    )
    return captures.select("capture_id", "kind", "captured_at", result.alias("result"))


def hourly_counts(run: Run, captures: DataFrame) -> DataFrame:
    """Count deduplicated captures per kind and UTC event-time hour, however late they arrive."""
    hour = timestamp_micros(floor_micros("captured_at", HOUR)).alias("window_start")
    by_hour = captures.dropDuplicates(["capture_id"]).groupBy("kind", hour)
    return by_hour.agg(*_count_aggregates("usable", "throttled", "other"))


def session_counts(run: Run, captures: DataFrame) -> DataFrame:
    """Count captures per session. State never expires, so late data can extend or merge sessions."""
    session = session_window("captured_at", SESSION_GAP)
    by_session = captures.dropDuplicates(["capture_id"]).groupBy("kind", session)
    return by_session.agg(
        F.min("captured_at").alias("session_start"),
        F.max("captured_at").alias("session_end"),
        *_count_aggregates("usable", "throttled"),
    )


def touched_hours(run: Run, arrivals: DataFrame) -> DataFrame:
    """Collect the events that determine queue latency, for each code and hour with queued rows.

    ``moments`` holds the hour's queued rows and captures, plus the first capture within a day after
    it. Each capture is exploded into the preceding hours, so no state row spans an entire code.
    """
    event_hour = floor_micros("time", HOUR)
    is_capture = isnotnull("capture_id")
    first_hour = event_hour - when(is_capture, MAX_WAIT).otherwise(0)
    event = struct("time", "capture_id", "row_id")
    is_in_hour = col("hour") == event_hour
    events = array_append(
        collect_set(when(is_in_hour, event)), F.min(when(~is_in_hour, event))
    )
    return (
        arrivals.withColumn(
            "hour", explode(sequence(first_hour, event_hour, lit(HOUR)))
        )
        .groupBy("code", "hour")
        .agg(array_compact(events).alias("moments"), count("row_id").alias("n_queued"))
        .filter("n_queued > 0")
    )


def update_waits(run: Run, batch: Batch, hours: DataFrame) -> None:
    lookahead_window = Window.partitionBy("code", "hour").orderBy(desc("time"))
    capture = when(isnotnull("capture_id"), struct("time", "capture_id"))
    events = hours.select("code", "hour", inline("moments"))
    matched = events.withColumn("event", F.min(capture).over(lookahead_window))
    batch.upsert(
        QUEUE_LATENCY, compute_wait_intervals(matched.filter("row_id IS NOT NULL"))
    )


def _count_aggregates(*results: str) -> list[Column]:
    result_counts = (
        count_if(col("result") == name).alias(f"n_{name}") for name in results
    )
    return [count("*").alias("n_captures"), *result_counts]


PROGRESS_MONITOR = StreamJob(
    "fetch_progress",
    {PAGE_CAPTURES: capture_results},
    hourly_counts,
    lambda run, batch, hours: batch.upsert(FETCH_PROGRESS, hours),
    reads_once=True,
)
# Each kind has at most 48 sessions a day regardless of capture volume, so a full rewrite is cheap.
SESSION_MONITOR = StreamJob(
    "crawl_sessions",
    {PAGE_CAPTURES: capture_results},
    session_counts,
    lambda run, batch, sessions: batch.replace(CRAWL_SESSIONS, sessions),
    output_mode="complete",
    reads_once=True,
)
LATENCY_MONITOR = StreamJob(
    "queue_latency",
    {WORK_LIST: queue_times, PAGE_CAPTURES: profile_capture_times},
    touched_hours,
    update_waits,
    reads_once=True,
)


def stream_fetch_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Count usable, throttled and other captures per hour and page kind as they arrive."""
    return PROGRESS_MONITOR.backfill(spark, data_dir, out_dir, deliveries).read(
        FETCH_PROGRESS
    )


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Sessionize captures by page kind, counting usable and throttled captures per session."""
    return SESSION_MONITOR.backfill(spark, data_dir, out_dir, deliveries).read(
        CRAWL_SESSIONS
    )


def stream_queue_latency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Measure queue latency by matching the streams of queued places and profile captures."""
    store = LATENCY_MONITOR.backfill(spark, data_dir, out_dir, deliveries)
    return store.read(QUEUE_LATENCY).drop("queued_at")
