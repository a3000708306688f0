"""Configure the Spark session and run independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins on hot keys are written so that AQE can split their skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark otherwise averages block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Without this, Spark re-sorts a bucketed table for every join even though its files are sorted.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Every step is materialized, so with cleanup a job only needs disk for its largest shuffle.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A multi-job run or a single micro-batch generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("placemill")
    return builder.config(map=SETTINGS | (overrides or {})).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently, so that straggler tasks don't leave the cluster idle.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
