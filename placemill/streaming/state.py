"""Unbounded keyed state whose cost per micro-batch does not grow with the state size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    col,
    current_timestamp,
    isnotnull,
    lit,
    min_by,
)

from placemill.operators.dedupe import union_all
from placemill.sources.files import Folder

_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    # The default state store keeps all keys on the heap. RocksDB keeps them on executor disks.
    f"{_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    # Upload only the changed keys in each micro-batch. Snapshots are taken in the background.
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise Spark runs both sides of a union in one task, which can open only one state store.
    "spark.sql.unionOutputPartitioning": "false",
    # Merge sessions within each partition first, so that no task receives all rows for a key.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a mounted disk, the default checkpoint file manager spawns several processes per file.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


def create_stateful_session(spark: SparkSession, state_dir: Folder) -> SparkSession:
    """Clone the session and configure it for streaming state stored in ``state_dir``.

    Existing session settings take precedence. The shuffle partition count is fixed when the state
    is first created and defaults to one per core.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    disk_conf = (
        _MOUNTED_DISK_SETTINGS if state_dir.absolute_path().startswith("file:") else {}
    )
    for name, value in (STATE_SETTINGS | shuffle_conf | disk_conf).items():
        session.conf.set(name, spark.conf.get(name, None) or value)
    return session


def track_first_row_changes(
    stream: DataFrame, key: str, order_by: str, fixed: Sequence[str] = ()
) -> DataFrame:
    """Track the row with the minimum ``order_by`` for each key, regardless of arrival order.

    The ``fixed`` columns are constant per key. They are emitted when the key is first seen and are
    never stored in state, so they may be large. Pass each micro-batch of the result to
    ``get_first_rows``.
    """
    # In a streaming query this is the micro-batch timestamp, which stays the same on replay.
    batch_time = current_timestamp()
    state_cols = [name for name in stream.columns if name not in (key, *fixed)]
    by_key = stream.withColumn("_arrived", batch_time).groupBy(key)
    first_df = by_key.agg(
        *(min_by(name, order_by).alias(name) for name in (*state_cols, "_arrived"))
    )
    updated_df = first_df.filter(col("_arrived") == batch_time).drop("_arrived")
    new_df = (
        stream.select(key, *fixed).dropDuplicates([key]).withColumn("is_new", lit(True))
    )
    return union_all([updated_df, new_df])


def get_first_rows(changes: DataFrame, key: str) -> DataFrame:
    """Merge a micro-batch of changes into one row per key.

    Either the key ``is_new``, or its first row arrived late and has null ``fixed`` columns.
    """
    aggs = (
        any_value(name, True).alias(name) for name in changes.columns if name != key
    )
    return changes.groupBy(key).agg(*aggs).withColumn("is_new", isnotnull("is_new"))
