"""Read and write tables bucketed and sorted by a key, so joins on that key don't shuffle them.

Spark reads bucketing metadata only from its catalog, so each folder is registered under a temporary
table name while it is read or written. The bucket count is stored in a marker file in the folder,
so no persistent metastore is required.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from placemill.sources.files import Folder
from placemill.sources.tables import Table

MIN_BUCKETS = 8
BUCKET_BYTES = 256 * 1024**2

# The largest power of two that Spark accepts by default.
_MAX_BUCKETS = 2**16
_BUCKET_COUNT_PREFIX = "_buckets-"


def choose_bucket_count(n_bytes: int) -> int:
    """Return a power-of-two bucket count, so a table is only rebucketed when its size doubles."""
    return min(
        max(MIN_BUCKETS, 2 ** (n_bytes // BUCKET_BYTES).bit_length()), _MAX_BUCKETS
    )


def read_bucket_count(folder: Folder) -> int:
    (marker_file,) = folder.matching(f"{_BUCKET_COUNT_PREFIX}*")
    return int(marker_file.removeprefix(_BUCKET_COUNT_PREFIX))


def write_bucketed(rows: DataFrame, folder: Folder, key: str, n_buckets: int) -> None:
    """Write ``rows`` bucketed and sorted by ``key``.

    Input that is hash-partitioned by ``key`` into ``n_buckets`` produces one file per bucket.
    """
    with _temp_external_table(rows.sparkSession) as table_name:
        writer = rows.write.format("parquet").bucketBy(n_buckets, key).sortBy(key)
        writer.saveAsTable(table_name, path=folder.absolute_path())
    folder.touch(f"{_BUCKET_COUNT_PREFIX}{n_buckets}")


def read_bucketed(spark: SparkSession, folder: Folder, table: Table) -> DataFrame:
    location = folder.absolute_path().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_external_table(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({table.ddl}) USING parquet
            CLUSTERED BY (`{table.bucket_by}`) SORTED BY (`{table.bucket_by}`)
            INTO {read_bucket_count(folder)} BUCKETS LOCATION '{location}'""")
        return spark.table(table_name).select(table.columns)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"placemill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
