"""Send requests in separately committed slices, so that few are repeated after an interruption."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from placemill.services.calls import RequestPolicy, Service
from placemill.sources.files import Folder
from placemill.sources.scratch import materialize, scratch_folder
from placemill.sources.store import Store
from placemill.sources.tables import Table

# Failed attempts from jobs whose own tables store only successful responses.
REFUSED_CALLS = Table(
    "refused_calls",
    """service string, request string, attempt int, http_status int, body string,
    received_at timestamp""",
)

# Approximate slices per hash partition, so no single task computes the entire running total.
_SLICES_PER_PARTITION = 100


def call_in_slices(
    store: Store,
    label: str,
    service: Service,
    requests: DataFrame,
    key_columns: list[str],
    build_outputs: Callable[[DataFrame], dict[Table, DataFrame]],
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Send all requests, at most ``service.slice_rows`` per commit, and return all responses.

    ``build_outputs`` maps one slice's responses to the rows to append to each table.
    """
    spark = store.spark
    staging_dir = Folder(spark, scratch_folder(spark, label))
    if policy.chain_length:
        sliced = _assign_slices(
            requests, key_columns, policy.chain_length, service.slice_rows
        )
        prepared = service.prepare(sliced).hint("rebalance", "slice")
        writer = prepared.write.partitionBy("slice")
        schema = prepared.drop("slice").schema
    else:
        prepared = service.prepare(requests)
        writer = prepared.write.option("maxRecordsPerFile", service.slice_rows)
        schema = prepared.schema
    writer.parquet(staging_dir / "requests", compression="zstd")
    if policy.chain_length:
        partition_dirs = [
            name for name in staging_dir.names("requests") if name.startswith("slice=")
        ]
        slices = [[staging_dir / f"requests/{name}"] for name in partition_dirs]
    else:
        slices = _group_files_by_slice(
            spark, staging_dir / "requests", service.slice_rows
        )
    for slice_id, paths in enumerate(slices):
        slice_df = spark.read.schema(schema).parquet(*paths)
        responses = service.call(slice_df, key_columns, policy)
        path = staging_dir / f"replies/slice={slice_id}"
        responses.write.parquet(path)
        with store.batch(label) as batch:
            batch.append_all(
                build_outputs(spark.read.schema(responses.schema).parquet(path))
            )
    return spark.read.parquet(staging_dir / "replies").drop("slice")


def get_refused_calls(
    responses: DataFrame, service_name: str, request_column: str
) -> DataFrame:
    failed = responses.filter("NOT http_status <=> 200")
    return failed.withColumns(
        {"service": lit(service_name), "request": col(request_column)}
    )


def _group_files_by_slice(
    spark: SparkSession, path: str, slice_rows: int
) -> list[list[str]]:
    """Pack files into slices of up to ``slice_rows`` rows, as many tasks produce small files."""
    row_counts = spark.read.parquet(path).groupBy("_metadata.file_name").count()
    slices, remaining_capacity = [], 0
    for name, n_rows in sorted(row_counts.collect(), key=lambda row: (-row[1], row[0])):
        if n_rows > remaining_capacity:
            slices.append([])
            remaining_capacity = slice_rows
        slices[-1].append(f"{path}/{name}")
        remaining_capacity -= n_rows
    return slices or [[path]]


def _assign_slices(
    requests: DataFrame, key_columns: list[str], length_column: str, slice_rows: int
) -> DataFrame:
    """Assign slices by cumulative chain length, reserving headroom for each slice's last chain.

    A chain longer than half a slice gets its own, or the headroom would take up most of each slice.
    """
    requests = materialize(requests, "chains")
    short_length = when(col(length_column) * 2 <= slice_rows, col(length_column))
    total_length, max_short_length = requests.agg(
        F.sum(length_column), F.max(short_length)
    ).first()
    partition_id = pmod(
        xxhash64(*key_columns), total_length // (_SLICES_PER_PARTITION * slice_rows) + 1
    )
    window = Window.partitionBy(partition_id).orderBy(key_columns)
    offset = F.sum(short_length).over(window.rowsBetween(Window.unboundedPreceding, -1))
    shared_slice_id = floor(
        zeroifnull(offset) / (slice_rows - (max_short_length or 1) + 1)
    )
    slice_id = when(short_length.isNull(), -row_number().over(window)).otherwise(
        shared_slice_id
    )
    return requests.withColumn(
        "slice", concat_ws("_", partition_id, slice_id * int(total_length > slice_rows))
    )
