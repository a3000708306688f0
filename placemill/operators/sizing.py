"""Input size estimates for choosing between small-table and large-table execution plans."""

from pyspark.sql import DataFrame

# Below this size, shuffle task overhead outweighs the gain from parallelism.
_MIN_REPARTITION_BYTES = 512 * 1024

# Target input file bytes per task for operations that hold many values per row in memory.
TASK_BYTES = 2 * 1024 * 1024


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files. Non-file sources are treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def input_file_count(rows: DataFrame) -> int:
    """Return ``len(rows.inputFiles())`` without fetching every file name from the JVM."""
    return len(rows._jdf.inputFiles())


def get_conf_bytes(rows: DataFrame, name: str) -> int:
    """Return a Spark size setting such as '128m' in bytes, or 0 if it is disabled."""
    spark = rows.sparkSession
    value = spark.conf.get(name)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return 0 if value.startswith("-") else java_utils.byteStringAsBytes(value)


def estimate_partition_count(rows: DataFrame) -> int:
    """Return enough partitions to use all cores and limit each to about ``TASK_BYTES`` of input.

    Falls back to the session's shuffle partition count for non-file sources.
    """
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    if size_bytes >= get_conf_bytes(rows, "spark.sql.defaultSizeInBytes"):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, size_bytes // TASK_BYTES)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    Spark's minimum split size is 4 MB, which can mean a second of parsing in one task while the
    other cores are idle. Inputs with enough parallelism are returned unchanged, without a shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    half_utilization_bytes = get_conf_bytes(rows, "spark.sql.files.openCostInBytes") * (
        n_cores // 2
    )
    if _MIN_REPARTITION_BYTES < input_bytes(rows) < half_utilization_bytes:
        return rows.repartition(n_cores)
    return rows
