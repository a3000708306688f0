"""Store intermediate tables in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="placemill-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/placemill-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    prefix: str,
    spark: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using ``spark`` if given or else its own session.

    Unlike caching, this truncates the lineage. Unlike checkpointing, it gives downstream queries
    column pruning and accurate size statistics for join planning.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, prefix)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
