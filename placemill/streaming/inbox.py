"""The landing directory where workers write Parquet files, one ``<table>.parquet`` folder per table.

The input tables use the same layout, so they can also be streamed in place.
"""

from pyspark.sql import DataFrame, SparkSession

from placemill.sources.files import Folder
from placemill.sources.tables import Table


class Inbox:
    """A file source. ``max_bytes_per_batch`` splits a backlog into micro-batches, oldest first."""

    def __init__(
        self, spark: SparkSession, path: str, max_bytes_per_batch: int | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        # By default Spark ignores a file that is a week older than the newest one it has seen.
        self._options = {"maxFileAge": "36500d"}
        if max_bytes_per_batch:
            self._options["maxBytesPerTrigger"] = max_bytes_per_batch

    def stream(self, table: Table, spark: SparkSession | None = None) -> DataFrame:
        """Read the table as a stream. Its path may be a folder or a file, or may not exist yet."""
        name = table.file_name
        # Spark's file source requires an existing directory unless the path is a glob pattern.
        path = self.folder / (name if self.folder.is_folder(name) else f"{{{name}}}")
        reader = (
            (spark or self.spark).readStream.schema(table.ddl).options(**self._options)
        )
        return reader.parquet(path).selectExpr(*table.columns)
