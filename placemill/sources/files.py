"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class FileVersion(NamedTuple):
    """Metadata identifying one version of a file. ``path`` matches ``_metadata.file_path``."""

    path: str
    size: int
    modified: int


class Folder:
    """A folder on a Hadoop file system. Methods take relative paths and never delete data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def is_folder(self, name: str) -> bool:
        return (
            self.exists(name)
            and self._files.getFileStatus(self._path(name)).isDirectory()
        )

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._path(name)
        if not self._files.exists(path):
            return []
        return self._names_of(self._files.listStatus(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern such as 'part-*'."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return self._names_of(self._files.listStatus(self._path(""), glob_filter))

    def size(self, name: str) -> int:
        """Return the total size of a subfolder in bytes, or 0 if it does not exist."""
        if not self.exists(name):
            return 0
        return self._files.getContentSummary(self._path(name)).getLength()

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._path("")).toString()

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._path(name))

    def touch(self, name: str) -> None:
        """Create an empty file; fail if it exists."""
        self._files.create(self._path(name), False).close()

    def _names_of(self, statuses) -> list[str]:
        """Fetch all names from the JVM as one string; per-entry calls are slow on large listings."""
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return sorted(
            path.rpartition("/")[2]
            for path in path_seq.mkString("\0").split("\0")
            if path
        )

    def _path(self, name: str):
        return self._path_class(self / name)


def list_file_versions(spark: SparkSession, paths: list[str]) -> list[FileVersion]:
    """Recursively list the data files at the given paths without reading their contents."""
    if not paths:
        return []
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    metadata = files.select("_metadata.*").selectExpr(
        "file_path", "file_size", "unix_micros(file_modification_time)"
    )
    return list(map(FileVersion._make, metadata.collect()))


def file_versions_to_df(
    spark: SparkSession,
    files: Iterable[NamedTuple],
    ddl: str = "path string, size bigint, modified bigint",
) -> DataFrame:
    """Convert file metadata records to a single-partition DataFrame."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [file._asdict() for file in files], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)
