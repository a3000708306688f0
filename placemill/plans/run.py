"""The run context: a job's input tables and output store."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from placemill.operators.sizing import input_file_count
from placemill.plans.ledger.entries import JOB_NAMES
from placemill.sources.files import Folder
from placemill.sources.intake import read_source
from placemill.sources.store import Store
from placemill.sources.tables import OPTIONAL_TABLES, Table

# Number of independent id sequences per job, so that no single task has to number all rows.
_ID_PARTITIONS = 4096


class Run:
    """The input tables ``<data_dir>/<name>.parquet``, and the output store in ``out_dir``.

    Inputs are read-only. Rows that jobs append to an input table, such as ledger entries or
    fetched pages, are written to the store, and ``load`` returns the union of both.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.inputs = Folder(spark, data_dir)
        if not self.inputs.exists():
            raise FileNotFoundError(f"There is no input folder {data_dir}")
        self.store = Store(spark, out_dir)
        self._given: dict[Table, DataFrame] = {}
        self._overlooked: set[str] = set()
        self._last_ids: dict[Table, tuple[set[str], int]] = {}

    def use(self, table: Table, df: DataFrame) -> None:
        """Register ``df`` as the input table, for inputs that are not files in ``data_dir``."""
        self._given[table] = df
        self._last_ids.pop(table, None)

    def use_source(
        self, table: Table, path: str | None, required_cols: Iterable[str]
    ) -> None:
        """Read ``table`` from ``path`` or its default path; fail on missing required columns."""
        if path := path or self._usual_path(table):
            self.use(table, read_source(self.spark, path, table, required_cols))

    def given(self, table: Table) -> DataFrame:
        """Return the input table with its declared schema, excluding rows appended by jobs."""
        if table not in self._given:
            path = self._usual_path(table)
            reader = self.spark.read.schema(table.ddl)
            self.use(table, reader.parquet(path) if path else table.empty(self.spark))
        return self._given[table]

    def given_paths(self, table: Table) -> list[str]:
        """Return the input table's paths, or an empty list if it is missing and not required."""
        return [path] if (path := self._usual_path(table)) else []

    def overlook(self, folders: Iterable[str]) -> None:
        """Exclude these batch folders of the store from the results of ``load``."""
        self._overlooked.update(folders)

    def load(self, table: Table, skipping: Collection[str] = ()) -> DataFrame:
        """Union a table's input and stored rows, without opening the files in ``skipping``."""
        folders = [
            path
            for path in self.store.live_folders(table)
            if path not in self._overlooked
        ]
        input_df = _exclude_files(self.given(table), skipping)
        if not folders:
            return input_df
        stored_df = _exclude_files(self.store.scan(table, folders), skipping)
        return input_df.unionByName(stored_df.drop("batch"))

    def continuing(
        self,
        table: Table,
        df: DataFrame,
        key_cols: list[str],
        job_index: int = 0,
        last_id: DataFrame | None = None,
    ) -> DataFrame:
        """Assign unique ids above the maximum id of ``table`` to new rows unique on ``key_cols``.

        Rows that share the first key column, expected to be few, are ordered by the other key
        columns. Ids are deterministic, so a retried task reproduces them, and jobs with a different
        ``job_index`` get different ids even when running concurrently. Pass the single-value
        DataFrame ``last_id`` to avoid scanning the table's ids.
        """
        id_column = table.columns[0]
        n_buckets = _ID_PARTITIONS * len(JOB_NAMES)
        if last_id is None:
            last_id = self.load(table).select(F.max(id_column))
        offset = last_id.toDF("id").selectExpr(f"greatest(id, 0) div {n_buckets}")
        bucket = (
            pmod(xxhash64(key_cols[0]), _ID_PARTITIONS) + job_index * _ID_PARTITIONS
        )
        row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(key_cols))
        return df.withColumn(
            id_column, (offset.scalar() + row_number) * n_buckets + bucket
        )

    def last_id(self, table: Table) -> DataFrame:
        """Return the maximum id for multi-batch jobs, scanning only data not read by prior calls."""
        folders = set(self.store.live_folders(table))
        id_column = table.columns[0]
        cached = self._last_ids.get(table)
        seen_folders, max_id = cached or (set(), 0)
        ids = (table.empty(self.spark) if cached else self.given(table)).select(
            id_column
        )
        if new_folders := sorted(folders - seen_folders):
            ids = ids.union(self.store.scan(table, new_folders).select(id_column))
        max_id = max(max_id, ids.agg(F.max(id_column)).first()[0] or 0)
        self._last_ids[table] = folders, max_id
        return self.spark.sql(f"SELECT {max_id:d}L")

    def _usual_path(self, table: Table) -> str | None:
        """Return the default input path, or None if a missing table is optional or in the store."""
        if not self.inputs.exists(table.file_name):
            if table in OPTIONAL_TABLES or self.store.live_folders(table):
                return None
        return self.inputs / table.file_name


def _exclude_files(df: DataFrame, paths: Collection[str]) -> DataFrame:
    if not (paths and input_file_count(df)):
        return df
    return df.filter(~col("_metadata.file_path").isin(list(paths)))
