"""Shared helpers for corpus operators: word counting, document IDs and materialization."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from placemill.operators.joins import lookup
from placemill.operators.sizing import repartition_small_input
from placemill.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def select_texts(
    docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Select ``doc_id`` and ``text`` for every row, replacing null text with an empty string."""
    text = coalesce(docs_df[text_col], lit(""))
    return repartition_small_input(
        docs_df.select(docs_df[id_col].cast("long").alias("doc_id"), text.alias("text"))
    )


def select_texts_with_unique_ids(
    docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Apply ``deduplicate_by_id``, then ``select_texts``."""
    return select_texts(
        deduplicate_by_id(docs_df.select(id_col, text_col), id_col, text_col),
        id_col,
        text_col,
    )


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Keep one row per ID, for operators whose results reference other rows by ID.

    Rows with a null ID cannot be referenced and are dropped. Rows that share an ID are treated as
    duplicates, and the one with the maximum ``content_col`` value is kept. If the IDs are already
    unique, this costs one scan of the ID column and the full rows are not shuffled.
    """
    df = df.filter(df[id_col].isNotNull())
    by_id = df.groupBy(df[id_col].alias("id"))
    if by_id.count().filter("count > 1").isEmpty():
        return df
    row_struct = struct("*")
    sort_key = struct(df[content_col], to_json(row_struct))
    return by_id.agg(max_by(row_struct, sort_key).alias("row")).select("row.*")


def exclude_ids(df: DataFrame, id_col: str, ids_df: DataFrame) -> DataFrame:
    """Drop rows whose ID appears in the single-column ``ids_df``, preserving the schema."""
    return df.join(ids_df, df[id_col] == ids_df[0], "left_anti")


def bounded_sample(
    df: DataFrame, id_col: str, n_rows: int, sample_size: int
) -> DataFrame:
    """Deterministically sample about ``sample_size`` of the ``n_rows`` input rows, never more.

    The sampling filter runs during the scan, so tasks emit little more than the sample itself.
    """
    uniform_hash = xxhash64(id_col) / 2.0**64 + 0.5
    candidates_df = df.filter(uniform_hash * n_rows <= 2 * sample_size + 100)
    return candidates_df.orderBy(uniform_hash, *df.columns).limit(sample_size)


def with_stored_position(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and add each row's zero-based ``position`` in write order.

    A sorted table is stored as numbered files, but Spark may read them in any order. The position
    is therefore derived from the file path and the row index within the file. Rows that are not
    read directly from Parquet are numbered in their current order, with gaps.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed_df = df.select(*columns, metadata["file_path"], metadata["row_index"])
    except AnalysisException:
        return df.select(*columns, monotonically_increasing_id().alias("position"))
    indexed_df = indexed_df.toDF(*columns, "_file", "_row")
    file_window = Window.orderBy(length("_file"), "_file")
    file_offset = (F.sum("count").over(file_window) - col("count")).alias("_before")
    offsets_df = stored(
        indexed_df.groupBy("_file").count().select("_file", file_offset), "file-offsets"
    )
    position = (col("_before") + col("_row")).alias("position")
    return lookup(indexed_df, offsets_df, "_file").select(*columns, position)


def stored(df: DataFrame, step_name: str, compression: str | None = None) -> DataFrame:
    """Materialize an intermediate result to shared storage so that it survives executor loss.

    The step's shuffle files are no longer needed afterwards. If shuffle file cleanup is not
    configured, it is enabled for the rest of the session, matching ``build_session``.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    return materialize(df, step_name, compression=compression)
