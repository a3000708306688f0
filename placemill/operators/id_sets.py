"""Exact sets of row IDs, stored as bitmap tables with one bit per ID.

A high-water mark only tracks processed rows if they arrive in order. A bitmap also handles
out-of-order arrivals, using one ``word``/``bits`` row per 64 consecutive IDs. The union of two
bitmap tables is the union of their sets, so a persisted set can be updated by appending.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    zeroifnull,
)

from placemill.operators.columns import ColumnNames, to_name_list
from placemill.operators.dedupe import union_all
from placemill.operators.joins import lookup
from placemill.sources.scratch import materialize


def build_id_set(df: DataFrame, id_column: str, by: ColumnNames = ()) -> DataFrame:
    """Build a bitmap of the non-null IDs, optionally one per value of ``by``."""
    word_index, mask = _word_index_and_mask(id_column)
    grouped = df.filter(word_index.isNotNull()).groupBy(
        *to_name_list(by), word_index.alias("word")
    )
    return grouped.agg(bit_or(mask).alias("bits"))


def filter_unseen_rows(df: DataFrame, id_column: str, seen_ids: DataFrame) -> DataFrame:
    """Return the rows with an ID that is not in the ``seen_ids`` bitmap.

    The set difference is computed first, which reads only the ID column. When few rows are new,
    the difference is small and those rows can be selected at scan time.
    """
    bitmaps = union_all(
        [build_id_set(df, id_column), seen_ids.selectExpr("word", "bits AS seen")]
    )
    unseen_bits = bit_or("bits").bitwiseAND(bitwise_not(zeroifnull(bit_or("seen"))))
    unseen_ids = bitmaps.groupBy(col("word").alias("_word")).agg(
        unseen_bits.alias("_bits")
    )
    unseen_ids = materialize(unseen_ids.filter("_bits != 0"), "unseen-ids")
    word_index, mask = _word_index_and_mask(id_column)
    candidates = lookup(
        df.withColumn("_word", word_index), unseen_ids, "_word", "inner"
    )
    return candidates.filter(col("_bits").bitwiseAND(mask) != 0).drop("_word", "_bits")


def _word_index_and_mask(id_column: str) -> tuple[Column, Column]:
    row_id = col(id_column).cast("long")
    mask = call_function("shiftleft", lit(1).cast("long"), pmod(row_id, 64).cast("int"))
    return shiftright(row_id, 6), mask
