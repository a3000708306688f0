"""Assemble records from the lines of malformed CSV files, reading each file in parallel.

A line that ends inside quotes is merged with the following lines only if they complete its record.
Otherwise it is a malformed record on its own, and the next line starts a new record.

Whether a line continues a record therefore depends on one bit of prior state: whether a quote is
open. Each line sets, toggles or preserves this quote state, and so does any *block* of lines. Each
task summarizes its blocks this way, and the summaries alone determine which blocks start in the
middle of a record. The leading lines of those blocks are reassigned to the block where the record
started, after which every block can be processed independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    zeroifnull,
)

from placemill.functions.arrays import collect_ordered_list
from placemill.functions.text import null_to_default
from placemill.sources.scratch import materialize

# A block is up to this many lines of one file split. A compressed file is a single split.
BLOCK_LINES = 2**18

_OPEN_QUOTED_FIELD = r'"(?:[^"]+|"")*+'
_CLOSED_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!")[^,]*+)'
_OPEN_RECORD = rf"\A(?:{_CLOSED_FIELD},)*+{_OPEN_QUOTED_FIELD}\z"
_COMPLETE_RECORD = rf"\A(?:{_CLOSED_FIELD},)*+{_CLOSED_FIELD}\r?\z"


def read_records(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Return each ``record`` with the zero-based ``number`` of its first line.

    Lines are numbered across files in name order, and the result doesn't depend on how the files
    are split. With ``multi_line`` disabled, each line is a record and no text is shuffled.
    """
    lines = materialize(_read_classified_lines(spark, path, multi_line), "csv-lines")
    numbered = lines.join(materialize(_summarize_blocks(lines), "csv-blocks"), "block")
    numbered = numbered.withColumn("number", expr("block_number + at - first_at"))
    if not multi_line:
        return numbered.selectExpr("number", "line AS record")
    target_block = when(expr("at <= handed_over_to"), col("earlier_block"))
    numbered = numbered.withColumn("home", coalesce(target_block, "block_number"))
    flagged = _with_continuation_flag(numbered, "home", "number")
    start_marker = when(~col("continues"), col("number"))
    record_start = F.max(start_marker).over(
        _cumulative_window("home", col("number"), Window.currentRow)
    )
    by_record = flagged.withColumn("start", record_start).groupBy("home", "start")
    records = by_record.agg(
        array_join(collect_ordered_list("line", "number"), "\n").alias("record")
    )
    return records.selectExpr("start AS number", "record")


def _read_classified_lines(
    spark: SparkSession, path: str, multi_line: bool
) -> DataFrame:
    """Read each line with its ``block``, its position (``at``) and its effect on the quote state.

    ``closes`` is true if the line would complete an open record, false if it would make the record
    malformed, and null if the record would stay open. ``sets`` is the state after the line, when
    that is independent of the previous state. ``flips`` is 1 if the line toggles the state.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("at"),
        make_valid_utf8("value").alias("line"),
    )
    line = col("line")
    opens = col("opens")
    closes = col("closes")
    has_quote = line.contains('"') & multi_line
    as_continuation = concat(lit('"'), line)
    ends_record = has_quote & ~as_continuation.rlike(_OPEN_RECORD)
    block = struct(
        "file_path", "file_block_start", expr(f"at div {BLOCK_LINES} AS part")
    )
    classified = lines.select(
        block.alias("block"),
        "at",
        line,
        (has_quote & line.rlike(_OPEN_RECORD)).alias("opens"),
        when(ends_record, as_continuation.rlike(_COMPLETE_RECORD)).alias("closes"),
    )
    toggles_state = opens & null_to_default(closes, False)
    preserves_state = ~opens & closes.isNull()
    new_state = when(~toggles_state & ~preserves_state, opens.cast("int"))
    return classified.withColumns(
        {"sets": new_state, "flips": toggles_state.cast("int")}
    ).drop("opens")


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return each block's first line number, the lines to reassign and their target block."""

    def position_if(condition: Column) -> Column:
        return when(condition, col("at"))

    end_pos = position_if(isnotnull("closes"))
    set_pos = position_if(isnotnull("sets"))
    summaries = lines.groupBy("block").agg(
        count("*").alias("n_lines"),
        F.min("at").alias("first_at"),
        coalesce(F.min(end_pos), F.max("at")).alias("first_end"),
        min_by("closes", end_pos).alias("closes"),
        max_by("sets", set_pos).alias("sets"),
        null_to_default(F.max(set_pos), -1).alias("last_set"),
        collect_list(position_if(col("flips") > 0)).alias("flips"),
    )
    summaries = summaries.withColumn(
        "flips", expr("size(filter(flips, at -> at > last_set))")
    )
    line_offset = F.sum("n_lines").over(Window.orderBy("block")) - col("n_lines")
    numbered = summaries.withColumn("block_number", line_offset)
    is_continuation = col("continues")
    block_number = col("block_number")
    has_record_boundary = ~is_continuation | isnotnull("closes")
    target_block = F.max(when(has_record_boundary, block_number)).over(
        _cumulative_window("block.file_path", block_number, -1)
    )
    return _with_continuation_flag(numbered, "block.file_path", "block_number").select(
        "block",
        block_number,
        "first_at",
        target_block.alias("earlier_block"),
        when(is_continuation, col("first_end")).alias("handed_over_to"),
    )


def _with_continuation_flag(df: DataFrame, partition_by: str, order: str) -> DataFrame:
    """Add ``continues``: whether a line or block continues an open record that will close."""
    preceding = _cumulative_window(partition_by, col(order), -1)
    with_flip_counts = df.withColumn(
        "flips_before", zeroifnull(F.sum("flips").over(preceding))
    )
    base_state = last(col("sets") - col("flips_before"), ignorenulls=True).over(
        preceding
    )
    in_quotes = pmod(zeroifnull(base_state) + col("flips_before"), 2) == 1
    lookahead = _cumulative_window(partition_by, desc(order), Window.currentRow)
    will_close = null_to_default(
        last("closes", ignorenulls=True).over(lookahead), False
    )
    return with_flip_counts.withColumn("continues", in_quotes & will_close)


def _cumulative_window(partition_by: str, order: Column, frame_end: int) -> WindowSpec:
    window = Window.partitionBy(partition_by).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
