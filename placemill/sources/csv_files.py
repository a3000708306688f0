"""A lossless CSV dialect for writing, and a lenient reader for external CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    lit,
    regexp_replace,
    transform,
)

from placemill.functions.csv_record import (
    unquote_field,
    split_raw_fields,
    get_record_error,
)
from placemill.operators.columns import with_column_no_pushdown
from placemill.sources.csv_lines import read_records

# Embedded quotes are doubled. Whitespace and line endings are preserved on both write and read.
LOSSLESS_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to U+0000, which would then be dropped from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": "500000",
}


def read_lenient_csv(
    spark: SparkSession,
    path: str,
    order_column: str = "row_id",
    multi_line: bool = True,
) -> DataFrame:
    """Return only the valid records from ``parse_and_validate_csv``."""
    records = parse_and_validate_csv(spark, path, order_column, multi_line)
    return records.filter("_problem IS NULL").drop("_problem", "_record")


def parse_and_validate_csv(
    spark: SparkSession,
    path: str,
    order_column: str = "row_id",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header as string columns, numbered in file order by ``order_column``.

    Short records are padded with nulls, and invalid bytes become U+FFFD. A record with too many
    fields or malformed quoting has an error in ``_problem`` alongside its raw text in ``_record``,
    and does not affect other records. Large files are split across tasks. If no field contains a
    line break, disable ``multi_line`` to avoid a shuffle.
    """
    columns = spark.read.csv(path, header=True, escape='"').columns
    record = col("_record")
    fields = col("_fields")
    records = read_records(spark, path, multi_line).select(
        col("number").alias(order_column),
        regexp_replace("record", r"\r\z", "").alias("_record"),
    )
    tokenized = with_column_no_pushdown(
        records.filter(record != ""), "_fields", split_raw_fields(record)
    )
    values = transform(fields, lambda field: unquote_field(field))
    # Spark names unnamed columns _c<index>, so do the same to detect header rows.
    as_header = transform(
        values, lambda name, i: coalesce(name, format_string("_c%d", i))
    )
    return tokenized.filter(as_header != lit(columns).cast("array<string>")).select(
        order_column,
        *(unquote_field(get(fields, i)).alias(name) for i, name in enumerate(columns)),
        get_record_error(record, fields, len(columns)).alias("_problem"),
        record,
    )
