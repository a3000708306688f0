"""Strict parsing of single CSV records. Spark's ``from_csv`` silently repairs bad quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, length, lit, size, substring, when

from placemill.functions.text import extract_matches, empty_to_null, replace

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]+|"")*+"|(?!")[^,]*),'


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields with quotes intact, stopping at the first badly quoted field."""
    return extract_matches(concat(record, lit(",")), _FIELD_PATTERN, 1)


def get_record_error(record: Column, fields: Column, n_columns: int) -> Column:
    """Validate a record against its raw fields and return an error code, or null if valid."""
    error = when(array_join(fields, ",") != record, "bad_quoting")
    return error.when(size(fields) > n_columns, "too_many_fields")


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field. Return null if it is missing or empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), '""', '"')
    return empty_to_null(when(field.startswith('"'), unquoted).otherwise(field))
