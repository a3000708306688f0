"""Helpers for selecting, validating and masking columns, and for blocking predicate pushdown."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, lit

ColumnNames = str | Sequence[str]


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def to_name_list(columns: ColumnNames) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


def require_columns(
    df: DataFrame, columns: Iterable[str], table_label: str = "The table"
) -> None:
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_label} lacks the columns {', '.join(missing)}"
        )


def project_strict(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly these columns in order, or raise an error listing all missing ones."""
    require_columns(df, columns)
    return df.selectExpr(*(f"`{name}`" for name in columns))


def mask_columns(
    df: DataFrame, columns: Iterable[str], mask: str = "*****"
) -> DataFrame:
    """Set the columns to a constant mask, adding any that do not exist."""
    return df.withColumns(dict.fromkeys(columns, lit(mask)))


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed page, so that it is evaluated once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push a filter below the generator that produces the filtered column.
    """
    return df.withColumn(name, array(expr)).withColumn(name, explode_outer(name))
