"""Helpers for reading, writing and comparing small tables as lists of dicts."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from placemill.plain_sql import load_sql
from placemill.sources.tables import INPUT_TABLES


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. A missing ordering column defaults to the 1-based row number."""
    for table in INPUT_TABLES:
        input_rows = tables.pop(table.name, [])
        rows = [
            {table.columns[0]: row_id, **row}
            for row_id, row in enumerate(input_rows, 1)
        ]
        assert all(set(row) <= set(table.columns) for row in rows)
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    assert not tables
    return str(data_dir)


def link_tables_except(source_dir: str, target_dir: Path, name: str) -> Path:
    """Symlink all tables except ``name`` into ``target_dir`` and return the path for ``name``."""
    for path in Path(source_dir).iterdir():
        if path.stem != name:
            (target_dir / path.name).symlink_to(path)
    return target_dir / f"{name}.parquet"


def write_to_inbox(inbox: Path, name: str, **tables: list[dict]) -> None:
    """Add one Parquet file with the given rows to each specified table in the inbox."""
    for table in INPUT_TABLES:
        if table.name in tables:
            (inbox / table.file_name).mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables[table.name], to_arrow_schema(table.schema)
            )
            pq.write_table(arrow_table, inbox / table.file_name / f"{name}.parquet")


def read_table(data_dir: str, name: str) -> list[dict]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            conn.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return conn.sql(load_sql(name)).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert rows match in any order, including column names, column order and duplicate counts."""
    actual, expected = (
        Counter(
            map(
                _comparable, collect_rows(rows) if isinstance(rows, DataFrame) else rows
            )
        )
        for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows, key=repr)[:2] for rows in (actual - expected, expected - actual)
    )
    assert actual == expected, f"\nUnexpected: {unexpected}\nMissing:    {missing}"


def _comparable(value):
    if isinstance(value, dict):
        return tuple((name, _comparable(item)) for name, item in value.items())
    if isinstance(value, list):
        is_map = all(isinstance(item, tuple) for item in value)
        return tuple(sorted(value) if is_map else map(_comparable, value))
    if isinstance(value, float):
        return round(value, 9)
    if getattr(value, "tzinfo", None):
        return value.replace(tzinfo=None) - value.utcoffset()
    return value
