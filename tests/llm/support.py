"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placemill.llm.corpus import WORD_PATTERN

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """size count kept keep_id label member bucket position row id hash shard block ids key
    digest component_id verdict grade start bytes part event a.b _range""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "ÉCOLE École école",
    "a b \x1c c d\x85e",
    "nul\0byte 😀 \U0010ffff 梦",
    "  two  blanks  ",
]


def table(spark: SparkSession, rows, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (name for name in CONFLICTING_COLUMNS if name not in df.columns)
    return df.select("*", *(lit("x").alias(name) for name in extra_cols))


def documents(spark: SparkSession, texts, extra_rows=()) -> DataFrame:
    """Build a multi-partition DataFrame of texts with ids from 0 and conflicting column names."""
    df = table(spark, [*enumerate(texts), *extra_rows], "doc_id long, text string")
    return with_conflicting_columns(df.repartition(3))


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, ascii_lower(text))


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(50)}"
    return " ".join(words)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
