"""Ingest Parquet or CSV source files that use either current or legacy column names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from placemill.operators.columns import require_columns
from placemill.operators.dedupe import union_all
from placemill.sources.csv_files import read_lenient_csv
from placemill.sources.tables import (
    BRAND_IMAGES,
    BRAND_REVIEWS,
    BRANDS,
    SEARCHES,
    TAXONOMY,
    Table,
)

# Maps legacy column names to current ones. If a file has several aliases, the first is used.
LEGACY_COLUMN_NAMES = {
    BRANDS: {
        "address": "fulladdress",
        "brand_name": "orignalname",
        "price": "price_levels",
        "embed_url": "emble",
        "star": "rating",
        "num": "num_reviews",
        "gg_url": "map_url",
        "hour": "hour_text",
    },
    BRAND_REVIEWS: {
        "content": "review",
        "reviews": "review",
        "status": "status_text",
        "time": "time_text",
    },
    BRAND_IMAGES: {"type": "image_type"},
    SEARCHES: {"query": "query_text"},
}


def read_source(
    spark: SparkSession, path: str, table: Table, needed: Iterable[str]
) -> DataFrame:
    """Read Parquet, or CSV if the path ends in .csv, and conform it to the schema of ``table``."""
    if path.endswith(".csv"):
        df = read_lenient_csv(spark, path, order_column="_file_order")
    else:
        df = spark.read.parquet(path)
    return conform_to_schema(df, table, needed)


def read_list_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read the taxonomy from one CSV per list. Each line holds a term, or a parent and a term."""
    list_dfs = []
    for list_index, (list_name, path) in enumerate(paths.items()):
        df = read_lenient_csv(spark, path)
        order, *parents, term = (df[i] for i in range(len(df.columns)))
        parent = parents[0] if parents else lit(None).cast("string")
        entries = df.select(
            order * len(paths) + list_index, lit(list_name), parent, term
        )
        list_dfs.append(entries.toDF(*TAXONOMY.columns))
    return union_all(list_dfs)


def conform_to_schema(df: DataFrame, table: Table, needed: Iterable[str]) -> DataFrame:
    """Rename and cast columns to the schema of ``table``; raise if a ``needed`` column is missing.

    Other missing columns and unparseable values become null. If the table's order column is
    missing, it is generated from the file order.
    """
    for legacy_name, current_name in LEGACY_COLUMN_NAMES.get(table, {}).items():
        if legacy_name in df.columns and current_name not in df.columns:
            df = df.withColumnRenamed(legacy_name, current_name)
    if table is BRANDS and {"phone", "phone_code", "emble"} <= set(df.columns):
        df = _normalize_brand_fields(df)
    order_column = table.columns[0]
    if order_column not in df.columns:
        has_file_order = "_file_order" in df.columns
        order = col("_file_order") if has_file_order else monotonically_increasing_id()
        df = df.withColumn(order_column, order)
    require_columns(df, needed, f"The source of {table.name}")
    dtypes = dict(df.dtypes)
    return df.select(
        [
            _cast_to_declared_type(field, dtypes.get(field.name))
            for field in table.schema
        ]
    )


def _normalize_brand_fields(brands: DataFrame) -> DataFrame:
    """Prefix phones with the country code and wrap bare URLs in an iframe, as in the main file."""
    country_code = regexp_extract("phone_code", "[0-9]+", 0)
    is_bare_url = col("emble").startswith("http")
    iframe_html = concat(lit('<iframe src="'), "emble", lit('"></iframe>'))
    return brands.withColumns(
        {
            "phone": coalesce(
                concat(lit("+"), country_code, lit(" "), "phone"), "phone"
            ),
            "emble": when(is_bare_url, iframe_html).otherwise(col("emble")),
        }
    )


def _cast_to_declared_type(field: StructField, source_type: str | None) -> Column:
    """Cast a column to its declared type, parsing strings as JSON for array and struct fields."""
    value = col(field.name) if source_type else lit(None)
    if source_type == "string" and isinstance(field.dataType, ArrayType | StructType):
        value = from_json(value, field.dataType)
    elif source_type == "string" and isinstance(field.dataType, IntegralType):
        # Tools without nullable integers write whole numbers as 25.0.
        value = regexp_replace(value, r"\.0*\z", "")
    return value.try_cast(field.dataType.simpleString()).alias(field.name)
