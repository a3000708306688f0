"""Manually maintained taxonomy: categories, subcategories, criteria, features and stop words."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    broadcast,
    col,
    count,
    row_number,
    url_encode,
    when,
)

from placemill.functions.arrays import collect_ordered_list
from placemill.functions.text import null_to_empty, trim
from placemill.operators.joins import lookup
from placemill.operators.sizing import input_bytes
from placemill.plans.run import Run
from placemill.sources.tables import TAXONOMY, Table

# Use a broadcast join when the taxonomy's input files are at most this size.
MAX_BROADCAST_BYTES = 4 * 1024 * 1024

CLEAN_LISTS = Table(
    "clean_lists",
    """list_name string, parent_term string, term string, term_pos int, n_entries bigint,
    list string""",
    route_by="list",
)


def trim_entries(taxonomy: DataFrame) -> DataFrame:
    """Trim terms and parents, drop entries without a term, and replace null parents with ''."""
    entries = taxonomy.withColumns(
        {"parent_term": null_to_empty(trim("parent_term")), "term": trim("term")}
    )
    return entries.filter("term != ''")


def deduplicate_terms(taxonomy: DataFrame) -> DataFrame:
    by_term = trim_entries(taxonomy).groupBy("list_name", "parent_term", "term")
    return by_term.agg(
        F.min("entry_id").alias("first_entry"), count("*").alias("n_entries")
    )


def list_terms(taxonomy: DataFrame, list_name: str) -> DataFrame:
    return deduplicate_terms(taxonomy.filter(col("list_name") == list_name))


def term_list(taxonomy: DataFrame, list_name: str) -> Column:
    """Return a scalar subquery with one list's distinct terms as an ordered array."""
    ordered_terms = array_distinct(collect_ordered_list("term", "first_entry"))
    return list_terms(taxonomy, list_name).agg(ordered_terms).scalar()


def build_option_lists(taxonomy: DataFrame) -> DataFrame:
    """Return each listed ``category`` with its ``subcategories`` and ``criteria`` in list order."""
    list_name = col("list_name")
    entries = trim_entries(taxonomy).filter(
        list_name.isin("category", "subcategory", "criterion")
    )
    is_category = list_name == "category"
    category = when(is_category, col("term")).otherwise(col("parent_term"))

    def collect_options(name: str) -> Column:
        return array_distinct(
            collect_ordered_list("term", "entry_id", where=list_name == name)
        )

    return (
        entries.groupBy(category.alias("category"))
        .agg(
            collect_options("subcategory").alias("subcategories"),
            collect_options("criterion").alias("criteria"),
            bool_or(is_category).alias("is_listed"),
        )
        .filter("is_listed")
        .drop("is_listed")
    )


def with_options(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Left join the option lists on ``category``; they are null for unlisted categories."""
    if input_bytes(taxonomy) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(build_option_lists(taxonomy)), "category", "left")
    return lookup(df, build_option_lists(taxonomy), "category")


def taxonomy_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one clean table per list, with terms trimmed, deduplicated and numbered per parent."""
    run = Run(spark, data_dir, out_dir)
    parent_window = Window.partitionBy("list_name", "parent_term").orderBy(
        "first_entry"
    )
    terms = deduplicate_terms(run.load(TAXONOMY)).withColumns(
        {"term_pos": row_number().over(parent_window), "list": url_encode("list_name")}
    )
    with run.store.batch("taxonomy") as batch:
        batch.replace(CLEAN_LISTS, terms)
    return run.store.read(CLEAN_LISTS).drop("list")


def category_option_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect each category's allowed subcategories and scoring criteria as ordered lists."""
    run = Run(spark, data_dir, out_dir)
    return build_option_lists(run.load(TAXONOMY))
