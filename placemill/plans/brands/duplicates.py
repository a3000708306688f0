"""Detect duplicate businesses that were collected under different codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    translate,
    when,
)

from placemill.functions import urls
from placemill.functions.text import delete, empty_to_null
from placemill.operators.components import connected_components
from placemill.operators.joins import lookup
from placemill.plans.ledger.entries import is_valid_code
from placemill.plans.run import Run
from placemill.sources.tables import BRANDS

MIN_PHONE_DIGITS = 7


def build_match_edges(brands: DataFrame) -> DataFrame:
    """Build edges ``a``-``b`` between codes that share a place id, feature id or phone.

    Each code is linked only to the minimum code with the same identifier, rather than pairwise.
    """
    phone = delete("phone", "[^0-9]+")
    identifiers = {
        "place:": empty_to_null("place_id"),
        "feature:": translate(urls.feature_id("map_url"), "ABCDEFX", "abcdefx"),
        "phone:": when(length(phone) >= MIN_PHONE_DIGITS, phone),
    }
    match_keys = array(
        *(concat(lit(prefix), value) for prefix, value in identifiers.items())
    )
    code_identifiers = brands.select(
        "row_id", col("code").alias("a"), explode(match_keys).alias("identifier")
    )
    shared_identifiers = (
        code_identifiers.groupBy("identifier")
        .agg(F.min("a").alias("b"), F.max("a").alias("greatest"))
        .filter("b != greatest")
    )
    edges = lookup(
        code_identifiers, shared_identifiers, "identifier", "inner", salt_by="row_id"
    )
    return edges.filter("a != b").select("a", "b").distinct()


def cluster_brands(brands: DataFrame) -> DataFrame:
    """Return each valid code with its cluster's minimum code and size."""
    brands = brands.filter(is_valid_code())
    members = connected_components(build_match_edges(brands)).withColumnRenamed(
        "node", "code"
    )
    clusters = members.groupBy("component").agg(
        F.min("code").alias("least"), count("*").alias("n")
    )
    clustered = lookup(members, clusters, "component", salt_by="code")
    codes = brands.select("code").distinct()
    return codes.join(clustered, "code", "left").selectExpr(
        "code",
        "coalesce(least, code) AS cluster_code",
        "coalesce(n, 1) AS cluster_size",
    )


def duplicate_brand_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster codes of the same business, matched directly or transitively by id or phone."""
    run = Run(spark, data_dir, out_dir)
    return cluster_brands(run.load(BRANDS))
