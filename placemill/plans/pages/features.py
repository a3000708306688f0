"""Extract each brand's features and their section headings from About pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    flatten,
    forall,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from placemill.functions.html import every, first, present
from placemill.functions.text import replace_newlines, null_to_empty, trim
from placemill.operators.dedupe import union_all
from placemill.plans.content.taxonomy import list_terms
from placemill.plans.ledger.entries import SUCCESS
from placemill.plans.ledger.state import read_ledger
from placemill.plans.pages.captures import get_current_main_pages, read_pages
from placemill.plans.pages.job import PageJob, explode_routed
from placemill.plans.run import Run
from placemill.sources.scratch import materialize
from placemill.sources.tables import BRANDS, PAGE_CAPTURES, TAXONOMY, Table

# CSS selectors for the provider's markup.
LAYOUT = {
    "panel": present("div.m6QErb"),
    "sections": every(
        "div.iP2t7d", heading=first("h2.iL3Qke"), entries=every("div.iNvpkb")
    ),
    # Lodging pages have a flat list instead of sections.
    "amenities": every("div.CK16pd span.gSamH"),
}
LODGING_HEADING = "Amenities"

BRAND_FEATURES = Table(
    "brand_features",
    "code string, feature_pos int, main_feature string, feature string, route string",
    route_by="route",
)


def feature_rows(pending: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per feature. Pages missing the panel or a section heading route to failed."""
    pages = read_pages(
        pending.join(get_current_main_pages(captures, "about"), "code"), LAYOUT
    )
    sections = col("page.sections")
    is_valid = col("page.panel") & forall(
        sections, lambda section: section["heading"].isNotNull()
    )
    amenities = transform(
        "page.amenities", lambda text: _feature_struct(lit(LODGING_HEADING), trim(text))
    )
    section_features = flatten(transform(sections, _section_features))
    features = when(size(sections) > 0, section_features).otherwise(amenities)
    return explode_routed(pages, features, is_valid, "feature_pos", "code").select(
        "code",
        "feature_pos",
        *(
            null_to_empty(f"item.{name}").alias(name)
            for name in ("main_feature", "feature")
        ),
        "route",
    )


FEATURES_JOB = PageJob("features", BRANDS, ("code",), BRAND_FEATURES, feature_rows)


def brand_features_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Parse pending brands' About pages into feature rows."""
    return FEATURES_JOB.launch(spark, data_dir, out_dir, source).store.read(
        BRAND_FEATURES
    )


def compare_with_catalog(features: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return brand coverage for each heading and feature in the extracted data or the catalog."""
    extracted = features.select("main_feature", "feature", "code").distinct()
    catalog = list_terms(taxonomy, "feature").selectExpr(
        "parent_term AS main_feature", "term AS feature", "true AS is_listed"
    )
    total_brands = features.agg(count_distinct("code")).scalar()
    return (
        union_all([extracted, catalog])
        .groupBy("main_feature", "feature")
        .agg(
            (count("is_listed") > 0).alias("is_listed"), count("code").alias("n_brands")
        )
        .withColumn("brand_share", try_divide("n_brands", total_brands))
    )


def feature_catalog_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Identify stored or pending features missing from the catalog, and unused catalog entries."""
    run = Run(spark, data_dir, out_dir)
    pending = FEATURES_JOB.pending(run.load(BRANDS), read_ledger(run))
    extracted = feature_rows(pending, run.load(PAGE_CAPTURES))
    new_features = materialize(extracted.filter(col("route") == SUCCESS), "features")
    features = new_features.unionByName(run.store.read(BRAND_FEATURES, SUCCESS))
    return compare_with_catalog(features, run.load(TAXONOMY))


def _feature_struct(heading: Column, feature: Column) -> Column:
    return struct(heading.alias("main_feature"), feature.alias("feature"))


def _section_features(section: Column) -> Column:
    heading = trim(section["heading"])
    return transform(
        section["entries"],
        lambda text: _feature_struct(heading, replace_newlines(trim(text))),
    )
