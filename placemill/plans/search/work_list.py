"""The work list: places queued for collection, each identified by a stable code."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    min_by,
    overlay,
    regexp_replace,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from placemill.functions import urls
from placemill.functions.text import null_to_default
from placemill.operators.dedupe import union_all
from placemill.operators.joins import overlay_first_match
from placemill.operators.sizing import repartition_small_input
from placemill.plans.ledger.entries import is_valid_code
from placemill.plans.run import Run
from placemill.plans.search.listings import (
    LISTINGS,
    build_listings,
    resolve_pending_search_links,
)
from placemill.sources.scratch import materialize
from placemill.sources.tables import BRANDS, WORK_LIST, Table

MERGED_WORK_LIST = Table(
    "merged_work_list",
    "place_id string, code string, map_url string, origin string, times_found bigint",
)
UNUSABLE_WORK_ROWS = Table(
    "unusable_work_rows",
    """row_id bigint, search_id bigint, link_pos int, code string, place_id string, map_url string,
    problem string""",
)


def deterministic_uuid(seed: Column) -> Column:
    """Derive a version-4 UUID from a hash of ``seed``, so a retried task generates the same one."""
    digest = sha2(seed, 256)
    variant = translate(substring(digest, 64, 1), "0123456789abcdef", "89ab" * 4)
    formatted = regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{4})(.{12}).*", "$1-$2-4$3-$4-$5"
    )
    return overlay(formatted, variant, 20)


def merge_listings(
    work_list: DataFrame, previous_merge: DataFrame, listings: DataFrame
) -> DataFrame:
    """Merge the work list, the previous merge result and the listings into one row per place.

    The work list's code takes precedence over the previous merge's. A place with neither is
    assigned a new code.
    """
    candidates = [
        work_list.filter(is_valid_code()).selectExpr(
            "place_id", "code", "map_url", "'existing' origin", "0 source", "row_id"
        ),
        previous_merge.selectExpr("place_id", "code", "map_url", "origin", "1 source"),
        listings.selectExpr(
            "place_id",
            "map_url",
            "'new' origin",
            "2 source",
            "search_id row_id",
            "link_pos",
        ),
    ]
    first_candidate = min_by(
        struct("code", "map_url", "origin"), struct("source", "row_id", "link_pos")
    )
    places = (
        union_all(candidates)
        .filter("place_id != ''")
        .groupBy("place_id")
        .agg(first_candidate.alias("first"), count("link_pos").alias("times_found"))
        .select(
            "place_id",
            "first.*",
            "times_found",
            deterministic_uuid(col("place_id")).alias("drawn"),
        )
    )
    # A generated code can collide with a row that lost its place id. If so, add a per-run salt.
    existing_codes = work_list.selectExpr("code AS drawn", "true AS taken").distinct()
    salted_code = deterministic_uuid(concat("place_id", lit(uuid.uuid4().hex)))
    code = coalesce("code", when(col("taken"), salted_code), "drawn")
    return (
        places.join(existing_codes, "drawn", "left")
        .withColumn("code", code)
        .drop("drawn", "taken")
    )


def find_unusable_rows(work_list: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the rows of either input that the merge rejects, with the reason in ``problem``."""
    combined = union_all([work_list, listings])
    reject_reason = when(
        null_to_default(col("place_id") == "", True), "no_place_id"
    ).when(
        isnotnull("row_id") & ~null_to_default(is_valid_code(), False), "invalid_code"
    )
    return combined.withColumn("problem", reject_reason).filter("problem IS NOT NULL")


def store_work_list(run: Run, listings: DataFrame) -> None:
    """Overwrite the merged work list and the table of rows that could not be merged."""
    work_list = run.load(WORK_LIST)
    with run.store.batch("work_list") as batch:
        merged = merge_listings(work_list, run.store.read(MERGED_WORK_LIST), listings)
        unusable = find_unusable_rows(work_list, listings)
        batch.replace_all({MERGED_WORK_LIST: merged, UNUSABLE_WORK_ROWS: unusable})


def work_list_upsert_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert stored and pending listings into the work list, assigning codes to new places."""
    run = Run(spark, data_dir, out_dir)
    listings = run.store.read(LISTINGS).unionByName(
        build_listings(resolve_pending_search_links(run))
    )
    listed_places = listings.select("search_id", "link_pos", "place_id", "map_url")
    store_work_list(run, materialize(listed_places, "found"))
    return run.store.read(MERGED_WORK_LIST)


def work_list_first_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overlay each queued row with the first brand matching its place, to detect duplicate work."""
    run = Run(spark, data_dir, out_dir)
    queued = run.load(WORK_LIST).withColumn("queued_code", col("code"))
    brand_cols = ["code", "map_url", "orignalname", "rating"]
    brands = run.load(BRANDS).select("row_id", "place_id", *brand_cols)
    return overlay_first_match(queued, brands, "place_id", "row_id").select(
        "row_id", "place_id", "queued_code", *brand_cols, "matched"
    )


def map_url_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive coordinates, ids, place name, language and question URL from every queued map URL."""
    run = Run(spark, data_dir, out_dir)
    latitude, longitude = urls.extract_coordinates("map_url")
    return repartition_small_input(run.load(WORK_LIST)).select(
        "row_id",
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        urls.feature_id("map_url").alias("feature_id"),
        urls.place_name("map_url").alias("place_name"),
        urls.question_url(urls.extract_question_key("map_url")).alias("faq_url"),
        urls.extract_language("map_url").alias("lang"),
        urls.is_place_url("map_url").alias("is_usable"),
    )
