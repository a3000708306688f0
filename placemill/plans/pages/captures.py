"""Page store access. A page may be captured many times; jobs read its latest usable capture."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, length, struct, when

from placemill.functions.html import Field, html_fields
from placemill.operators.columns import with_column_no_pushdown
from placemill.operators.dedupe import keep_last
from placemill.operators.joins import anti_join, lookup
from placemill.operators.sizing import repartition_small_input
from placemill.plans.run import Run
from placemill.sources.tables import PAGE_CAPTURES

PAGE_KEY_COLUMNS = ["target_key", "page_key"]
CAPTURE_ORDER = ["captured_at", "capture_id"]

# A Python worker uses several times the batch size in memory and does not release it.
PAGE_BATCH_BYTES = 2 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def is_usable() -> Column:
    return expr("http_status = 200 AND html IS NOT NULL")


def filter_usable_captures(captures: DataFrame, kind: str) -> DataFrame:
    return captures.filter(
        (col("kind") == kind) & isnotnull("target_key") & is_usable()
    )


def get_current_pages(captures: DataFrame, kind: str) -> DataFrame:
    """Return the latest usable capture for each ``target_key`` and ``page_key``."""
    usable = filter_usable_captures(captures, kind).select(
        *PAGE_KEY_COLUMNS, *CAPTURE_ORDER, "html"
    )
    return keep_last(usable, PAGE_KEY_COLUMNS, CAPTURE_ORDER)


def get_current_main_pages(
    captures: DataFrame, kind: str, key: str = "code"
) -> DataFrame:
    """Return the latest usable capture of each target's main page (empty ``page_key``).

    ``target_key`` is renamed to ``key``. Grouping by that column alone lets a subsequent join on it
    reuse the partitioning instead of shuffling the HTML again.
    """
    usable = filter_usable_captures(captures, kind).filter("page_key = ''")
    return keep_last(
        usable.selectExpr(f"target_key AS {key}", *CAPTURE_ORDER, "html"),
        key,
        CAPTURE_ORDER,
    )


def fill_missing_captures(
    captures: DataFrame, place_captures: DataFrame, codes: DataFrame
) -> DataFrame:
    """Fill in the missing pages of each ``code`` from captures stored under its ``place_id``.

    Question pages are keyed by feature ID in both tables.
    """
    usable_by_place = place_captures.filter(is_usable())
    is_question = col("kind") == "faq"
    places = codes.selectExpr("code", "place_id AS target_key")
    by_code = lookup(
        places, usable_by_place.filter(~is_question), "target_key", "inner"
    )
    by_code = by_code.withColumn("target_key", col("code")).drop("code")
    fallbacks = by_code.unionByName(usable_by_place.filter(is_question))
    return captures.unionByName(
        anti_join(fallbacks, captures.filter(is_usable()), ["kind", *PAGE_KEY_COLUMNS])
    )


def limit_page_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes for the rest of the session, unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, PAGE_BATCH_BYTES)


def read_pages(pages: DataFrame, layout: dict[str, Field]) -> DataFrame:
    """Parse ``html`` into a ``page`` struct with the layout's fields, then drop ``html``."""
    limit_page_batches(pages.sparkSession)
    return with_column_no_pushdown(pages, "page", html_fields("html", layout)).drop(
        "html"
    )


def read_current_pages(
    captures: DataFrame, kind: str, layout: dict[str, Field]
) -> DataFrame:
    """Parse all current pages of the given kind.

    When nearly every capture is needed, parsing before deduplicating avoids shuffling any HTML.
    Jobs that need only some pages join first instead, since parsing costs more than a shuffle.
    """
    usable = filter_usable_captures(repartition_small_input(captures), kind).select(
        *PAGE_KEY_COLUMNS, *CAPTURE_ORDER, "html"
    )
    return keep_last(read_pages(usable, layout), PAGE_KEY_COLUMNS, CAPTURE_ORDER)


def current_page_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each page's capture counts and its latest usable capture (null if it has none)."""
    run = Run(spark, data_dir, out_dir)
    key_cols = ["kind", *PAGE_KEY_COLUMNS]
    html_length = when(is_usable(), length("html").cast("bigint")).alias("html_length")
    captures = run.load(PAGE_CAPTURES).filter("target_key IS NOT NULL")
    latest = F.max(
        when(isnotnull("html_length"), struct(*CAPTURE_ORDER, "html_length"))
    )
    return (
        captures.select(*key_cols, *CAPTURE_ORDER, html_length)
        .distinct()
        .groupBy(key_cols)
        .agg(
            count("*").alias("n_captures"),
            count("html_length").alias("n_usable"),
            *(
                latest[name].alias(name)
                for name in ("capture_id", "captured_at", "html_length")
            ),
        )
    )
