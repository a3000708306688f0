"""Requests for the pages that a browser-based crawler must capture for the page jobs to proceed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit, when

from placemill.functions import urls
from placemill.functions.text import empty_to_null
from placemill.plans.ledger.pending import pending_by_job
from placemill.plans.pages.captures import is_usable
from placemill.plans.run import Run
from placemill.sources.tables import PAGE_CAPTURES

# Maps each job that requires a rendered page to that page's kind and page key.
RENDERED_PAGES = {
    "profile": ("profile", ""),
    "images": ("gallery", "all"),
    "features": ("about", ""),
    "reviews": ("reviews", ""),
    "location": ("geocode", ""),
}


def crawl_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the missing pages of pending codes, with the URL or geocoder query to fetch each one.

    Geocoder queries use the place ID, falling back to name and address. ``request`` is null when
    a code has no usable URL or query.
    """
    run = Run(spark, data_dir, out_dir)
    map_entries = (
        f"'{job_name}', struct('{kind}' kind, '{page_key}' page_key)"
        for job_name, (kind, page_key) in RENDERED_PAGES.items()
    )
    required_pages = (
        pending_by_job(run, "map_url", "place_id", "orignalname", "fulladdress")
        .filter(col("job_name").isin(*RENDERED_PAGES))
        .withColumn("page", expr(f"map({', '.join(map_entries)})[job_name]"))
        .select("*", "page.*")
    )
    captured = run.load(PAGE_CAPTURES).filter(is_usable())
    captured = captured.selectExpr("kind", "target_key AS code", "page_key").distinct()
    name_query = empty_to_null(
        concat_ws(" ", empty_to_null("orignalname"), empty_to_null("fulladdress"))
    )
    geocoder_query = coalesce(
        concat(lit("place_id="), empty_to_null("place_id")), name_query
    )
    request = when(col("kind") == "geocode", geocoder_query)
    request = request.when(urls.is_place_url("map_url"), col("map_url"))
    missing_pages = required_pages.join(
        captured, ["kind", "code", "page_key"], "left_anti"
    )
    return missing_pages.select("kind", "code", "page_key", request.alias("request"))
