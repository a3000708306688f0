"""Extract reviews from each brand's captured review page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    isnotnull,
    lit,
    size,
    transform,
    when,
)

from placemill.functions import urls
from placemill.functions.arrays import coalesce_non_empty, combine_pairs, zip_shortest
from placemill.functions.folding import unaccented
from placemill.functions.html import every, first, preceding
from placemill.functions.text import null_to_empty, replace, trim
from placemill.plans.ledger.entries import SUCCESS
from placemill.plans.pages.captures import get_current_main_pages, read_pages
from placemill.plans.pages.job import PageJob, explode_routed
from placemill.sources.tables import BRANDS, Table

# Selectors for the provider's markup. Lodging pages use different classes for review ages and stars.
LAYOUT = {
    "authors": every(".WNxzHc", name=first("div.d4r55"), status=first("div.RfnDt")),
    "ages": every(".rsqaWe"),
    "lodging_ages": every(".qmhsmd"),
    "bodies": every(
        "div.MyEned",
        comment=first("span.wiI7pd"),
        blocks=every("div.PBK6be", cells=every("span.RfDO5c")),
        stars=preceding("span.kvMYJc@aria-label"),
        lodging_stars=preceding("span.BHOKXe@aria-label"),
    ),
}

PAGE_REVIEWS = Table(
    "page_reviews",
    """code string, review_pos int, gg_url string, reviewer string, status string, time string,
    star string, review string, cat string, captured_at timestamp, route string""",
    route_by="route",
)


def page_review_rows(
    pending: DataFrame, captures: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Return one row per review, failing codes with an invalid URL or too few named authors.

    Bodies, authors and ages are zipped by position, so a review without a body misaligns the rest.
    """
    is_valid_url = urls.is_place_url("map_url")
    pending_pages = pending.join(
        get_current_main_pages(captures, "reviews"), "code", "left"
    )
    pages = read_pages(pending_pages.filter(~is_valid_url | isnotnull("html")), LAYOUT)
    is_valid_page = is_valid_url & (
        size(array_compact("page.authors.name")) >= min_reviews
    )
    reviews = zip_shortest(
        body=col("page.bodies"),
        author=col("page.authors"),
        age=coalesce_non_empty(col("page.ages"), col("page.lodging_ages")),
    )
    fields = {
        "reviewer": "item.author.name",
        "status": "item.author.status",
        "time": "item.age",
        "star": coalesce("item.body.stars", "item.body.lodging_stars"),
        "review": unaccented(replace("item.body.comment", "\n", ".")),
        "cat": array_join(flatten(transform("item.body.blocks", _aspect_pairs)), ", "),
    }
    succeeded = col("route") == SUCCESS
    passthrough_columns = ["code", "map_url", "captured_at"]
    return explode_routed(
        pages, reviews, is_valid_page, "review_pos", *passthrough_columns
    ).select(
        "code",
        "review_pos",
        col("map_url").alias("gg_url"),
        *(
            when(succeeded, null_to_empty(value)).alias(name)
            for name, value in fields.items()
        ),
        "captured_at",
        "route",
    )


REVIEWS_JOB = PageJob(
    "reviews", BRANDS, ("code", "map_url"), PAGE_REVIEWS, page_review_rows
)


def review_pages_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Parse pending brands' review pages into rows, failing brands with fewer than ten reviews."""
    run = REVIEWS_JOB.launch(spark, data_dir, out_dir, source)
    return run.store.read(PAGE_REVIEWS).drop("captured_at")


def _aspect_pairs(block: Column) -> Column:
    """Format a block's cells as aspect-value strings, such as 'Taste: 5'."""
    cells = transform(block["cells"], lambda cell: replace(trim(cell), "\n"))
    return combine_pairs(
        cells, lambda aspect, value: concat(aspect, lit(": "), null_to_empty(value))
    )
