"""Parse place records from the positional JSON embedded in stored place pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from placemill.functions import urls
from placemill.functions.arrays import null_to_empty_array
from placemill.functions.dates import iso_seconds
from placemill.functions.measures import is_local_guide
from placemill.functions.payload import (
    Json,
    integer_at,
    list_at,
    number_at,
    extract_page_state,
    parse_guarded_json,
    text_at,
    texts_at,
    value_at,
)
from placemill.functions.text import empty_to_null, null_to_default
from placemill.operators.columns import with_column_no_pushdown
from placemill.operators.dedupe import keep_last
from placemill.operators.sizing import repartition_small_input
from placemill.plans.ledger.entries import SUCCESS, route_by
from placemill.plans.run import Run
from placemill.sources.tables import PLACE_PAGES, Table

# JSON paths of the fields in the provider's page record.
STATE_RECORD_PATH = "[3][6]"
PLACE_PATHS = {
    "reviews_link": "[6][4][3][0]",
    "rating": "[6][4][7]",
    "reviews": "[6][4][8]",
    "website": "[6][7][0]",
    "name": "[6][11]",
    "categories": "[6][13]",
    "second_address": "[6][37][0][0][17][0]",
    "address": "[6][39]",
    "place_id": "[6][78]",
    "featured_reviews": "[6][175][9][0][0]",
}
ADDRESS_PATHS = {
    "ward": "[6][183][1][0]",
    "street": "[6][183][1][1]",
    "city": "[6][183][1][3]",
    "postal_code": "[6][183][1][4]",
    "state": "[6][183][1][5]",
    "country_code": "[6][183][1][6]",
}
# JSON paths relative to a featured review, and to one of its photos.
REVIEW_PATHS = {
    "id": "[0][0]",
    "time": "[0][1][2]",
    "second_time": "[0][1][3]",
    "author_reviews": "[0][1][4][0][1]",
    "author_photos": "[0][1][4][0][2]",
    "author_badge": "[0][1][4][0][12][0]",
    "age": "[0][1][6]",
    "stars": "[0][2][0][0]",
    "photos": "[0][2][2]",
    "text": "[0][2][15][0][0]",
    "translation": "[0][2][15][1][0]",
    "reply_time": "[0][3][1]",
    "second_reply_time": "[0][3][2]",
    "reply_age": "[0][3][3]",
    "second_reply_age": "[0][3][4]",
    "reply": "[0][3][14][0][0]",
    "reply_translation": "[0][3][14][1][0]",
    "likes": "[0][4][1]",
}
PHOTO_URL_PATH = "[1][6][0]"

PLACE_RECORDS = Table(
    "place_records",
    """link string, page_id bigint, place_id string, name string, reviews bigint, rating double,
    website string, main_category string, categories array<string>, address string,
    problem string, route string""",
    route_by="route",
)

# Named ``place_condition`` presets that ``place_filter`` reports on.
PLACE_FILTERS = {
    "with_website": {"has_website": True},
    "with_reviews": {"min_reviews": 1},
    "reviewed_without_website": {"has_website": False, "min_reviews": 1},
}

_RECENCY_COLUMNS = ["fetched_at", "page_id"]


def parse_page_records(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse each page into ``record``, setting ``problem`` to the reason if parsing fails."""
    staged = (
        repartition_small_input(pages)
        .withColumn("state", extract_page_state("html"))
        .withColumn("record_text", text_at("state", STATE_RECORD_PATH))
        .withColumn("record", parse_guarded_json("record_text"))
    )
    parse_error = (
        when(isnull("html"), "no_html")
        .when(isnull("state"), "no_valid_state")
        .when(isnull("record_text"), "no_record")
        .when(isnull("record"), "broken_record")
    )
    page = struct("record", parse_error.alias("problem"))
    return with_column_no_pushdown(staged, "page", page).select(
        "link", *_RECENCY_COLUMNS, *keep_cols, "page.*"
    )


def place_fields() -> dict[str, Column]:
    """Return expressions that extract a place's main fields from the ``record`` column."""
    paths = PLACE_PATHS
    address = empty_to_null(text_at("record", paths["address"]))
    return {
        "place_id": text_at("record", paths["place_id"]),
        "name": text_at("record", paths["name"]),
        "reviews": null_to_default(integer_at("record", paths["reviews"]), 0),
        "rating": null_to_default(number_at("record", paths["rating"]), 0.0),
        "website": urls.unwrap_redirect(text_at("record", paths["website"])),
        "main_category": text_at("record", paths["categories"] + "[0]"),
        "categories": texts_at("record", paths["categories"]),
        "address": coalesce(address, text_at("record", paths["second_address"])),
    }


def featured_reviews_column() -> dict[str, Column]:
    """Return the ``featured`` column, which holds a place's featured reviews as JSON."""
    return {"featured": value_at("record", PLACE_PATHS["featured_reviews"])}


def read_places(pages: DataFrame, fields: dict[str, Column] | None = None) -> DataFrame:
    """Return ``fields`` from the latest parseable page of each link, without shuffling HTML."""
    valid_pages = parse_page_records(pages).filter("problem IS NULL")
    places = valid_pages.withColumns(fields or place_fields()).drop("record", "problem")
    return keep_last(places, "link", _RECENCY_COLUMNS).drop("fetched_at")


def featured_review_fields(review: Json) -> dict[str, Column]:
    """Return expressions that extract the fields of a featured review."""

    def get_text(name: str) -> Column:
        return text_at(review, REVIEW_PATHS[name])

    def get_int(name: str) -> Column:
        return integer_at(review, REVIEW_PATHS[name])

    def get_date(name: str) -> Column:
        timestamps = array_remove(
            array_compact(array(get_int(name), get_int(f"second_{name}"))), 0
        )
        return get(transform(timestamps, iso_seconds), 0)

    reply_ages = empty_to_null(get_text("reply_age")), empty_to_null(
        get_text("second_reply_age")
    )
    return {
        "review_id": get_text("id"),
        "rating": number_at(review, REVIEW_PATHS["stars"]),
        "review_text": get_text("text"),
        "published_at": get_text("age"),
        "published_at_date": get_date("time"),
        "response_from_owner_text": empty_to_null(get_text("reply")),
        "response_from_owner_ago": coalesce(*reply_ages),
        "response_from_owner_date": get_date("reply_time"),
        "review_likes_count": get_int("likes"),
        "total_number_of_reviews_by_reviewer": get_int("author_reviews"),
        "total_number_of_photos_by_reviewer": get_int("author_photos"),
        "is_local_guide": is_local_guide(get_text("author_badge")),
        "review_translated_text": get_text("translation"),
        "response_from_owner_translated_text": empty_to_null(
            get_text("reply_translation")
        ),
    }


def review_photo_url_array(review: Json) -> Column:
    """Return the high-resolution URLs of a featured review's photos."""
    photos = null_to_empty_array(list_at(review, REVIEW_PATHS["photos"]))
    photo_urls = transform(photos, lambda photo: text_at(photo, PHOTO_URL_PATH))
    return transform(photo_urls, lambda url: urls.high_resolution_photo_url(url))


def explode_featured_reviews(places: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per featured review, with its ``review`` JSON and 1-based ``review_pos``."""
    reviews = places.select(
        *keep_cols, posexplode(list_at("featured")).alias("index", "review")
    )
    return reviews.selectExpr(*keep_cols, "index + 1 AS review_pos", "review")


def meets_listing_criteria(min_reviews: int = 11, min_rating: float = 3.8) -> Column:
    """Check whether a place qualifies for listing. An empty name or address fails; null passes."""
    no_empty_fields = expr("NOT (name <=> '') AND NOT (address <=> '')")
    return (
        (col("reviews") >= min_reviews)
        & (col("rating") >= min_rating)
        & no_empty_fields
    )


def place_condition(
    has_website: bool | None = None, min_reviews: int | None = None
) -> Column:
    """Build a filter predicate for places, ignoring any criterion that is None."""
    condition = lit(True)
    if has_website is not None:
        condition &= isnotnull("website") == has_website
    if min_reviews is not None:
        condition &= col("reviews") >= min_reviews
    return condition


def place_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse place pages into typed records, quarantining unparseable pages with the reason."""
    run = Run(spark, data_dir, out_dir)
    pages = (
        parse_page_records(run.load(PLACE_PAGES))
        .withColumns(place_fields())
        .drop("record")
    )
    # Deduplicate parseable pages by link, but keep a row for every unparseable page.
    pages = pages.withColumn(
        "unreadable_id", when(isnotnull("problem"), col("page_id"))
    )
    records = keep_last(pages, ["link", "unreadable_id"], _RECENCY_COLUMNS)
    with run.store.batch("place_records") as batch:
        batch.replace(PLACE_RECORDS, records.select("*", route_by(isnull("problem"))))
    return run.store.read(PLACE_RECORDS, SUCCESS).drop("problem", "route")


def place_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the components of each place's postal address."""
    run = Run(spark, data_dir, out_dir)
    paths = {"place_id": PLACE_PATHS["place_id"], **ADDRESS_PATHS}
    fields = {name: text_at("record", path) for name, path in paths.items()}
    return read_places(run.load(PLACE_PAGES), fields).drop("page_id")


def place_review_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each place's reviews link, building one if its record has none."""
    run = Run(spark, data_dir, out_dir)
    fields = {
        "given": text_at("record", PLACE_PATHS["reviews_link"]),
        "place_id": text_at("record", PLACE_PATHS["place_id"]),
        "country_code": text_at("record", ADDRESS_PATHS["country_code"]),
    }
    fallback_url = urls.reviews_url("link", "place_id", "country_code")
    return read_places(run.load(PLACE_PAGES), fields).select(
        "link",
        coalesce(urls.unwrap_redirect("given"), fallback_url).alias("reviews_link"),
        isnull("given").alias("is_built"),
    )


def place_featured_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract every featured review, with the owner's reply, dates and the reviewer's totals."""
    run = Run(spark, data_dir, out_dir)
    places = read_places(run.load(PLACE_PAGES), featured_reviews_column())
    reviews = explode_featured_reviews(places, "link")
    return reviews.withColumns(featured_review_fields("review")).drop("review")


def review_photo_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the photos of featured reviews with their high-resolution URLs."""
    run = Run(spark, data_dir, out_dir)
    places = read_places(run.load(PLACE_PAGES), featured_reviews_column())
    photos = explode_featured_reviews(places, "link").select(
        "link",
        "review_pos",
        text_at("review", REVIEW_PATHS["id"]).alias("review_id"),
        posexplode(review_photo_url_array("review")).alias("index", "photo_url"),
    )
    return photos.select(
        "link",
        "review_pos",
        expr("index + 1 AS photo_pos"),
        "review_id",
        "photo_url",
    )


def place_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    filters: dict | None = None,
) -> DataFrame:
    """Filter places by website and review count, applying every named filter in one pass."""
    run = Run(spark, data_dir, out_dir)
    matched_filters = [
        when(place_condition(**criteria), name)
        for name, criteria in (filters or PLACE_FILTERS).items()
    ]
    return read_places(run.load(PLACE_PAGES)).select(
        explode(array_compact(array(*matched_filters))).alias("filter_name"),
        *["link", "place_id", "name", "website", "reviews"],
    )
