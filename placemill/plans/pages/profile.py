"""Parse profile pages into quality-checked main-file rows and ordering and booking links."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    instr,
    isnotnull,
    lit,
    posexplode,
    size,
    substr,
    transform,
    when,
    zeroifnull,
)

from placemill.functions import urls
from placemill.functions.arrays import coalesce_non_empty
from placemill.functions.dates import utc_date
from placemill.functions.html import every, first, present
from placemill.functions.measures import (
    parse_decimal,
    first_word,
    parse_leading_count,
    split_phone,
)
from placemill.functions.names import has_non_latin, without_decorations
from placemill.functions.text import before, replace, trim, strip_icons
from placemill.plans.ledger.entries import SUCCESS, route_by
from placemill.plans.pages.captures import (
    get_current_main_pages,
    read_current_pages,
    read_pages,
)
from placemill.plans.pages.job import PageJob
from placemill.plans.run import Run
from placemill.sources.tables import PAGE_CAPTURES, WORK_LIST, Table

# The provider's CSS selectors. A page without the loaded marker is a consent wall or is truncated.
LOADED_MARK = ".a5H0ec"
FIELD_SELECTORS = {
    "name": "h1.DUwDvf",
    "stars": "span.ceNzKf@aria-label",
    "count": 'span[aria-label*="reviews"]@aria-label',
    "price": "span.price",
    "type": "button.DkEaL",
    "address": 'button[data-tooltip="Copy address"]',
    "phone": 'button[data-tooltip="Copy phone number"]',
    "hours": "div.t39EBf@aria-label",
    "photo_count": "div.YkuOqf",
    "embed": "input.yA7sBe@value",
}
CHECK_IN = "Check-in time: "
CHECK_OUT = "Check-out time: "
HOURS_TOGGLE = ". Hide open hours for the week"
LAYOUT = {
    **{name: first(selector) for name, selector in FIELD_SELECTORS.items()},
    "loaded": present(LOADED_MARK),
    "closed": present(".aSftqf"),
    "about_tab": present('button[role=tab][aria-label*="About"]'),
    "check_in": first("span", containing=CHECK_IN),
    "check_out": first("span", containing=CHECK_OUT),
    "main_link": first('a[data-tooltip="Place an order"]@href'),
    "order_links": every("div.rXaZJb a.CsEnBe@href"),
    "booking_links": every("div.M4DWu a@href"),
}

CLOSED = "Closed"

BRAND_PROFILES = Table(
    "brand_profiles",
    """code string, orignalname string, fulladdress string, price_levels string, phone string,
    phone_code string, rating double, num_reviews bigint, ordinatex string, ordinatey string,
    emble string, map_url string, hour string, brand_type string, about_status string,
    num_image bigint, place_id string, row_id bigint, links array<string>, link_type string,
    captured_at timestamp, route string""",
    route_by="route",
)
AFFILIATE_LINKS = Table(
    "affiliate_links",
    "code string, link_pos int, name string, link string, type string, map_url string",
)
NAMES_TO_TRANSLATE = Table("names_to_translate", "code string, clean_name string")


def is_eligible_profile(hours_col: str = "hour", min_images: int = 6) -> Column:
    """Check that a brand is open and has the required fields and enough images for its own page."""
    is_eligible = (col("num_image") >= min_images) & ~col(hours_col).eqNullSafe(CLOSED)
    for name in ("emble", "orignalname", "fulladdress", "rating", "num_reviews"):
        is_eligible &= isnotnull(name)
    return is_eligible


def parse_profiles(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with parsed profile columns and ``route``; drop pages that didn't load."""
    phone_code, phone = split_phone(trim("page.phone"))
    check_in_out_times = concat(
        _text_after_label("page.check_in", CHECK_IN),
        lit(" - "),
        _text_after_label("page.check_out", CHECK_OUT),
    )
    opening_hours = replace(trim("page.hours"), HOURS_TOGGLE)
    order_links = transform("page.order_links", lambda link: before(link, "?utm"))
    affiliate_links = coalesce_non_empty(order_links, col("page.booking_links"))
    has_order_links = size("page.order_links") > 0
    columns = {
        "orignalname": trim("page.name"),
        "fulladdress": strip_icons(trim("page.address")),
        "price_levels": trim("page.price"),
        "phone": phone,
        "phone_code": phone_code,
        "rating": parse_decimal(first_word("page.stars")),
        "num_reviews": parse_leading_count("page.count"),
        "emble": urls.extract_embed_source("page.embed"),
        "hour": when(col("page.closed"), CLOSED).otherwise(
            coalesce(opening_hours, check_in_out_times)
        ),
        "brand_type": trim("page.type"),
        "about_status": when(col("page.about_tab"), "Yes").otherwise("No"),
        "num_image": zeroifnull(parse_leading_count("page.photo_count")),
        "links": array_compact(array_prepend(affiliate_links, col("page.main_link"))),
        "link_type": when(has_order_links, "Restaurant").otherwise("Accommodation"),
    }
    profiles = (
        read_pages(pages, LAYOUT)
        .filter("page.loaded")
        .withColumns(columns)
        .drop("page")
    )
    return profiles.withColumn("route", route_by(is_eligible_profile()))


def profile_rows(pending: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one routed row per pending code whose profile page loaded."""
    profiles = parse_profiles(
        pending.join(get_current_main_pages(captures, "profile"), "code")
    )
    latitude, longitude = urls.extract_coordinates("map_url")
    return profiles.withColumns({"ordinatex": latitude, "ordinatey": longitude})


def affiliate_rows(profiles: DataFrame) -> DataFrame:
    """Return eligible brands' links with site names: main link first, then ordering or booking."""
    eligible = profiles.filter(col("route") == SUCCESS)
    return eligible.select("*", posexplode("links").alias("index", "link")).select(
        "code",
        expr("index + 1 AS link_pos"),
        urls.site_name("link").alias("name"),
        "link",
        col("link_type").alias("type"),
        "map_url",
    )


def names_to_translate(profiles: DataFrame) -> DataFrame:
    """Return eligible brands whose cleaned name contains non-Latin characters."""
    eligible = profiles.filter(col("route") == SUCCESS)
    names = eligible.select(
        "code", without_decorations("orignalname").alias("clean_name")
    )
    return names.filter(has_non_latin("clean_name"))


PROFILE_JOB = PageJob(
    "profile",
    WORK_LIST,
    ("code", "map_url", "place_id"),
    BRAND_PROFILES,
    profile_rows,
    {AFFILIATE_LINKS: affiliate_rows, NAMES_TO_TRANSLATE: names_to_translate},
)


def brand_profile_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Parse each pending place's profile page into a main-file row, routed by eligibility."""
    run = PROFILE_JOB.launch(spark, data_dir, out_dir, source)
    return run.store.read(BRAND_PROFILES).drop(
        "row_id", "links", "link_type", "captured_at"
    )


def affiliate_links_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Run the profile job and return the ordering and booking links of eligible brands."""
    return PROFILE_JOB.launch(spark, data_dir, out_dir, source).store.read(
        AFFILIATE_LINKS
    )


def profile_field_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kind: str = "profile",
    selectors: dict | None = None,
    loaded_mark: str | None = LOADED_MARK,
) -> DataFrame:
    """Count the pages per day where each selector finds a value, to detect layout changes."""
    run = Run(spark, data_dir, out_dir)
    selectors = selectors or FIELD_SELECTORS
    layout = {name: first(selector) for name, selector in selectors.items()}
    if loaded_mark:
        layout["_loaded"] = present(loaded_mark)
    pages = read_current_pages(run.load(PAGE_CAPTURES), kind, layout)
    if loaded_mark:
        pages = pages.filter("page._loaded")
    page = col("page")
    counts = [count_if(trim(page[name]) != "").alias(name) for name in selectors]
    pages_by_date = pages.groupBy(utc_date("captured_at").alias("capture_date"))
    return (
        pages_by_date.agg(count("*").alias("n_pages"), *counts)
        .unpivot(["capture_date", "n_pages"], list(selectors), "field_name", "n_found")
        .select("capture_date", "field_name", "n_pages", "n_found")
    )


def _text_after_label(text_col: str, label: str) -> Column:
    return trim(substr(text_col, instr(text_col, label) + len(label)))
