"""Extract each brand's coordinates and administrative areas from geocoder pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    get,
    isnotnull,
    size,
    split,
    struct,
    transform,
    when,
)

from placemill.functions.html import every, first
from placemill.functions.text import (
    before,
    extract_first_match,
    empty_to_null,
    replace_newlines,
    null_to_default,
    replace,
    trim,
)
from placemill.plans.ledger.entries import SUCCESS, route_by
from placemill.plans.pages.captures import get_current_main_pages, read_pages
from placemill.plans.pages.job import PageJob
from placemill.sources.tables import BRANDS, Table

# CSS selectors for the geocoder's markup. Only the first result is used.
LAYOUT = {
    "result": first(
        "div#result-0",
        location=first("p.result-location"),
        components=every("tr", cells=every("td.vtop")),
    )
}

# Maps output columns to the geocoder's address component names.
LEVELS = {
    "lv0_or": "country",
    "lv1_or": "administrative_area_level_1",
    "lv2_or": "administrative_area_level_2",
    "lv3_or": "administrative_area_level_3",
    "lv4_or": "administrative_area_level_4",
    "sublocality": "sublocality_level_1",
}
UNKNOWN = "N/A"

# The geocoder uses indentation to separate a value from its short form or an annotation.
_INDENT = "   "

BRAND_LOCATIONS = Table(
    "brand_locations",
    """code string, map_url string, address string, latitude string, longitude string,
    lv0_or string, lv1_or string, lv2_or string, lv3_or string, lv4_or string, sublocality string,
    lv1_short string, route string""",
    route_by="route",
)


def location_rows(pending: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per pending code with a geocoder page.

    Rows with no coordinates or no administrative level route to failed.
    """
    pages = read_pages(
        pending.join(get_current_main_pages(captures, "geocode"), "code"), LAYOUT
    )
    components = transform(
        "page.result.components.cells",
        lambda cells: struct(
            trim(get(cells, 0)).alias("key"), trim(get(cells, 1)).alias("value")
        ),
    )
    pages = pages.withColumns(
        {
            "address": col("fulladdress"),
            "components": F.filter(
                components, lambda component: component["value"] != ""
            ),
            "point": split(
                extract_first_match("page.result.location", "(?s):(.*)"), ","
            ),
        }
    )
    levels = {
        column: trim(
            before(
                replace(replace_newlines(_address_component(key)), "\t", "-"), _INDENT
            )
        )
        for column, key in LEVELS.items()
    }
    second_line = get(split(_address_component(LEVELS["lv1_or"]), "\n"), 1)
    levels["lv1_short"] = replace(trim(second_line), "\t", "-")
    values = {
        column: null_to_default(empty_to_null(value), UNKNOWN)
        for column, value in levels.items()
    }
    values["latitude"] = trim(get("point", 0))
    values["longitude"] = trim(before(get("point", 1), _INDENT))

    has_level = size(array_remove(array(*levels), UNKNOWN)) > 0
    routed = pages.withColumns(values).select(
        "*", route_by(isnotnull("longitude") & has_level)
    )
    succeeded = col("route") == SUCCESS
    output_cols = {
        column: when(succeeded, col(column)).otherwise(UNKNOWN) for column in values
    }
    return routed.withColumns(output_cols).select(BRAND_LOCATIONS.columns)


LOCATION_JOB = PageJob(
    "location",
    BRANDS,
    ("code", "map_url", "fulladdress"),
    BRAND_LOCATIONS,
    location_rows,
)


def brand_location_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Parse pending brands' geocoder results into coordinates and administrative levels."""
    return LOCATION_JOB.launch(spark, data_dir, out_dir, source).store.read(
        BRAND_LOCATIONS
    )


def _address_component(key: str) -> Column:
    """Return the value of the first address component named ``key``."""
    return get(
        "components.value", array_position("components.key", key).cast("int") - 1
    )
