"""Extract each brand's main, general and menu images from gallery tabs, excluding owner uploads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    isnotnull,
    least,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from placemill import provider
from placemill.functions import urls
from placemill.functions.arrays import null_to_empty_array
from placemill.functions.html import every, first, html_fields
from placemill.functions.text import extract_first_match, null_to_empty
from placemill.operators.columns import with_column_no_pushdown
from placemill.plans.pages.captures import (
    CAPTURE_ORDER,
    limit_page_batches,
    filter_usable_captures,
)
from placemill.plans.pages.job import PageJob, explode_routed
from placemill.sources.tables import BRANDS, Table

# Page keys of the gallery tabs, and CSS selectors for the provider's image tiles.
TABS = ["all", "owner", "menu"]
LAYOUT = {
    "tiles": every(
        "a.OKAoZd", style=first("div.U39Pmb@style"), label=first("div.a3lFge")
    )
}

GALLERY_IMAGES = Table(
    "gallery_images",
    """code string, image_pos int, image string, type string, menu_check string, map_url string,
    route string""",
    route_by="route",
)


def gallery_rows(
    pending: DataFrame,
    captures: DataFrame,
    min_general: int = 7,
    min_menu: int = 6,
    max_per_type: int = 30,
) -> DataFrame:
    """Return each pending code's images. Failed rows hold the general image count in ``image``."""
    limit_page_batches(captures.sparkSession)
    sort_key = struct(*CAPTURE_ORDER)
    tab = col("page_key")
    galleries = (
        filter_usable_captures(captures, "gallery")
        .groupBy(col("target_key").alias("code"))
        .agg(
            *(
                max_by("html", when(tab == name, sort_key)).alias(f"{name}_tab")
                for name in TABS
            )
        )
    )
    is_valid_url = urls.is_place_url("map_url")
    codes = pending.join(galleries, "code", "left").filter(
        ~is_valid_url | isnotnull("all_tab")
    )
    images_by_tab = struct(*(_tab_images(f"{name}_tab").alias(name) for name in TABS))
    codes = with_column_no_pushdown(codes, "shown", images_by_tab).select(
        "code",
        "map_url",
        when(is_valid_url, _exclude_images("shown.all", col("shown.owner"))).alias(
            "general"
        ),
        _exclude_images("shown.menu", concat("shown.all", "shown.owner")).alias("menu"),
        isnotnull("menu_tab").alias("has_menu_tab"),
    )
    codes = codes.withColumn("n_general", array_size("general"))

    menu_limit = when(size("menu") >= min_menu, max_per_type).otherwise(0)
    images = concat(F.slice("general", 1, max_per_type), F.slice("menu", 1, menu_limit))
    n_general = col("n_general")
    position = col("image_pos")
    image_type = (
        when(position == 0, "")
        .when(position > least(n_general, lit(max_per_type)), "MENU")
        .when(position == 1, "MAIN")
        .otherwise("IMAGE")
    )
    keep_cols = ["code", "map_url", "n_general", "has_menu_tab"]
    return explode_routed(
        codes, images, n_general >= min_general, "image_pos", *keep_cols
    ).select(
        "code",
        "image_pos",
        coalesce("item", n_general.cast("string"), lit("")).alias("image"),
        image_type.alias("type"),
        when((position > 0) & col("has_menu_tab"), "x")
        .otherwise("")
        .alias("menu_check"),
        "map_url",
        "route",
    )


GALLERY_JOB = PageJob(
    "images", BRANDS, ("code", "map_url"), GALLERY_IMAGES, gallery_rows
)


def gallery_images_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Parse pending brands' gallery tabs into main, general and menu image rows."""
    return GALLERY_JOB.launch(spark, data_dir, out_dir, source).store.read(
        GALLERY_IMAGES
    )


def _tab_images(html_col: str) -> Column:
    """Extract a tab's full-size user photo URLs in page order, excluding videos."""
    tiles = null_to_empty_array(html_fields(html_col, LAYOUT)["tiles"])
    photo_tiles = F.filter(
        tiles, lambda tile: ~null_to_empty(tile["label"]).rlike("(?i)video")
    )
    images = transform(
        photo_tiles,
        lambda tile: urls.full_size_image_url(
            extract_first_match(tile["style"], r'(?s)url\("(.*?)"\)')
        ),
    )
    return F.filter(images, lambda image: image.contains(provider.GALLERY_PHOTO_PATH))


def _exclude_images(images_col: str, excluded: Column) -> Column:
    """Remove the ``excluded`` images. Unlike ``array_except``, this preserves duplicates."""
    return F.filter(images_col, lambda image: ~array_contains(excluded, image))
