"""Filter brand galleries by minimum image counts, and report image data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, isnotnull, when

from placemill.operators.joins import lookup
from placemill.plans.run import Run
from placemill.sources.tables import BRAND_IMAGES, Table

# Maps legacy image types to their current names.
LEGACY_TYPE_MAP = {"banner": "MAIN", "general_image": "IMAGE", "menu_image": "MENU"}

# Minimum image counts needed to fill the site's gallery and menu page.
MIN_GENERAL = MIN_MENU = 6

FILTERED_IMAGES = Table(
    "filtered_images",
    "row_id bigint, code string, image string, type string, menu_check string, map_url string",
)
IMAGE_FILTER_REPORT = Table(
    "image_filter_report", "codes_before bigint, codes_after bigint"
)


def normalise_image_types(images: DataFrame) -> DataFrame:
    """Map legacy types to current names in ``type``, dropping null codes and unknown types."""
    renamed = images.withColumnRenamed("image_type", "type").replace(
        LEGACY_TYPE_MAP, subset="type"
    )
    return renamed.filter(
        isnotnull("code") & col("type").isin(*LEGACY_TYPE_MAP.values())
    )


def get_eligible_galleries(
    images: DataFrame, min_general: int = MIN_GENERAL, min_menu: int = MIN_MENU
) -> DataFrame:
    """Return codes that have enough general images, with ``promoted_row`` and ``has_menu``.

    If a code has no main image, its first general image is promoted and excluded from the count.
    """
    is_main, is_general, is_menu = (
        col("type") == name for name in ("MAIN", "IMAGE", "MENU")
    )
    promoted_row = when(~bool_or(is_main), F.min(when(is_general, col("row_id"))))
    has_menu = count_if(is_menu) >= min_menu
    meets_minimum = (
        count_if(is_general) - promoted_row.isNotNull().cast("int") >= min_general
    )
    eligible = meets_minimum & (has_menu | bool_or(~is_menu))
    return (
        normalise_image_types(images)
        .groupBy("code")
        .agg(
            promoted_row.alias("promoted_row"),
            has_menu.alias("has_menu"),
            eligible.alias("passes"),
        )
        .filter("passes")
        .drop("passes")
    )


def filter_images(
    images: DataFrame, min_general: int = MIN_GENERAL, min_menu: int = MIN_MENU
) -> DataFrame:
    """Return the images of eligible galleries, excluding menus with fewer than ``min_menu`` images.

    Counts are aggregated and joined back, as a window would send a skewed code's rows to one task.
    """
    galleries = get_eligible_galleries(images, min_general, min_menu)
    return (
        lookup(
            normalise_image_types(images), galleries, "code", "inner", salt_by="row_id"
        )
        .filter("has_menu OR type != 'MENU'")
        .withColumn("type", expr("IF(row_id = promoted_row, 'MAIN', type)"))
        .select(FILTERED_IMAGES.columns)
    )


def image_filter_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    min_general: int = MIN_GENERAL,
    min_menu: int = MIN_MENU,
) -> DataFrame:
    """Assign each brand a main image, and keep only brands and menus with enough images."""
    run = Run(spark, data_dir, out_dir)
    if source:
        run.use_source(BRAND_IMAGES, source, ["code", "image", "image_type"])
    images = run.load(BRAND_IMAGES)
    filtered_images = filter_images(images, min_general, min_menu)
    codes_after = (
        get_eligible_galleries(images, min_general, min_menu)
        .selectExpr("count(*)")
        .scalar()
    )
    report = images.selectExpr("count(DISTINCT code) AS codes_before")
    report = report.withColumn("codes_after", codes_after)
    with run.store.batch("image_filter") as batch:
        batch.replace_all(
            {FILTERED_IMAGES: filtered_images, IMAGE_FILTER_REPORT: report}
        )
    return run.store.read(FILTERED_IMAGES)


def image_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Report the stored types, the mean images per brand, and how many brands have every type."""
    run = Run(spark, data_dir, out_dir)
    if source:
        run.use_source(BRAND_IMAGES, source, ["code", "image_type"])
    # Exclude null codes inside the aggregates, not with filters, so all branches share one scan.
    counts = run.load(BRAND_IMAGES).groupBy("code", "image_type").count()
    count_sql = "IF(code IS NULL OR image_type IS NULL, NULL, count)"
    type_stats = counts.groupBy("image_type").agg(
        expr(f"bigint(bround(avg({count_sql}))) AS avg_per_code"),
        F.sum("count").alias("n_rows"),
    )
    n_types = type_stats.selectExpr(
        "count_if(image_type IS NOT NULL AND n_rows > 0)"
    ).scalar()
    code_stats = counts.groupBy("code").agg(
        count("image_type").alias("own_types"),
        expr(f"zeroifnull(sum({count_sql})) AS n_images"),
    )
    overall_stats = code_stats.withColumn("n_types", n_types).selectExpr(
        """(bigint(bround(avg(n_images) FILTER (WHERE code IS NOT NULL))) AS avg_images_per_code,
        count(code) FILTER (WHERE own_types = n_types) AS codes_with_all_types)"""
    )
    return (
        type_stats.filter("avg_per_code IS NOT NULL")
        .withColumns({"n_types": n_types, "overall": overall_stats.scalar()})
        .select("image_type", "avg_per_code", "n_types", "overall.*")
    )
