"""Process the main file: one row per collected brand, with a code's last row taking precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from placemill.functions import names, urls
from placemill.functions.measures import split_phone
from placemill.functions.text import empty_to_null
from placemill.operators.dedupe import keep_last
from placemill.operators.joins import lookup
from placemill.plans.run import Run
from placemill.sources.tables import BRANDS, Table

NAME_TRANSLATIONS = Table("name_translations", "clean_name string, translation string")
BRAND_EXPORT = Table(
    "brand_export",
    """row_id bigint, code string, orignalname string, englishname string, fulladdress string,
    price_levels string, phone string, phone_code string, rating double, num_reviews bigint,
    ordinatex string, ordinatey string, emble string, map_url string, about_status string,
    num_image bigint, place_id string, yelp_link string""",
)


def get_last_row_per_code(brands: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each code's last row, even if an earlier row is more complete."""
    rows = brands.filter("code IS NOT NULL").select("code", "row_id", *columns)
    return keep_last(rows, "code", "row_id").drop("row_id")


def build_export_rows(brands: DataFrame) -> DataFrame:
    """Split the phone number, and extract the coordinates and embed URL from the raw values."""
    phone_code, phone = split_phone("phone")
    latitude, longitude = urls.extract_coordinates("map_url")
    return brands.withColumns(
        {
            "phone": phone,
            "phone_code": phone_code,
            "ordinatex": latitude,
            "ordinatey": longitude,
            "emble": urls.extract_embed_source("emble"),
            "yelp_link": lit(""),
        }
    )


def with_clean_names(brands: DataFrame) -> DataFrame:
    """Add ``clean_name``, stripped of emoji and symbols, and a ``needs_translation`` flag."""
    cleaned = brands.withColumn("clean_name", names.without_decorations("orignalname"))
    return cleaned.withColumn("needs_translation", names.has_non_latin("clean_name"))


def with_translations(brands: DataFrame, translations: DataFrame) -> DataFrame:
    """Clean the names, and look up the raw ``translation`` of each where available."""
    return lookup(
        with_clean_names(brands), translations, "clean_name", salt_by="row_id"
    )


def english_name(translation: Column) -> Column:
    return empty_to_null(
        names.without_repeated_words(names.without_non_latin_run(translation))
    )


def brand_export_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Write the main file in the site's import schema, with split phones and coordinates.

    Names that the translation job has stored in the same output folder become the English names.
    """
    run = Run(spark, data_dir, out_dir)
    run.use_source(
        BRANDS,
        source,
        [name for name in BRAND_EXPORT.columns if name in BRANDS.columns],
    )
    brands = run.load(BRANDS)
    if run.store.live_folders(NAME_TRANSLATIONS):
        brands = with_translations(brands, run.store.read(NAME_TRANSLATIONS))
        resolved_name = coalesce(english_name(col("translation")), "englishname")
        brands = brands.withColumn("englishname", resolved_name)
    with run.store.batch("brand_export") as batch:
        batch.replace(BRAND_EXPORT, build_export_rows(brands))
    return run.store.read(BRAND_EXPORT)


def brand_name_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Strip emoji and symbols from brand names, and flag the names that need translation."""
    run = Run(spark, data_dir, out_dir)
    cleaned = with_clean_names(run.load(BRANDS))
    return cleaned.select("row_id", "clean_name", "needs_translation")


def translated_name_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Strip leftover non-Latin text, parentheses and repeated words from translated names."""
    run = Run(spark, data_dir, out_dir)
    translated = run.load(BRANDS).filter("englishname IS NOT NULL")
    latin_names = translated.select(
        "row_id", names.without_non_latin_run("englishname").alias("latin_name")
    )
    return latin_names.withColumn(
        "clean_name", names.without_repeated_words("latin_name")
    )
