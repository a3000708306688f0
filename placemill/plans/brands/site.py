"""Build one site record per brand, and check completeness and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_distinct,
    expr,
    flatten,
    floor,
    inline_outer,
    isnotnull,
    size,
    struct,
    when,
    zeroifnull,
)

from placemill.functions.arrays import null_to_empty_array, collect_ordered_list
from placemill.functions.text import null_to_default
from placemill.operators.dedupe import count_keys_by_origin, union_all
from placemill.operators.ranking import BLOCK_SIZE
from placemill.plans.brands.faq import clean_records, parse_valid_records
from placemill.plans.brands.hours import flatten_weekly_ranges, with_weekly_hours
from placemill.plans.brands.images import filter_images, get_eligible_galleries
from placemill.plans.brands.main_file import get_last_row_per_code
from placemill.plans.ledger.entries import (
    CONTENT_JOBS,
    SUCCESS,
    get_finished_jobs,
    is_valid_code,
    ledger_categories,
)
from placemill.plans.ledger.state import read_ledger
from placemill.plans.pages.profile import is_eligible_profile
from placemill.plans.run import Run
from placemill.sources.tables import (
    BRAND_IMAGES,
    BRAND_REVIEWS,
    BRANDS,
    FAQ_LINES,
    LLM_RESPONSES,
    WORK_LIST,
    Table,
)

SITE_RECORDS = Table(
    "site_records",
    """code string, orignalname string, fulladdress string, category string, main_image string,
    images array<string>, menu_images array<string>,
    hours array<struct<day: string, opening_hour: string, opening_type: string,
    closing_hour: string, closing_type: string>>, n_questions bigint, n_reviews bigint""",
)


def count_reviews_by_code(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("code").agg(count("*").alias("n_reviews"))


def collect_gallery_images(
    images: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Collect each code's first ``main_image``, and ``images`` and ``menu_images`` in row order.

    Arrays are sorted per block of row ids, so a code's final task only concatenates its blocks.
    """
    image_type = col("type")
    array_columns = {"images": "IMAGE", "menu_images": "MENU"}
    blocks = images.groupBy(
        "code", floor(col("row_id") / block_size).alias("block")
    ).agg(
        F.min(when(image_type == "MAIN", struct("row_id", "image"))).alias("main"),
        *(
            collect_ordered_list(
                "image", "row_id", where=image_type == type_value
            ).alias(name)
            for name, type_value in array_columns.items()
        ),
    )
    return blocks.groupBy("code").agg(
        F.min("main")["image"].alias("main_image"),
        *(
            flatten(collect_ordered_list(name, "block")).alias(name)
            for name in array_columns
        ),
    )


def brand_site_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the site's nested records: each brand with its images, hours and counts.

    Every child table is aggregated to one row per code before it is joined.
    """
    run = Run(spark, data_dir, out_dir)
    valid = run.load(BRANDS).filter(is_valid_code())
    brands = with_weekly_hours(
        get_last_row_per_code(valid, "orignalname", "fulladdress", "hour_text")
    )
    galleries = collect_gallery_images(
        filter_images(run.load(BRAND_IMAGES).filter(is_valid_code()))
    )
    questions = clean_records(parse_valid_records(run.load(FAQ_LINES)))
    child_tables = [
        ledger_categories(read_ledger(run).entries),
        galleries,
        questions.groupBy("code").agg(count_distinct("question").alias("n_questions")),
        count_reviews_by_code(run.load(BRAND_REVIEWS).filter("review IS NOT NULL")),
    ]
    for child_table in child_tables:
        brands = brands.join(child_table, "code", "left")
    records = brands.withColumns(
        {
            "hours": null_to_empty_array(flatten_weekly_ranges(with_position=False)),
            **{name: null_to_empty_array(name) for name in ("images", "menu_images")},
            **{name: zeroifnull(name) for name in ("n_questions", "n_reviews")},
        }
    )
    with run.store.batch("site_records") as batch:
        batch.replace(SITE_RECORDS, records)
    return run.store.read(SITE_RECORDS)


def publish_readiness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_reviews: int = 10,
) -> DataFrame:
    """Run all quality checks on every brand, and list the failures that block publishing."""
    run = Run(spark, data_dir, out_dir)
    valid = run.load(BRANDS).filter(is_valid_code())
    brands = get_last_row_per_code(
        valid.withColumn("is_sound", is_eligible_profile("hour_text")), "is_sound"
    )
    for child_table in (
        get_eligible_galleries(run.load(BRAND_IMAGES)),
        count_reviews_by_code(run.load(BRAND_REVIEWS)),
        get_finished_jobs(read_ledger(run).entries, CONTENT_JOBS, SUCCESS),
    ):
        brands = brands.join(child_table, "code", "left")
    checks = {
        "profile": col("is_sound"),
        "images": isnotnull("has_menu"),
        "reviews": col("n_reviews") >= min_reviews,
        **{job_name: array_contains("finished", job_name) for job_name in CONTENT_JOBS},
    }
    checks["menu"] |= ~null_to_default("has_menu", False)
    failures = [
        when(~null_to_default(check, False), name) for name, check in checks.items()
    ]
    results = brands.select("code", array_compact(array(*failures)).alias("missing"))
    return results.withColumn("is_ready", size("missing") == 0)


def orphan_code_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit every collected table for invalid codes and codes missing from the main file."""
    run = Run(spark, data_dir, out_dir)
    audited_tables = (WORK_LIST, BRAND_REVIEWS, BRAND_IMAGES, FAQ_LINES, LLM_RESPONSES)
    tables = {table.name: run.load(table) for table in (BRANDS, *audited_tables)}
    tables[FAQ_LINES.name] = parse_valid_records(tables[FAQ_LINES.name])
    keys = [
        df.selectExpr("code AS key", f"'{name}' AS origin")
        for name, df in tables.items()
    ]
    code_counts = count_keys_by_origin(union_all(keys), list(tables)).withColumn(
        "is_valid", is_valid_code("key")
    )
    table_metrics = [
        expr(f"""struct(
                '{name}' AS table_name,
                zeroifnull(sum({name})) AS n_rows,
                zeroifnull(sum({name}) FILTER (WHERE key IS NULL)) AS null_codes,
                zeroifnull(sum({name}) FILTER (WHERE NOT is_valid)) AS bad_length,
                zeroifnull(sum({name}) FILTER (WHERE is_valid AND brands = 0)) AS orphan_rows,
                count_if(is_valid AND brands = 0 AND {name} > 0) AS orphan_codes,
                count_if(is_valid AND brands > 0 AND {name} = 0) AS brands_without)""")
        for name in (table.name for table in audited_tables)
    ]
    return code_counts.agg(array(*table_metrics).alias("tables")).select(
        inline_outer("tables")
    )
