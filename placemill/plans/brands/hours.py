"""Build the opening hours table: one row per brand, weekday and time range."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    flatten,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from placemill.functions import hours
from placemill.operators.columns import with_column_no_pushdown
from placemill.operators.sizing import repartition_small_input
from placemill.plans.ledger.entries import SUCCESS, route_by
from placemill.plans.run import Run
from placemill.sources.tables import BRANDS, Table

OPENING_HOURS = Table(
    "opening_hours",
    """row_id bigint, code string, day string, range_pos int, opening_hour string,
    opening_type string, closing_hour string, closing_type string, orignalname string,
    problem string, route string""",
    route_by="route",
)
HOURS_REPORT = Table("opening_hours_report", "codes_before bigint, codes_after bigint")


def with_weekly_hours(brands: DataFrame) -> DataFrame:
    """Parse ``hour_text`` into ``week``, the time ranges per weekday; null if a time is invalid."""
    text = col("hour_text")
    entries = col("entries")
    is_uniform = hours.has_uniform_hours(text)
    week = when(is_uniform, hours.parse_uniform_hours(text)).when(
        ~hours.has_invalid_time(entries), hours.last_per_weekday(entries)
    )
    staged = brands.withColumn(
        "entries", when(~is_uniform, hours.parse_weekly_hours(text))
    )
    return with_column_no_pushdown(staged, "week", week).drop("entries")


def flatten_weekly_ranges(with_position: bool = True) -> Column:
    """Flatten the ``week`` column into an array of time ranges, each with its day."""

    def build_day_ranges(day: Column) -> Column:
        def build_range_struct(time_range: Column, index: Column) -> Column:
            position = [(index + 1).alias("range_pos")] if with_position else []
            time_fields = (time_range[name].alias(name) for name in hours.RANGE_FIELDS)
            return struct(day["day"].alias("day"), *position, *time_fields)

        return transform(day["ranges"], build_range_struct)

    return flatten(transform("week", build_day_ranges))


def expand_hours(brands: DataFrame) -> DataFrame:
    """Explode hours into one 'success' row per range, or one 'failed' row if a time is invalid."""
    parsed = with_weekly_hours(
        repartition_small_input(brands).filter("hour_text IS NOT NULL")
    )
    is_valid = isnotnull("week")
    error = when(
        ~is_valid, concat(lit("Impossible or ambiguous time in: "), "hour_text")
    )
    parsed = parsed.select("*", error.alias("problem"), route_by(is_valid))
    ranges = inline(coalesce(flatten_weekly_ranges(), array(lit(None))))
    return parsed.select("row_id", "code", ranges, "orignalname", "problem", "route")


def count_coverage(brands: DataFrame) -> DataFrame:
    """Return one row of distinct code counts: total, with hours text, and with any time range."""
    codes = (
        with_weekly_hours(repartition_small_input(brands).filter("code IS NOT NULL"))
        .groupBy("code")
        .agg(
            bool_or(isnotnull("hour_text")).alias("has_text"),
            bool_or(size(flatten("week.ranges")) > 0).alias("has_ranges"),
        )
    )
    return codes.agg(
        count("*").alias("codes_before"),
        count_if("has_text").alias("codes_after"),
        count_if("has_ranges").alias("codes_with_ranges"),
    )


def opening_hours_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Overwrite the hours table, quarantine rows with invalid times, and report coverage."""
    run = Run(spark, data_dir, out_dir)
    if source:
        run.use_source(BRANDS, source, ["code", "orignalname", "hour_text"])
    brands = run.load(BRANDS)
    report = brands.selectExpr(
        "count(DISTINCT code) AS codes_before",
        "count(DISTINCT code) FILTER (WHERE hour_text IS NOT NULL) AS codes_after",
    )
    with run.store.batch("opening_hours") as batch:
        batch.replace_all({OPENING_HOURS: expand_hours(brands), HOURS_REPORT: report})
    return _select_valid_ranges(run.store.read(OPENING_HOURS))


def uniform_opening_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expand hours given as one range for all days, such as check-in and check-out, by weekday."""
    run = Run(spark, data_dir, out_dir)
    brands = run.load(BRANDS)
    return _select_valid_ranges(
        expand_hours(brands.filter(hours.has_uniform_hours(col("hour_text"))))
    )


def hours_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how many brands are dropped for missing or unparseable opening hours."""
    run = Run(spark, data_dir, out_dir)
    return count_coverage(run.load(BRANDS))


def _select_valid_ranges(df: DataFrame) -> DataFrame:
    return df.filter(col("route") == SUCCESS).drop("problem", "route")
