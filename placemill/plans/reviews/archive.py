"""An append-only CSV archive of reviews, written in labelled batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, date_format, lit

from placemill.functions.dates import utc_date
from placemill.functions.text import null_to_default
from placemill.operators.sizing import repartition_small_input
from placemill.plans.run import Run
from placemill.sources.tables import BRAND_REVIEWS, Table

REVIEW_ARCHIVE = Table("review_archive", BRAND_REVIEWS.ddl, format="csv")


def review_csv_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the reviews as CSV, one append per UTC month, and read the archive back.

    Each month is committed separately. Later runs append only rows that are not archived yet.
    The round trip preserves all values, except that '' is read back as null.
    """
    run = Run(spark, data_dir, out_dir)
    month = null_to_default(date_format(utc_date("scraped_at"), "yyyy_MM"), "undated")
    label = concat(lit("reviews_"), month)
    archived_ids = run.store.read(REVIEW_ARCHIVE).select("row_id")
    new_reviews = repartition_small_input(run.load(BRAND_REVIEWS)).join(
        archived_ids, "row_id", "left_anti"
    )
    run.store.append_labelled(REVIEW_ARCHIVE, new_reviews, label)
    return run.store.read(REVIEW_ARCHIVE)
