"""Upsert newly captured profile pages into the main table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from placemill.operators.dedupe import keep_last
from placemill.plans.brands.main_file import get_last_row_per_code
from placemill.plans.ledger.entries import SUCCESS, is_valid_code
from placemill.plans.pages.captures import get_current_main_pages
from placemill.plans.pages.profile import CLOSED, parse_profiles
from placemill.plans.run import Run
from placemill.sources.store import Store
from placemill.sources.tables import BRANDS, PAGE_CAPTURES, Table

# Partitioned by each code's last action. Deleted codes remain as tombstones in their own
# partition, so they can be listed and are not reinserted from the main file.
MAIN_TABLE = Table(
    "main_table",
    """code string, orignalname string, fulladdress string, rating double, num_reviews bigint,
    hour string, brand_type string, num_image bigint, as_of timestamp, action string""",
    route_by="action",
)
_SHARED_COLUMNS = [
    "orignalname",
    "fulladdress",
    "rating",
    "num_reviews",
    "brand_type",
    "num_image",
]
_VALUE_COLUMNS = [*_SHARED_COLUMNS, "hour", "as_of"]


def merge_profiles(target: DataFrame, profiles: DataFrame) -> DataFrame:
    """Merge routed profiles into the target; each side has one row per code.

    A valid profile is inserted, or fully replaces an older row. A newer profile that shows
    the brand as closed marks it as deleted. All other profiles are ignored.
    """
    old, new = col("old"), col("new")
    joined = target.select("code", struct(*_VALUE_COLUMNS, "action").alias("old")).join(
        profiles.select("code", struct(*_VALUE_COLUMNS, "route").alias("new")),
        "code",
        "full",
    )
    is_absent = old.isNull() | (old["action"] == "deleted")
    is_newer = old["as_of"].isNull() | (new["as_of"] > old["as_of"])
    change_type = when(
        is_newer & (new["route"] == SUCCESS),
        when(is_absent, "inserted").otherwise("updated"),
    ).when(is_newer & ~is_absent & (new["hour"] == CLOSED), "deleted")
    is_changed = isnotnull("change")
    return (
        joined.withColumn("change", change_type)
        .filter(is_changed | old.isNotNull())
        .select(
            "code",
            *(
                when(is_changed, new[name]).otherwise(old[name]).alias(name)
                for name in _VALUE_COLUMNS
            ),
            coalesce("change", "old.action").alias("action"),
        )
    )


def read_deleted_codes(store: Store) -> DataFrame:
    return store.read(MAIN_TABLE, "deleted").select("code", "as_of")


def brand_upsert_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge captured profiles into the main table, inserting, updating or deleting brands."""
    run = Run(spark, data_dir, out_dir)
    with run.store.batch("brand_upsert") as batch:
        brands = get_last_row_per_code(
            run.load(BRANDS).filter(is_valid_code()),
            *_SHARED_COLUMNS,
            "hour_text",
            "scraped_at",
        )
        target = brands.selectExpr(
            "code",
            *_SHARED_COLUMNS,
            "hour_text AS hour",
            "scraped_at AS as_of",
            "'kept' AS action",
        )
        if run.store.live_folders(MAIN_TABLE):
            # Unchanged rows come from the main file. Profile changes override it only if newer.
            changed = run.store.read(MAIN_TABLE).filter("action != 'kept'")
            combined = changed.unionByName(target).withColumn(
                "is_kept", col("action") == "kept"
            )
            target = keep_last(combined, "code", ["as_of", "is_kept"])
        pages = get_current_main_pages(run.load(PAGE_CAPTURES), "profile").filter(
            is_valid_code()
        )
        profiles = parse_profiles(pages).withColumnRenamed("captured_at", "as_of")
        batch.replace(MAIN_TABLE, merge_profiles(target, profiles))
    return run.store.read(MAIN_TABLE).filter("action != 'deleted'")
