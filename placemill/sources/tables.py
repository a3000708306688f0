"""Declared schemas of the input tables.

The first column of each input table records arrival order. It defines "first" and "last"
throughout the library, because timestamps can arrive out of order and DataFrames are unordered.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    ``route_by`` is a partition column, used for example to separate a job's successful and failed
    rows. ``key`` is the unique key used for upserts. A table with ``bucket_by`` is bucketed and
    sorted by that column, and is always rewritten in full.
    """

    name: str
    ddl: str
    format: str = "parquet"
    route_by: str | None = None
    key: tuple[str, ...] = ()
    bucket_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def file_name(self) -> str:
        """The table's file or folder name in the input directory."""
        return f"{self.name}.parquet"

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from unions and joins."""
        return spark.sql(
            f"SELECT inline(CAST(NULL AS array<struct<{self.ddl}>>)) LIMIT 0"
        )


SEARCHES = Table(
    "searches",
    """search_id bigint, query_text string, lang string, geo_coordinates string, zoom int,
    max_results int, max_reviews int, links array<string>, sponsored_links array<string>,
    page_html string, searched_at timestamp""",
)
PLACE_PAGES = Table(
    "place_pages", "page_id bigint, link string, fetched_at timestamp, html string"
)
WORK_LIST = Table(
    "work_list",
    "row_id bigint, code string, map_url string, place_id string, queued_at timestamp",
)
JOB_LEDGER = Table(
    "job_ledger",
    """entry_id bigint, job_name string, record_key string, outcome string, category string,
    logged_at timestamp""",
)
PAGE_CAPTURES = Table(
    "page_captures",
    """capture_id bigint, kind string, target_key string, page_key string, http_status int,
    captured_at timestamp, html string""",
)
# Captures of places that may not have a code yet. Their target key is a place id instead of a code.
PLACE_CAPTURES = Table("place_captures", PAGE_CAPTURES.ddl)
BRANDS = Table(
    "brands",
    """row_id bigint, code string, orignalname string, englishname string, fulladdress string,
    price_levels string, phone string, rating double, num_reviews bigint, emble string,
    map_url string, hour_text string, brand_type string, about_status string, num_image bigint,
    place_id string, scraped_at timestamp""",
)
BRAND_REVIEWS = Table(
    "brand_reviews",
    """row_id bigint, code string, gg_url string, reviewer string, reviewer_url string,
    status_text string, time_text string, star string, review string, cat string,
    scraped_at timestamp""",
)
BRAND_IMAGES = Table(
    "brand_images",
    """row_id bigint, code string, image string, image_type string, menu_check string,
    map_url string""",
)
FAQ_LINES = Table("faq_lines", "line_id bigint, csv_record string")
CONTACT_RESPONSES = Table(
    "contact_responses",
    "response_id bigint, website string, http_status int, body_text string, received_at timestamp",
)
LLM_RESPONSES = Table(
    "llm_responses",
    """response_id bigint, code string, job_name string, answer_text string, finish_reason string,
    token_usage struct<prompt_tokens: bigint, completion_tokens: bigint>, received_at timestamp""",
)
TAXONOMY = Table(
    "taxonomy", "entry_id bigint, list_name string, parent_term string, term string"
)

INPUT_TABLES = (
    SEARCHES,
    PLACE_PAGES,
    WORK_LIST,
    JOB_LEDGER,
    PAGE_CAPTURES,
    PLACE_CAPTURES,
    BRANDS,
    BRAND_REVIEWS,
    BRAND_IMAGES,
    FAQ_LINES,
    CONTACT_RESPONSES,
    LLM_RESPONSES,
    TAXONOMY,
)
# Jobs append to these tables themselves, so they may not exist on the first run.
WRITTEN_BY_JOBS = (
    JOB_LEDGER,
    PLACE_PAGES,
    PAGE_CAPTURES,
    CONTACT_RESPONSES,
    LLM_RESPONSES,
)
OPTIONAL_TABLES = (*WRITTEN_BY_JOBS, PLACE_CAPTURES)
