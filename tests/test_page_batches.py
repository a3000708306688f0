"""Test the Arrow batch size limit for pages sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count

from placemill.plans.pages import captures

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_read_pages_limits_arrow_batch_size(spark, monkeypatch):
    @arrow_udf("long")
    def get_batch_bytes(pages: pa.Array) -> pa.Array:
        return pa.array([pages.nbytes] * len(pages))

    monkeypatch.setattr(
        captures, "html_fields", lambda html, layout: get_batch_bytes(html)
    )
    pages = (
        spark.newSession()
        .range(1000, 3000, 1, 1)
        .selectExpr("repeat(id, 2500) AS html")
    )
    n_pages, max_bytes = (
        captures.read_pages(pages, {}).agg(count("page"), F.max("page")).first()
    )
    assert n_pages == 2000
    assert max_bytes < 3_000_000


def test_existing_session_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "12345")
    captures.limit_page_batches(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "12345"
