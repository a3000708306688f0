"""Streaming validation and status tracking for LLM responses."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, isnull, when

from placemill.plans.content.answers import (
    ACCEPTED,
    RESPONSE_VERDICTS,
    validate_answers_against,
    route_verdicts,
)
from placemill.plans.ledger.entries import ledger_categories
from placemill.plans.ledger.state import read_ledger
from placemill.plans.run import Run
from placemill.session import run_concurrently
from placemill.sources.store import Batch, Store
from placemill.sources.tables import LLM_RESPONSES, TAXONOMY, Table
from placemill.streaming.job import (
    DEFAULT_MICRO_BATCHES,
    StreamJob,
    materialize_static_side,
)

# A late response may be the first accepted one, so the state must retain the ids of all attempts.
# Grouping them into blocks of this many consecutive ids bounds the state row size for hot keys.
IDS_PER_BLOCK = 65_536

_KEY_COLUMNS = ["job_name", "code"]

# The 'failed' route partition serves as the error table.
ARRIVED_VERDICTS = replace(RESPONSE_VERDICTS, name="arrived_verdicts")
CONTENT_STATUS = Table(
    "content_status",
    """job_name string, code string, block bigint, accepted_id bigint, n_responses bigint,
    n_tries bigint""",
    key=(*_KEY_COLUMNS, "block"),
)


def status_changes(run: Run, responses: DataFrame) -> DataFrame:
    """Return the verdicts for new responses and the updated status of each affected ``block``."""
    categories = materialize_static_side(
        run, ledger_categories(read_ledger(run).entries), "categories"
    )
    taxonomy = materialize_static_side(run, run.load(TAXONOMY), TAXONOMY.name)
    verdicts = route_verdicts(validate_answers_against(responses, categories, taxonomy))
    accepted_id = F.min(when(col("verdict") == ACCEPTED, col("response_id")))
    blocks = verdicts.groupBy(
        *_KEY_COLUMNS, expr(f"response_id div {IDS_PER_BLOCK} AS block")
    ).agg(accepted_id.alias("accepted_id"), collect_set("response_id").alias("ids"))
    status = blocks.selectExpr(
        *CONTENT_STATUS.key,
        "accepted_id",
        "bigint(size(ids)) AS n_responses",
        "bigint(size(filter(ids, id -> id <= coalesce(accepted_id, id)))) AS n_tries",
    )
    return status.unionByName(
        verdicts.dropDuplicates(["response_id"]), allowMissingColumns=True
    )


def write_status(run: Run, batch: Batch, changes: DataFrame) -> None:
    run_concurrently(
        run.spark,
        [
            lambda: batch.append(ARRIVED_VERDICTS, changes.filter("block IS NULL")),
            lambda: batch.upsert(CONTENT_STATUS, changes.filter("block IS NOT NULL")),
        ],
    )


def content_status(store: Store) -> DataFrame:
    """Return the first accepted response and the attempts it took, for each job and code."""
    prior_blocks = (
        Window.partitionBy(_KEY_COLUMNS)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    not_yet_accepted = count("accepted_id").over(prior_blocks) == 0
    return (
        store.read(CONTENT_STATUS)
        .withColumn("n_tries", when(not_yet_accepted, col("n_tries")))
        .groupBy(_KEY_COLUMNS)
        .agg(
            F.min("accepted_id").alias("accepted_id"),
            *(F.sum(name).alias(name) for name in ("n_responses", "n_tries")),
        )
        .withColumn("needs_retry", isnull("accepted_id"))
    )


CONTENT_TRACKER = StreamJob(
    "content_status",
    {LLM_RESPONSES: lambda df: df.filter("code IS NOT NULL")},
    status_changes,
    write_status,
)


def stream_content_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Validate responses as they arrive, tracking attempt counts and whether a retry is needed.

    Validation uses a snapshot of the ledger and taxonomy taken when the stream was last started.
    """
    return content_status(
        CONTENT_TRACKER.backfill(spark, data_dir, out_dir, deliveries)
    )
