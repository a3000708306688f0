"""Content jobs: store the first accepted LLM answer of each pending brand as its page content."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    avg,
    col,
    explode,
    lit,
    posexplode,
)

from placemill.functions.text import trim
from placemill.operators.dedupe import keep_first, union_all
from placemill.operators.joins import anti_join, lookup
from placemill.plans.content.answers import (
    ACCEPTED,
    MAX_SCORE,
    MIN_SCORE,
    validate_categorised_answers,
    score_map,
)
from placemill.plans.content.prompts import (
    PROMPT_TABLES,
    get_codes_to_prompt,
    store_prompts,
)
from placemill.plans.content.taxonomy import with_options
from placemill.plans.ledger.entries import CONTENT_JOBS, SUCCESS, ledger_categories
from placemill.plans.ledger.state import read_ledger
from placemill.plans.reviews.by_brand import store_grouped
from placemill.plans.run import Run
from placemill.session import run_concurrently
from placemill.sources.scratch import materialize
from placemill.sources.tables import JOB_LEDGER, LLM_RESPONSES, TAXONOMY, Table

# Site identifiers of the page slots that each job's content fills.
CONTENT_SLOTS = {
    "overview": "HOME.S1.P1.C1",
    "photo": "PHOTO.S20.P1.C1",
    "menu": "MENU.S34.P1.C1",
}

_COMMON_DDL = "code string, response_id bigint, content string, type string"
_TOKEN_USAGE_DDL = "input_token bigint, output_token bigint"
CONTENT_TABLES = {
    "overview": Table(
        "overview_content", f"{_COMMON_DDL}, category string, {_TOKEN_USAGE_DDL}"
    ),
    "photo": Table(
        "photo_content",
        f"{_COMMON_DDL}, subcate1 string, subcate2 string, subcate3 string, "
        f"sub_score map<string, double>, {_TOKEN_USAGE_DDL}",
    ),
    "menu": Table("menu_content", f"{_COMMON_DDL}, {_TOKEN_USAGE_DDL}"),
}
PROS_CONS = Table(
    "pros_cons", "code string, pair_pos int, advantages string, disadvantages string"
)
REJECTED_ANSWERS = Table(
    "rejected_answers",
    "response_id bigint, code string, job_name string, verdict string, answer_text string",
)


def validate_pending_answers(run: Run, job_name: str) -> DataFrame:
    """Validate the answers for the codes a job would prompt, and add the job's content columns."""
    category_expr = "category" if job_name == "photo" else "string(NULL) AS category"
    pending_codes = get_codes_to_prompt(run, job_name).selectExpr("code", category_expr)
    answers = run.load(LLM_RESPONSES).filter(col("job_name") == job_name)
    answers = lookup(answers, pending_codes, "code", "inner", salt_by="response_id")
    # A literal job name lets the optimizer prune the parsing logic for the other jobs.
    validated = validate_categorised_answers(
        answers.withColumn("job_name", lit(job_name)), run.load(TAXONOMY)
    )
    content_columns = {
        "type": lit(CONTENT_SLOTS[job_name]),
        "input_token": col("token_usage.prompt_tokens"),
        "output_token": col("token_usage.completion_tokens"),
    }
    if job_name == "photo":
        content_columns["sub_score"] = score_map()
    return validated.withColumns(content_columns)


def get_first_accepted_answers(validated: DataFrame) -> DataFrame:
    accepted = validated.filter(col("verdict") == ACCEPTED).drop(
        "verdict", "answer_text", "job_name"
    )
    return keep_first(accepted, "code", "response_id")


def explode_pros_cons(overviews: DataFrame) -> DataFrame:
    pairs = posexplode(arrays_zip("advantages", "disadvantages")).alias("index", "pair")
    return overviews.select("code", pairs).selectExpr(
        "code", "index + 1 AS pair_pos", "pair.*"
    )


def store_content(run: Run, job_name: str) -> None:
    """Store accepted content, rejected answers and ledger entries in one commit.

    A code whose answers were all rejected gets no ledger entry, so it is prompted again.
    """
    table = CONTENT_TABLES[job_name]
    is_overview = job_name == "overview"
    required_columns = [*table.columns, "job_name", "verdict", "answer_text"]
    required_columns += ["advantages", "disadvantages"] if is_overview else []
    with run.store.batch(job_name) as batch:
        validated = materialize(
            validate_pending_answers(run, job_name).select(required_columns), "answers"
        )
        content = get_first_accepted_answers(validated)
        rejected = validated.filter(col("verdict") != ACCEPTED)
        ledger_exprs = ["code AS record_key", f"'{SUCCESS}' AS outcome"]
        ledger_exprs += ["category"] if is_overview else []
        outputs = {
            table: content,
            REJECTED_ANSWERS: anti_join(
                rejected.select(REJECTED_ANSWERS.columns).distinct(),
                run.store.read(REJECTED_ANSWERS),
                "response_id",
            ),
            JOB_LEDGER: read_ledger(run).new_entries(
                job_name, content.selectExpr(*ledger_exprs)
            ),
        }
        if is_overview:
            outputs[PROS_CONS] = explode_pros_cons(content)
        batch.append_all(outputs)


def overview_content_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate overview answers, and store page content and one category per pending brand."""
    return _run_content_job(
        spark, data_dir, out_dir, "overview", CONTENT_TABLES["overview"]
    )


def pros_cons_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the overview job and return the two advantage and disadvantage pairs of each brand."""
    return _run_content_job(spark, data_dir, out_dir, "overview", PROS_CONS)


def photo_content_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate photo answers, and store content, up to three subcategories and criteria scores."""
    return _run_content_job(spark, data_dir, out_dir, "photo", CONTENT_TABLES["photo"])


def menu_content_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the menu text of each pending brand that has menu images."""
    return _run_content_job(spark, data_dir, out_dir, "menu", CONTENT_TABLES["menu"])


def content_run_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the three content jobs, store the remaining prompts, and return counts per job.

    The overview job runs first because photo prompts depend on the categories it assigns.
    """
    run = Run(spark, data_dir, out_dir)

    def store_remaining_outputs(job_name: str) -> None:
        if job_name != "overview":
            store_content(run, job_name)
        store_prompts(run, job_name, grouped=True)

    run_concurrently(
        spark, [partial(store_content, run, "overview"), partial(store_grouped, run)]
    )
    run_concurrently(
        spark, [partial(store_remaining_outputs, job_name) for job_name in CONTENT_JOBS]
    )
    counts = []
    for job_name in CONTENT_JOBS:
        accepted = run.store.read(CONTENT_TABLES[job_name]).selectExpr(
            "true AS accepted"
        )
        pending = run.store.read(PROMPT_TABLES[job_name]).selectExpr(
            "false AS accepted"
        )
        counts.append(
            accepted.union(pending).selectExpr(
                f"'{job_name}' AS job_name",
                "count(*) AS n_prompts",
                "count_if(accepted) AS n_accepted",
                "count_if(NOT accepted) AS n_left",
            )
        )
    return union_all(counts)


def criteria_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return stored and newly accepted photo scores with validation flags and category means."""
    run = Run(spark, data_dir, out_dir)
    new_content = get_first_accepted_answers(
        validate_pending_answers(run, "photo").select(
            "code", "response_id", "verdict", "sub_score"
        )
    )
    content = union_all(
        [run.store.read(CONTENT_TABLES["photo"]), materialize(new_content, "scores")]
    )
    content = content.join(ledger_categories(read_ledger(run).entries), "code")
    scores = (
        with_options(content, run.load(TAXONOMY))
        .select("*", explode("sub_score").alias("criterion", "score"))
        .withColumn("name", trim("criterion"))
        .withColumn("is_listed", array_contains("criteria", col("name")))
        .withColumn("in_range", col("score").between(MIN_SCORE, MAX_SCORE))
    )
    group_keys = ["category", "name"]
    means = (
        scores.filter("in_range")
        .groupBy(group_keys)
        .agg(avg("score").alias("category_mean"))
    )
    return lookup(scores, means, group_keys, salt_by="code").select(
        "code",
        "criterion",
        "category",
        "score",
        "is_listed",
        "in_range",
        "category_mean",
    )


def _run_content_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    job_name: str,
    result_table: Table,
) -> DataFrame:
    run = Run(spark, data_dir, out_dir)
    store_content(run, job_name)
    return run.store.read(result_table)
