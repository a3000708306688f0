"""Send prompts to an LLM, retrying each until its response passes validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, from_json, lit, row_number

from placemill.operators.joins import anti_join
from placemill.plans.content.answers import ACCEPTED, validate_answers
from placemill.plans.content.jobs import store_content
from placemill.plans.content.prompts import build_prompt_rows
from placemill.plans.ledger.entries import JOB_NAMES
from placemill.plans.reviews.by_brand import store_grouped
from placemill.plans.run import Run
from placemill.services.calls import Service
from placemill.services.slices import REFUSED_CALLS, call_in_slices, get_refused_calls
from placemill.session import run_concurrently
from placemill.sources.scratch import materialize
from placemill.sources.tables import LLM_RESPONSES

_COMPLETION_DDL = """choices array<struct<message: struct<content: string>, finish_reason: string>>,
    usage struct<prompt_tokens: bigint, completion_tokens: bigint>"""


def generate_until_accepted(
    run: Run, service: Service, job_name: str, max_tries: int
) -> None:
    """Send the prompt for each pending code with no accepted answer, up to ``max_tries`` times.

    Requests contain only ``code``, ``job_name``, ``try_no``, ``max_tokens`` and ``prompt``, to
    avoid duplicating the reviews and lists already embedded in the prompt.
    """

    def build_outputs(replies: DataFrame) -> dict:
        job_index = JOB_NAMES.index(job_name)
        last_id = run.last_id(LLM_RESPONSES)
        answers = run.continuing(
            LLM_RESPONSES, _parse_completions(replies), ["code"], job_index, last_id
        )
        return {
            LLM_RESPONSES: answers,
            REFUSED_CALLS: get_refused_calls(replies, job_name, "code"),
        }

    def get_pending_prompts(prompts: DataFrame, responses: DataFrame) -> DataFrame:
        validated = validate_answers(run, responses.filter(col("job_name") == job_name))
        accepted = validated.filter(col("verdict") == ACCEPTED)
        return materialize(
            anti_join(prompts, accepted, "code"), "prompts", compression="zstd"
        )

    prompts = build_prompt_rows(run, job_name, grouped=True).select(
        "code", "max_tokens", "prompt"
    )
    responses = run.load(LLM_RESPONSES)
    for attempt in range(1, max_tries + 1):
        prompts = get_pending_prompts(prompts, responses)
        if prompts.isEmpty():
            break
        requests = prompts.withColumns(
            {"job_name": lit(job_name), "try_no": lit(attempt)}
        )
        label = f"{job_name}_generation"
        call_in_slices(
            run.store, label, service, requests, ["code", "job_name"], build_outputs
        )
        responses = run.store.read(LLM_RESPONSES)


def generate_content(run: Run, service: Service, max_tries: int = 3) -> DataFrame:
    """Generate and store all pending content; return the answers with their validation results.

    The photo job depends on the categories assigned by the overview job. The menu job is
    independent and runs concurrently, so each branch gets half of the service's rate limit.
    """
    shared_service = service.shared_by(2)
    store_grouped(run)

    def generate(*job_names: str) -> None:
        for job_name in job_names:
            generate_until_accepted(run, shared_service, job_name, max_tries)
            store_content(run, job_name)

    run_concurrently(
        run.spark, [lambda: generate("overview", "photo"), lambda: generate("menu")]
    )
    validated = validate_answers(run, run.store.read(LLM_RESPONSES))
    attempt = row_number().over(
        Window.partitionBy("code", "job_name").orderBy("response_id")
    )
    return validated.select(
        "code",
        "job_name",
        attempt.alias("try_no"),
        "verdict",
        "answer_text",
        "token_usage.*",
    )


def _parse_completions(responses: DataFrame) -> DataFrame:
    completions = responses.filter("http_status = 200").withColumn(
        "reply", from_json("body", _COMPLETION_DDL)
    )
    return completions.selectExpr(
        "code",
        "job_name",
        "get(reply.choices, 0).message.content AS answer_text",
        "get(reply.choices, 0).finish_reason AS finish_reason",
        "reply.usage AS token_usage",
        "received_at",
    )
