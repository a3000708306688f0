"""Parse and validate the language model's answers, recording the reason for each rejection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_remove,
    col,
    count,
    count_if,
    create_map,
    expr,
    get,
    instr,
    isnull,
    lit,
    map_concat,
    map_filter,
    nullifzero,
    size,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from placemill.functions.arrays import combine_pairs
from placemill.functions.dates import utc_date
from placemill.functions.measures import parse_decimal
from placemill.functions.text import (
    before,
    replace_newlines,
    null_to_default,
    replace,
    trim,
    word_count,
)
from placemill.operators.columns import with_column_no_pushdown
from placemill.operators.joins import lookup
from placemill.operators.sizing import repartition_small_input
from placemill.plans.content.taxonomy import with_options
from placemill.plans.ledger.entries import CONTENT_JOBS, ledger_categories, route_by
from placemill.plans.ledger.state import read_ledger
from placemill.plans.run import Run
from placemill.sources.tables import LLM_RESPONSES, TAXONOMY, Table

# Labels and separators requested by the prompts and used to split the answers.
OVERVIEW_LABEL = "Overview Page Content:"
CATEGORY_LABEL = "Brand Category:"
ADVANTAGE_LABEL = "Brand Advantage:"
DISADVANTAGE_LABEL = "Brand Disadvantage:"
OVERVIEW_SEPARATOR = "####"
PHOTO_LABEL = "Photo Page Content:"
SUBCATEGORY_LABEL = "Brand Sub-Category:"
SCORE_LABEL = "Brand Criteria Score:"
PHOTO_SEPARATOR = "###"

# Minimum word count needed to fill a page, and the score range requested by the prompts.
MIN_CONTENT_WORDS = 101
MIN_SCORE, MAX_SCORE = 6.0, 9.5

ACCEPTED = "accepted"

# The 'failed' route serves as the error table.
RESPONSE_VERDICTS = Table(
    "response_verdicts",
    """response_id bigint, code string, job_name string, verdict string, rejected_text string,
    route string""",
    route_by="route",
)


def parse_answers(responses: DataFrame) -> DataFrame:
    """Parse each answer into columns. Fields that don't apply to its job are null."""
    text = col("answer_text")
    is_overview, is_photo = (col("job_name") == name for name in ("overview", "photo"))

    def extract_section(label: str) -> Column:
        """Return the text after the label, up to any next occurrence; null if it is missing."""
        return when(text.contains(label), split_part(text, lit(label), lit(2)))

    def extract_content(content_label: str, next_label: str) -> Column:
        return replace_newlines(trim(replace(before(text, next_label), content_label)))

    def split_items(section: Column) -> Column:
        return array_remove(transform(split(section, OVERVIEW_SEPARATOR), trim), "")

    category_start = nullifzero(instr(text, CATEGORY_LABEL)) + len(CATEGORY_LABEL)
    overview_fields = {
        "named_category": trim(before(trim(substr(text, category_start)), "\n")),
        "advantages": split_items(
            before(extract_section(ADVANTAGE_LABEL), DISADVANTAGE_LABEL)
        ),
        "disadvantages": split_items(extract_section(DISADVANTAGE_LABEL)),
    }
    subcategories = split(
        before(extract_section(SUBCATEGORY_LABEL), SCORE_LABEL), PHOTO_SEPARATOR
    )
    photo_fields = {
        "named_subcategories": transform(subcategories, trim),
        "score_pieces": split(trim(extract_section(SCORE_LABEL)), PHOTO_SEPARATOR),
    }
    return responses.withColumns(
        {
            "content": when(
                is_overview, extract_content(OVERVIEW_LABEL, CATEGORY_LABEL)
            )
            .when(is_photo, extract_content(PHOTO_LABEL, SUBCATEGORY_LABEL))
            .otherwise(replace(text, "\n")),
            **{
                name: when(is_overview, field)
                for name, field in overview_fields.items()
            },
            **{name: when(is_photo, field) for name, field in photo_fields.items()},
        }
    )


def has_options() -> Column:
    """Check whether a category has the subcategories and criteria required for photo content."""
    return expr("coalesce(size(subcategories) > 0 AND size(criteria) > 0, false)")


def validate_answers(run: Run, responses: DataFrame) -> DataFrame:
    """Parse the content jobs' answers and add their ``verdict``."""
    return validate_answers_against(
        responses, ledger_categories(read_ledger(run).entries), run.load(TAXONOMY)
    )


def validate_answers_against(
    responses: DataFrame, categories: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Like ``validate_answers``, using the given taxonomy and ``code``-to-``category`` mapping."""
    answers = repartition_small_input(responses).filter(
        col("job_name").isin(CONTENT_JOBS)
    )
    return validate_categorised_answers(
        lookup(answers, categories, "code", salt_by="response_id"), taxonomy
    )


def validate_categorised_answers(answers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Validate photo answers by their code's ``category``, and overviews by the one they name."""
    category = expr("IF(job_name = 'photo', category, named_category)")
    parsed = with_options(
        parse_answers(answers).withColumn("category", category), taxonomy
    )
    return with_column_no_pushdown(
        parsed.withColumns(_subcategories()), "verdict", _verdict()
    )


def score_map() -> Column:
    """Map a photo answer's criteria to scores, keeping the last numeric value for duplicates."""
    pairs = combine_pairs(
        col("score_pieces"),
        lambda name, value: struct(
            name.alias("name"), parse_decimal(value).alias("score")
        ),
    )
    return aggregate(
        F.filter(pairs, lambda pair: pair["score"].isNotNull()),
        create_map().cast("map<string, double>"),
        lambda scores, pair: map_concat(
            map_filter(scores, lambda name, _: name != pair["name"]),
            create_map(pair["name"], pair["score"]),
        ),
    )


def response_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each answer's acceptance or rejection reason, and quarantine the rejected texts."""
    run = Run(spark, data_dir, out_dir)
    validated = validate_answers(run, run.load(LLM_RESPONSES))
    with run.store.batch("response_verdicts") as batch:
        batch.replace(RESPONSE_VERDICTS, build_distinct_verdicts(validated))
    return run.store.read(RESPONSE_VERDICTS).drop("rejected_text", "route")


def build_distinct_verdicts(validated: DataFrame) -> DataFrame:
    """Return one routed row per response, deduplicating repeated deliveries."""
    return route_verdicts(validated).distinct()


def route_verdicts(validated: DataFrame) -> DataFrame:
    is_accepted = col("verdict") == ACCEPTED
    rejected_text = when(~is_accepted, col("answer_text")).alias("rejected_text")
    return validated.select(
        "response_id",
        "code",
        "job_name",
        "verdict",
        rejected_text,
        route_by(is_accepted),
    )


def token_usage_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report token usage per job and day, including the tokens spent on rejected answers."""
    run = Run(spark, data_dir, out_dir)
    validated = validate_answers(run, run.load(LLM_RESPONSES))
    responses = validated.select(
        "response_id",
        "job_name",
        utc_date("received_at").alias("usage_date"),
        (col("verdict") == ACCEPTED).alias("accepted"),
        zeroifnull("token_usage.prompt_tokens").alias("input"),
        zeroifnull("token_usage.completion_tokens").alias("output"),
    )
    grouped = responses.distinct().groupBy("job_name", "usage_date")
    return grouped.agg(
        count("*").alias("n_responses"),
        count_if("accepted").alias("n_accepted"),
        F.sum("input").alias("input_tokens"),
        F.sum("output").alias("output_tokens"),
        expr("sum(IF(accepted, 0, input + output)) AS wasted_tokens"),
    )


def _subcategories() -> dict[str, Column]:
    """Return the first three subcategories as columns, null from the first disallowed one on."""
    columns, all_allowed = {}, lit(True)
    for index in range(3):
        subcategory = get("named_subcategories", index)
        all_allowed &= array_contains("subcategories", subcategory)
        columns[f"subcate{index + 1}"] = when(all_allowed, subcategory)
    return columns


def _verdict() -> Column:
    """Return the first check that an answer fails, or ``ACCEPTED`` if it passes them all."""
    too_short = word_count("content") < MIN_CONTENT_WORDS
    missing_label = (
        isnull("named_category") | isnull("advantages") | isnull("disadvantages")
    )
    overview_error = (
        when(missing_label, "missing_label")
        .when(too_short, "too_short")
        .when(isnull("subcategories"), "bad_category")
        .when(
            expr("size(advantages) != 2 OR size(disadvantages) != 2"), "bad_pros_cons"
        )
    )
    # Each allowed subcategory among the first two must be followed by another array element.
    missing_element = expr("size(named_subcategories) < IF(subcate2 IS NULL, 2, 3)")
    photo_error = (
        when(isnull("named_subcategories") | isnull("score_pieces"), "missing_label")
        .when(too_short, "too_short")
        .when(~has_options(), "bad_category")
        .when(size("score_pieces") % 2 == 1, "bad_scores")
        .when(isnull("subcate1") | missing_element, "bad_subcategory")
    )
    job_name = col("job_name")
    rejection_reason = (
        when(
            expr("answer_text IS NULL OR answer_text = '' AND job_name != 'menu'"),
            "empty",
        )
        .when(job_name == "overview", overview_error)
        .when(job_name == "photo", photo_error)
    )
    return null_to_default(rejection_reason, ACCEPTED)
