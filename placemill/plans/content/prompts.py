"""Build LLM prompts: one per brand and missing content type."""

from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, isnotnull, isnull, lit, when

from placemill.functions.text import null_to_default
from placemill.operators.joins import prefilter
from placemill.plans.brands.main_file import get_last_row_per_code
from placemill.plans.content import answers
from placemill.plans.content.taxonomy import term_list, with_options
from placemill.plans.ledger.entries import ledger_categories
from placemill.plans.ledger.pending import get_codes_without_content
from placemill.plans.ledger.state import read_ledger
from placemill.plans.reviews.by_brand import (
    GROUPED_REVIEWS,
    concat_first_reviews,
    concat_first_words,
    filter_reviews_with_text,
)
from placemill.plans.run import Run
from placemill.sources.tables import (
    BRAND_IMAGES,
    BRAND_REVIEWS,
    BRANDS,
    TAXONOMY,
    Table,
)

# Maximum number of completion tokens per answer.
MAX_TOKENS = {"overview": 500, "photo": 350, "menu": 300}

_PROMPT_PREAMBLE = """You write pages for a business directory. Use only what the customer reviews below say.
Write in a neutral third person, without pronouns for the business, without a heading, and with the
keywords that a searcher would use. Keep the business name in its own language.

Business: {name}
Address: {address}
Reviews: {reviews}
"""
TEMPLATES = {
    "overview": f"""{_PROMPT_PREAMBLE}Categories: {{categories}}

Introduce the business and its strengths in about 240 words. Then pick the one category that fits
best, copied exactly, and name two advantages and two disadvantages of at most 30 words each.
Answer in exactly this form:
{answers.OVERVIEW_LABEL} <introduction>
{answers.CATEGORY_LABEL} <category>
{answers.ADVANTAGE_LABEL} <first>{answers.OVERVIEW_SEPARATOR}<second>
{answers.DISADVANTAGE_LABEL} <first>{answers.OVERVIEW_SEPARATOR}<second>""",
    "photo": f"""{_PROMPT_PREAMBLE}Subcategories: {{subcategories}}
Criteria: {{criteria}}

For the photo page, describe in about 200 words what is pleasant to see at and around the business.
Then pick the three subcategories that fit best, copied exactly, and score every criterion from
{answers.MIN_SCORE} to {answers.MAX_SCORE} with one decimal. Answer in exactly this form:
{answers.PHOTO_LABEL} <description>
{answers.SUBCATEGORY_LABEL} {answers.PHOTO_SEPARATOR.join(["<first>", "<second>", "<third>"])}
{answers.SCORE_LABEL} {answers.PHOTO_SEPARATOR.join(["<criterion>", "<score>"] * 2)} and so on""",
    "menu": f"""{_PROMPT_PREAMBLE}
Write a menu description of 180 to 200 words, about the dishes, drinks or services that the reviews
praise. Answer with the description alone.""",
}

PROMPT_TABLES = {
    "overview": Table(
        "overview_prompts",
        """code string, name string, address string, reviews string, categories array<string>,
        max_tokens int, prompt string""",
    ),
    "photo": Table(
        "photo_prompts",
        """code string, name string, address string, category string, reviews string,
        subcategories array<string>, criteria array<string>, max_tokens int, prompt string""",
    ),
    "menu": Table(
        "menu_prompts",
        "code string, name string, address string, reviews string, max_tokens int, prompt string",
    ),
}
SKIPPED_PHOTO_CODES = Table(
    "held_back_photo_codes", "code string, category string, reason string"
)


def get_photo_candidates(run: Run, codes: DataFrame) -> DataFrame:
    """Filter ``codes`` to brands without photo content, adding their category and its options."""
    ledger = read_ledger(run)
    brand_codes = codes.join(
        run.load(BRANDS).select("code").distinct(), "code", "left_semi"
    )
    pending_codes = get_codes_without_content(brand_codes, ledger, "photo")
    categorised = pending_codes.join(ledger_categories(ledger.entries), "code", "left")
    return with_options(categorised, run.load(TAXONOMY))


def get_codes_to_prompt(
    run: Run, job_name: str, codes: DataFrame | None = None
) -> DataFrame:
    """Filter distinct ``codes`` (default: all with review text) to those that need a prompt."""
    codes = get_reviewed_codes(run) if codes is None else codes
    if job_name == "photo":
        return get_photo_candidates(run, codes).filter(answers.has_options())
    if job_name == "menu":
        menu_codes = (
            run.load(BRAND_IMAGES)
            .filter("image_type = 'MENU'")
            .select("code")
            .distinct()
        )
        codes = codes.join(menu_codes, "code", "left_semi")
    return get_codes_without_content(codes, read_ledger(run), job_name)


def get_reviewed_codes(run: Run) -> DataFrame:
    return filter_reviews_with_text(run.load(BRAND_REVIEWS)).select("code").distinct()


def get_prompt_reviews(run: Run, job_name: str, grouped: bool) -> DataFrame:
    """Return the review text for a job's prompts, covering at least all pending codes.

    Overview prompts use full reviews; the others use only the first words. With ``grouped``, those
    excerpts are read from the stored grouped reviews table, which must be up to date.
    """
    if grouped and job_name != "overview":
        if not run.store.live_folders(GROUPED_REVIEWS):
            raise FileNotFoundError(
                f"There are no grouped reviews in {run.store.folder.path}"
            )
        return run.store.read(GROUPED_REVIEWS).select("code", "content")
    reviews = run.load(BRAND_REVIEWS)
    filtered = prefilter(
        reviews,
        "code",
        lambda: get_codes_to_prompt(run, job_name, reviews.select("code").distinct()),
    )
    return (
        concat_first_reviews(filtered)
        if job_name == "overview"
        else concat_first_words(filtered)
    )


def build_prompt_rows(run: Run, job_name: str, grouped: bool = False) -> DataFrame:
    """Build one row per pending code, with the rendered prompt and its template inputs."""
    review_texts = get_prompt_reviews(run, job_name, grouped)
    brands = get_last_row_per_code(run.load(BRANDS), "orignalname", "fulladdress")
    enriched = review_texts.join(brands, "code", "left").toDF(
        "code", "reviews", "name", "address"
    )
    prompt_inputs = get_codes_to_prompt(run, job_name, enriched)
    if job_name == "overview":
        prompt_inputs = prompt_inputs.withColumn(
            "categories", term_list(run.load(TAXONOMY), "category")
        )
    return prompt_inputs.withColumns(
        {
            "max_tokens": lit(MAX_TOKENS[job_name]),
            "prompt": fill_template(TEMPLATES[job_name]),
        }
    )


def fill_template(template: str) -> Column:
    """Replace ``{name}`` placeholders with column values, joining arrays with semicolons."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if column:
            parts.append(
                null_to_default(
                    when(isnotnull(column), concat_ws("; ", column)), "unknown"
                )
            )
    return concat(*parts)


def get_skipped_photo_codes(run: Run) -> DataFrame:
    """Return the photo candidates skipped for lack of a usable category, with the reason."""
    reason = (
        when(isnull("category"), "no_category")
        .when(isnull("subcategories"), "unknown_category")
        .otherwise("category_without_options")
    )
    candidates = get_photo_candidates(run, get_reviewed_codes(run))
    return candidates.filter(~answers.has_options()).withColumn("reason", reason)


def store_prompts(run: Run, job_name: str, grouped: bool = False) -> DataFrame:
    """Overwrite a job's prompt table and return its contents."""
    table = PROMPT_TABLES[job_name]
    with run.store.batch(table.name) as batch:
        outputs = {table: build_prompt_rows(run, job_name, grouped)}
        if job_name == "photo":
            outputs[SKIPPED_PHOTO_CODES] = get_skipped_photo_codes(run)
        batch.replace_all(outputs)
    return run.store.read(table)


def overview_prompts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one prompt per reviewed brand without overview content."""
    return store_prompts(Run(spark, data_dir, out_dir), "overview")


def photo_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Store one prompt per categorised brand without photo content, and record skipped brands."""
    return store_prompts(Run(spark, data_dir, out_dir), "photo", grouped)


def menu_prompts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Store one prompt per brand that has menu images and no menu content."""
    return store_prompts(Run(spark, data_dir, out_dir), "menu", grouped)
