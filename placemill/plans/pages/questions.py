"""Extract each brand's questions and answers from its question list and per-question threads."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, posexplode_outer

from placemill.functions import urls
from placemill.functions.html import every
from placemill.functions.text import delete, extract_first_match, null_to_empty
from placemill.operators.joins import lookup
from placemill.plans.pages.captures import (
    get_current_main_pages,
    get_current_pages,
    read_pages,
)
from placemill.plans.pages.job import PageJob, explode_routed
from placemill.provider import ORIGINAL, TRANSLATED
from placemill.sources.tables import BRANDS, Table

# CSS selectors for the provider's markup. The first text in a thread is the question.
LIST_LAYOUT = {"question_ids": every("div.EkyQO@data-question-id")}
THREAD_LAYOUT = {"texts": every("div.u1aFWb")}

BRAND_ANSWERS = Table(
    "brand_answers",
    """code string, question_pos int, answer_pos int, map_url string, question string,
    answer string, route string""",
    route_by="route",
)


def place_key() -> Column:
    return urls.extract_question_key("map_url")


def extract_question_ids(captures: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each target's question IDs as ``page_key``, with list position ``question_pos``.

    An empty question list produces one row at position 0.
    """
    list_pages = get_current_main_pages(captures, "faq", "target_key")
    target_pages = list_pages.join(
        targets.select("target_key").distinct(), "target_key", "left_semi"
    )
    question_ids = posexplode_outer("page.question_ids").alias("index", "page_key")
    return (
        read_pages(target_pages, LIST_LAYOUT)
        .select("target_key", question_ids)
        .selectExpr("target_key", "coalesce(index + 1, 0) AS question_pos", "page_key")
    )


def answer_rows(pending: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row per answer. Codes with an empty question list route to failed.

    Pages are parsed once per place, even if the place is queued under multiple codes.
    """
    codes = pending.select("code", "map_url", place_key().alias("target_key"))
    threads = get_current_pages(captures, "faq")
    questions = extract_question_ids(captures, codes).join(
        threads, ["target_key", "page_key"], "left"
    )
    questions = read_pages(questions, THREAD_LAYOUT).withColumn(
        "question", _clean_text(get("page.texts", 0))
    )
    answer_texts = F.filter("page.texts", lambda _, index: index > 0)
    keep_cols = ["target_key", "question_pos", "question"]
    answers = explode_routed(
        questions, answer_texts, col("question_pos") > 0, "answer_pos", *keep_cols
    )
    answers = answers.withColumn("answer", _clean_text(col("item")))
    return lookup(codes, answers, "target_key", "inner", salt_by="code").select(
        BRAND_ANSWERS.columns
    )


QUESTIONS_JOB = PageJob(
    "faq", BRANDS, ("code", "map_url"), BRAND_ANSWERS, answer_rows, target_key=place_key
)


def faq_collect_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Parse pending brands' question lists and threads into question-and-answer rows."""
    return QUESTIONS_JOB.launch(spark, data_dir, out_dir, source).store.read(
        BRAND_ANSWERS
    )


def _clean_text(text: Column) -> Column:
    """Return the text, or its embedded translation if present, with quotes and commas removed."""
    translation = extract_first_match(
        text, f"{re.escape(TRANSLATED)} ([^\n]*?){re.escape(ORIGINAL)}"
    )
    return delete(coalesce(translation, null_to_empty(text)), "[\"',]")
