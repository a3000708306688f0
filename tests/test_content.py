"""Tests for prompt generation and integration between the content jobs."""

import re
from collections import Counter, defaultdict

import pytest

from placemill.catalog import JOBS
from placemill.plans.content.answers import RESPONSE_VERDICTS, response_verdicts
from placemill.plans.content.jobs import (
    CONTENT_TABLES,
    REJECTED_ANSWERS,
    content_run_job,
)
from placemill.plans.content.prompts import (
    SKIPPED_PHOTO_CODES,
    menu_prompts,
    overview_prompts,
    photo_prompts,
)
from placemill.plans.reviews.by_brand import grouped_reviews
from placemill.sources.store import Store
from placemill.sources.tables import INPUT_TABLES, JOB_LEDGER
from tests.support.by_hand import record
from tests.support.pages import code
from tests.support.rows import (
    assert_same_rows,
    read_table,
    collect_rows,
    run_reference_sql,
)

EXPECTED_PROMPT_MARKERS = {
    "overview": [
        "Overview Page Content:",
        "Brand Category:",
        "Brand Advantage:",
        "Brand Disadvantage:",
        "####",
    ],
    "photo": [
        "Photo Page Content:",
        "Brand Sub-Category:",
        "Brand Criteria Score:",
        "###",
        "6.0 to 9.5",
    ],
    "menu": ["menu description of 180 to 200 words"],
}


def reference_prompts(data_dir, job_name):
    reviews_by_code = defaultdict(list)
    for row in read_table(data_dir, "brand_reviews"):
        if row["code"] is not None and row["review"]:
            reviews_by_code[row["code"]].append(row["review"])
    ledger = read_table(data_dir, "job_ledger")
    completed_codes = {
        row["record_key"]
        for row in ledger
        if (row["job_name"], row["outcome"]) == (job_name, "success")
    }
    brands = {row["code"]: row for row in read_table(data_dir, "brands")}
    codes_with_menu = {
        row["code"]
        for row in read_table(data_dir, "brand_images")
        if row["image_type"] == "MENU"
    }
    category_by_code = {
        row["code"]: row["category"]
        for row in run_reference_sql(data_dir, "ledger_categories")
    }
    options_by_category = {
        row.pop("category"): row
        for row in run_reference_sql(data_dir, "category_option_lists")
    }
    terms = sorted(
        run_reference_sql(data_dir, "clean_lists"),
        key=lambda row: (row["parent_term"], row["term_pos"]),
    )
    categories = list(
        {row["term"]: None for row in terms if row["list_name"] == "category"}
    )
    for key in reviews_by_code.keys() - completed_codes:
        brand = brands.get(key, {})
        base_row = record(
            "code name address", key, brand.get("orignalname"), brand.get("fulladdress")
        )
        excerpt = " ".join(" ".join(reviews_by_code[key]).split(" ")[:500])
        options = options_by_category.get(category_by_code.get(key))
        if job_name == "overview":
            yield base_row | record(
                "reviews categories max_tokens",
                " ".join(reviews_by_code[key][:100]),
                categories,
                500,
            )
        elif job_name == "photo" and brand and options and all(options.values()):
            yield base_row | {
                "category": category_by_code[key],
                "reviews": excerpt,
                **options,
                "max_tokens": 350,
            }
        elif job_name == "menu" and key in codes_with_menu:
            yield base_row | {"reviews": excerpt, "max_tokens": 300}


@pytest.mark.parametrize("job_name", EXPECTED_PROMPT_MARKERS)
def test_prompts_match_reference(spark, data_dir, job_name):
    rows = collect_rows(JOBS[f"{job_name}_prompts"](spark, data_dir))
    assert rows
    for row in rows:
        prompt = row.pop("prompt")
        parts = [
            row["reviews"],
            row["name"] or "",
            row["address"] or "",
            *EXPECTED_PROMPT_MARKERS[job_name],
        ]
        parts += [
            term for value in row.values() if isinstance(value, list) for term in value
        ]
        assert all(part in prompt for part in parts)
    assert_same_rows(rows, list(reference_prompts(data_dir, job_name)))


def test_photo_prompts_record_skipped_codes_with_reasons(spark, odd_dir, out_dir):
    photo_prompts(spark, odd_dir, out_dir)
    reasons = {
        row.code: row.reason
        for row in Store(spark, out_dir).read(SKIPPED_PHOTO_CODES).collect()
    }
    assert [reasons.get(code(number)) for number in (5, 8, 9, 10)] == [
        None,
        "category_without_options",
        "no_category",
        "unknown_category",
    ]


def test_prompts_read_grouped_table_only_when_enabled(spark, odd_dir, out_dir):
    with pytest.raises(FileNotFoundError):
        menu_prompts(spark, odd_dir, out_dir, grouped=True)
    grouped_reviews(spark, odd_dir, out_dir, max_words=2)
    assert (
        menu_prompts(spark, odd_dir, out_dir, grouped=True).first().reviews
        == "The soup"
    )
    assert len(menu_prompts(spark, odd_dir, out_dir).first().reviews.split(" ")) == 500


def test_long_category_list_is_not_truncated_in_prompt(spark, make_data):
    terms = [f"Category {number}" for number in range(20_000)]
    data_dir = make_data(
        taxonomy=[{"list_name": "category", "term": term} for term in terms],
        brand_reviews=[{"code": "c" * 36, "review": "Good"}],
    )
    (request,) = overview_prompts(spark, data_dir).collect()
    assert re.findall(r"Category \d+", request.prompt) == terms


def test_content_run_passes_new_categories_to_photo_job(
    spark, data_dir, make_data, out_dir
):
    tables = {table.name: read_table(data_dir, table.name) for table in INPUT_TABLES}
    for entry_id, row in enumerate(
        run_reference_sql(data_dir, "overview_content"), 10**9
    ):
        values = entry_id, "overview", row["code"], "success", row["category"]
        tables["job_ledger"].append(
            record("entry_id job_name record_key outcome category", *values)
        )
    post_overview_dir = make_data(**tables)

    counts_df = content_run_job(spark, data_dir, out_dir)
    store = Store(spark, out_dir)
    expected_counts = []
    expected_entries = []
    expected_rejections = []
    for job_name, table in CONTENT_TABLES.items():
        input_dir = data_dir if job_name == "overview" else post_overview_dir
        content = run_reference_sql(input_dir, table.name)
        assert_same_rows(store.read(table), content)
        pending_codes = {row["code"] for row in reference_prompts(input_dir, job_name)}
        expected_counts.append(
            (
                job_name,
                len(pending_codes),
                len(content),
                len(pending_codes) - len(content),
            )
        )
        expected_entries += [
            (job_name, row["code"], "success", row.get("category")) for row in content
        ]
        expected_rejections += [
            row
            for row in run_reference_sql(input_dir, "response_verdicts")
            if row["job_name"] == job_name
            and row["code"] in pending_codes
            and row["verdict"] != "accepted"
        ]
    assert sorted(counts_df.collect()) == sorted(expected_counts)
    assert Counter(row[1:5] for row in store.read(JOB_LEDGER).collect()) == Counter(
        expected_entries
    )
    assert_same_rows(
        store.read(REJECTED_ANSWERS).drop("answer_text"), expected_rejections
    )


def test_rejected_answers_are_written_to_error_table_with_text(spark, odd_dir, out_dir):
    verdicts_df = response_verdicts(spark, odd_dir, out_dir)
    answers_by_id = {
        row["response_id"]: row["answer_text"]
        for row in read_table(odd_dir, "llm_responses")
    }
    errors = Store(spark, out_dir).read(RESPONSE_VERDICTS, "failed").collect()
    assert len(errors) == verdicts_df.filter("verdict != 'accepted'").count()
    assert len({row.verdict for row in errors}) == 7
    assert all(row.rejected_text == answers_by_id[row.response_id] for row in errors)
