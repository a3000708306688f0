"""Check physical plans for performance problems that only appear at scale."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from placemill.catalog import JOBS
from placemill.operators import joins
from tests.support.ahead import submit_selected_jobs
from tests.support.plans import NO_BROADCAST, get_physical_plan

# These reports have a fixed row count even on empty input, where all other jobs return no rows.
FIXED_ROW_COUNTS = {
    "approx_distinct_reviewers": 1,
    "batch_summary": 7,
    "collection_run_job": 6,
    "content_run_job": 3,
    "directory_update_job": 11,
    "hours_coverage": 1,
    "orphan_code_audit": 5,
    "review_activity_rollup": 1,
    "review_stats": 1,
}
RANGE_PARTITIONING = "rangepartitioning"
# Only single-row partial aggregate results may be shuffled to a single partition.
SINGLE_PARTITION_EXCHANGE = r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
UNSCALABLE_PLAN_PATTERNS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    RANGE_PARTITIONING,
    SINGLE_PARTITION_EXCHANGE,
    # A filter that was pushed below a projection would parse its input a second time.
    r"Filter .*(parseJson|read_html_fields|sha2)",
]
ALLOWED_PLAN_PATTERNS = {
    # Range partitioning splits the rows of a skewed brand code into blocks.
    "review_merge_job": [RANGE_PARTITIONING],
    "review_rating_trends": [RANGE_PARTITIONING],
    # The single partition gets two rows per half hour, however many requests were throttled.
    "throttled_queue_waits": [SINGLE_PARTITION_EXCHANGE],
}


def assert_plans_scale(job_name, plans):
    matches = (
        re.search(f"{pattern}.*", "".join(plans))
        for pattern in UNSCALABLE_PLAN_PATTERNS
    )
    found = {
        pattern: match[0]
        for pattern, match in zip(UNSCALABLE_PLAN_PATTERNS, matches)
        if match
    }
    assert list(found) == ALLOWED_PLAN_PATTERNS.get(job_name, []), found


@pytest.fixture(scope="module")
def run_recorded(spark):
    """Yield a job runner that returns the rows and the physical plans of all writes and the result."""
    plans = defaultdict(list)

    def with_plan_recording(write):
        def record_and_write(writer, *args, **options):
            plans[spark.sparkContext.getLocalProperty("recorded.job")].append(
                get_physical_plan(writer._df)
            )
            return write(writer, *args, **options)

        return record_and_write

    def run_job(job_name, data_dir):
        spark.sparkContext.setLocalProperty("recorded.job", job_name)
        result = JOBS[job_name](spark, data_dir)
        plans[job_name].append(get_physical_plan(result))
        return result.collect(), plans.pop(job_name)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "save", with_plan_recording(DataFrameWriter.save)
        )
        patch.setattr(
            DataFrameWriter, "parquet", with_plan_recording(DataFrameWriter.parquet)
        )
        yield run_job


@pytest.fixture(scope="module")
def runs_on_nothing(request, make_data, configured, run_recorded):
    data_dir = make_data()
    with configured(NO_BROADCAST):
        return submit_selected_jobs(
            request, lambda job_name: run_recorded(job_name, data_dir)
        )


@pytest.mark.parametrize("job_name", sorted(JOBS))
def test_job_handles_empty_input_with_scalable_plans(runs_on_nothing, job_name):
    rows, plans = runs_on_nothing[job_name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(job_name, 0)
    assert_plans_scale(job_name, plans)


@pytest.fixture(scope="module")
def runs_on_rows(request, odd_dir, configured, run_recorded):
    with configured(NO_BROADCAST), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MIN_PREFILTER_BYTES", 0)
        return submit_selected_jobs(
            request, lambda job_name: run_recorded(job_name, odd_dir)
        )


@pytest.mark.parametrize("job_name", sorted(JOBS))
def test_job_handles_nonempty_input_with_scalable_plans(runs_on_rows, job_name):
    rows, plans = runs_on_rows[job_name].result()
    assert rows
    assert_plans_scale(job_name, plans)


@pytest.mark.parametrize(
    "job_name, unread",
    [
        ("pending_searches", ["page_html", "links"]),
        ("pending_content", ["review"]),
        ("review_brand_lookup", ["review", "map_url"]),
        ("top_reviews", ["review", "reviewer_url"]),
        ("publish_readiness", ["review", "image"]),
        ("orphan_code_audit", ["review", "image", "answer_text"]),
    ],
)
def test_unused_large_columns_are_pruned(
    spark, sample_dir, configured, job_name, unread
):
    with configured({"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(JOBS[job_name](spark, sample_dir))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert scanned_columns and not scanned_columns & set(unread)


@pytest.mark.parametrize(
    "job_name, kind",
    [
        ("brand_profile_job", "profile"),
        ("gallery_images_job", "gallery"),
        ("brand_location_job", "geocode"),
    ],
)
def test_pages_are_filtered_at_the_scan_shuffled_once_and_parsed_once(
    odd_dir, configured, run_recorded, job_name, kind
):
    with configured(NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "10000"}):
        _, (plan, *_) = run_recorded(job_name, odd_dir)
    assert f"EqualTo(kind,{kind})" in plan
    assert plan.count("ArrowEvalPython") == 1
    # One shuffle each for the source, the ledger and the pages; the joins reuse the partitioning.
    assert plan.count("Exchange ") == 3


@pytest.mark.parametrize(
    "job_name", ["faq_collect_job", "brand_features_job", "photo_prompts"]
)
def test_small_backlog_prefilters_large_table_with_semi_join(
    odd_dir, monkeypatch, run_recorded, job_name
):
    expected, baseline_plans = run_recorded(job_name, odd_dir)
    monkeypatch.setattr(joins, "MIN_PREFILTER_BYTES", 0)
    rows, plans = run_recorded(job_name, odd_dir)
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert "".join(plans).count("LeftSemi") > "".join(baseline_plans).count("LeftSemi")
