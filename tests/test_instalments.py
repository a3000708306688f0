"""Test incremental aggregation of the ledger state, review rollup and queue commit log."""

import os
import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count

from placemill.plans.instalments import aggregate_incrementally
from placemill.plans.ledger.compaction import (
    LEDGER_STATE,
    ledger_compaction_job,
    get_pending_keys,
)
from placemill.plans.ledger.queue import PROFILE_QUEUE, queue_commit_log
from placemill.plans.pages.profile import brand_profile_job
from placemill.plans.reviews.activity import ACTIVITY_SUMMARIES, review_activity_rollup
from placemill.plans.run import Run
from placemill.sources import buckets
from placemill.sources.store import Store
from placemill.sources.tables import JOB_LEDGER, Table
from tests.support.pages import NOON, code
from tests.support.plans import get_final_plan
from tests.support.rows import (
    assert_same_rows,
    write_to_inbox,
    collect_rows,
    run_reference_sql,
    link_tables_except,
)

NUMBERS = Table("numbers", "id bigint")


def test_aggregates_each_row_once_across_file_changes(
    spark, make_data, tmp_path, out_dir
):
    ledger_path = make_data(job_ledger=[{}] * 30) + "/job_ledger.parquet"
    ledger_dir = tmp_path / "in put" / "job_ledger.parquet"
    entries = pq.read_table(ledger_path)
    ledger_dir.mkdir(parents=True)

    def run_aggregation(stop_after=None):
        calls = []

        def record_batch(batch, df, is_rebuild):
            if len(calls) == stop_after:
                raise InterruptedError("stopped")
            calls.append((is_rebuild, sorted(row.entry_id for row in df.collect())))

        try:
            run = Run(spark, str(ledger_dir.parent), out_dir)
            aggregate_incrementally(
                run, JOB_LEDGER, NUMBERS, record_batch, instalments=2
            )
        except InterruptedError:
            pass
        return calls

    pq.write_table(entries[10:20], ledger_dir / "b.parquet")
    assert run_aggregation(stop_after=1) == [(True, [11, 12, 13, 14, 15])]
    pq.write_table(entries.take([0, 1, 20]), ledger_dir / "late.parquet")
    assert run_aggregation() == [(False, [1, 2]), (False, [16, 17, 18, 19, 20, 21])]
    assert run_aggregation() == []

    pq.write_table(entries[:0], ledger_dir / "late.parquet")
    pq.write_table(entries[29:], ledger_dir / "c.parquet")
    assert run_aggregation() == [(False, [30])]

    pq.write_table(entries[8:12], ledger_dir / "b.parquet")
    os.utime(ledger_dir / "b.parquet", (1.7e9, 1.7e9))
    assert run_aggregation() == [(True, [9, 10, 11, 12]), (False, [30])]


def test_compaction_merges_out_of_order_files_and_job_entries(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    entries = pq.read_table(f"{odd_dir}/job_ledger.parquet")
    ledger_dir = link_tables_except(odd_dir, tmp_path, "job_ledger")
    store = Store(spark, out_dir)
    ledger_dir.mkdir()
    for part, bucket_bytes in ((1, 10**9), (0, 1000)):
        monkeypatch.setattr(buckets, "BUCKET_BYTES", bucket_bytes)
        pq.write_table(
            entries.take(list(range(part, len(entries), 2))),
            ledger_dir / f"{part}.parquet",
        )
        state_df = ledger_compaction_job(spark, str(tmp_path), out_dir, instalments=1)
    assert_same_rows(state_df, run_reference_sql(odd_dir, "ledger_status"))
    assert store.n_buckets(LEDGER_STATE) > buckets.MIN_BUCKETS

    monkeypatch.undo()
    processed_codes = {
        row.code for row in brand_profile_job(spark, str(tmp_path), out_dir).collect()
    }
    state_df = ledger_compaction_job(spark, str(tmp_path), out_dir, instalments=1)
    profiles_df = state_df.filter(
        col("record_key").isin(processed_codes) & (col("job_name") == "profile")
    )
    assert processed_codes and [row.n_entries for row in profiles_df.collect()] == [
        1
    ] * len(processed_codes)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_get_pending_keys_does_not_shuffle_or_sort_state(
    spark, sample_dir, out_dir, configured
):
    with configured({"spark.sql.shuffle.partitions": "13"}):
        ledger_compaction_job(spark, sample_dir, out_dir, instalments=2)
        run = Run(spark, sample_dir, out_dir)
        plan = get_final_plan(get_pending_keys(run))
    assert "SortMergeJoin" in plan and "job_ledger" not in plan
    state_side = [
        line for line in plan.partition("SortMergeJoin")[2].splitlines()[1:] if line
    ]
    state_side = "\n".join(
        line for line in state_side if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in state_side and not re.search(
        "Exchange|Sort ", state_side
    )
    (state_dir,) = run.store.live_folders(LEDGER_STATE)
    assert len(list(Path(state_dir).glob("part-*"))) == buckets.MIN_BUCKETS


def test_rollup_is_exact_except_for_approximate_reviewer_counts(
    spark, data_dir, out_dir
):
    def index_by_group(rows):
        return {
            (row["scope"], row["category"], row["review_month"]): row for row in rows
        }

    actual = collect_rows(review_activity_rollup(spark, data_dir, out_dir))
    expected = index_by_group(run_reference_sql(data_dir, "exact_review_activity"))
    assert len(actual) == len(expected)
    for group, row in index_by_group(actual).items():
        n_reviewers = pytest.approx(expected[group]["n_reviewers"], rel=0.05, abs=2)
        avg_rating = pytest.approx(expected[group]["avg_rating"])
        assert row == expected[group] | {
            "n_reviewers": n_reviewers,
            "avg_rating": avg_rating,
        }
    n_commits = len(Store(spark, out_dir).labels())
    assert_same_rows(review_activity_rollup(spark, data_dir, out_dir), actual)
    assert len(Store(spark, out_dir).labels()) == n_commits == 3


def test_reviewer_sketch_stays_small_and_null_groups_are_not_subtotals(
    spark, tmp_path, out_dir
):
    url_expr = "'https://maps.example/maps/contrib/' || id % 200000 AS reviewer_url"
    reviews_df = spark.range(300_000).selectExpr("id AS row_id", url_expr)
    reviews_df.write.parquet(str(tmp_path / "brand_reviews.parquet"))
    rows = review_activity_rollup(spark, str(tmp_path), out_dir).collect()
    scopes = ["all", "category", "category_month", "month"]
    n_reviewers = pytest.approx(200_000, rel=0.03)
    assert sorted(rows) == [
        (scope, None, None, 300_000, None, n_reviewers) for scope in scopes
    ]
    (summary,) = Store(spark, out_dir).read(ACTIVITY_SUMMARIES).collect()
    assert len(summary.reviewers) < 17_000


def test_rollup_applies_category_changes_without_rereading_reviews(
    spark, make_data, out_dir
):
    def run_category_rollup(reviews, *categories):
        overview = {"job_name": "overview", "outcome": "success"}
        ledger = [
            overview | {"record_key": code(n), "category": name}
            for n, name in categories
        ]
        data_dir = make_data(brand_reviews=reviews, job_ledger=ledger)
        rollup_df = review_activity_rollup(spark, data_dir, out_dir, instalments=1)
        return {
            row.category: row[3:]
            for row in rollup_df.filter("scope = 'category'").collect()
        }

    def make_review(row_id, brand_id, rating, reviewer_id):
        url = f"https://maps.example/maps/contrib/{reviewer_id}"
        return {
            "row_id": row_id,
            "code": code(brand_id),
            "star": f"{rating}/5",
            "reviewer_url": url,
        }

    initial_reviews = [
        make_review(1, 1, 5, 7),
        make_review(2, 1, 3, 8),
        make_review(3, 2, 1, 7),
    ]
    assert run_category_rollup(initial_reviews) == {None: (3, 3.0, 2)}
    # The three initial reviews are absent from the input files in the remaining runs.
    assert run_category_rollup([], (1, "Cafe"), (2, "Cafe")) == {"Cafe": (3, 3.0, 2)}
    recategorized = run_category_rollup(
        [make_review(4, 2, 2, 7)], (1, "Cafe"), (2, "Cafe"), (1, "Bar")
    )
    assert recategorized == {"Bar": (2, 4.0, 2), "Cafe": (2, 1.5, 1)}


def test_queue_ingests_late_file_with_lower_ids(spark, tmp_path, out_dir):
    for ids in ([10, 200], [-1, 9, 11, 199]):
        rows = [{"row_id": n, "code": code(n % 10), "queued_at": NOON} for n in ids]
        write_to_inbox(tmp_path / "in", str(ids[0]), work_list=rows)
        log_df = queue_commit_log(spark, str(tmp_path / "in"), out_dir)
    counts = [row[2:] for row in sorted(log_df.collect())]
    assert counts == [(2, 0, 0, 1, 1, 1), (4, 0, 0, 2, 2, 3)]
    queue_df = Store(spark, out_dir).read(PROFILE_QUEUE)
    assert sorted(row.row_id for row in queue_df.collect()) == [-1, 10, 11]


def test_queue_commit_log_counts_with_late_row(spark, make_data, out_dir):
    end_of_september = NOON - timedelta(days=4, hours=12, microseconds=1)
    queued = [
        (1, NOON),
        (1, end_of_september),
        (1, end_of_september),
        (2, NOON),
        (2, None),
        (3, None),
    ]
    rows = [
        {"code": code(brand_id), "queued_at": queued_at}
        for brand_id, queued_at in queued
    ]
    rows += [{"code": "torn", "queued_at": NOON}, {"queued_at": NOON}]
    ledger = [
        {"job_name": job, "record_key": code(n)}
        for n, job in ((2, "profile"), (3, "faq"))
    ]
    late_row = {"code": code(4), "queued_at": end_of_september}
    for input_rows in (rows, [*rows, late_row], [*rows, late_row]):
        log_df = queue_commit_log(
            spark, make_data(work_list=input_rows, job_ledger=ledger), out_dir
        )
    assert sorted(log_df.collect()) == [
        (1, date(2024, 9, 1), 2, 0, 0, 1, 1, 1),
        (2, date(2024, 10, 1), 4, 2, 1, 1, 0, 1),
        (3, None, 2, 0, 1, 0, 1, 2),
        (4, date(2024, 9, 1), 1, 0, 0, 0, 1, 3),
    ]
    queue_df = Store(spark, out_dir).read(PROFILE_QUEUE).select("row_id", "code")
    assert sorted(queue_df.collect()) == [(2, code(1)), (6, code(3)), (9, code(4))]


def test_observed_metrics_use_single_pass_and_ignore_failed_attempts(spark, out_dir):
    n_read = spark.sparkContext.accumulator(0)
    store = Store(spark, out_dir)

    def count_and_fail_first_attempt(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(30_000, numPartitions=2).mapInArrow(
        count_and_fail_first_attempt, "id long"
    )
    with store.batch("numbers") as batch:
        metrics = batch.append_observed(NUMBERS, df, col("id") < 10, {"n": count("*")})
    assert (metrics, n_read.value, store.read(NUMBERS).count()) == (
        {"n": 30_000},
        30_000,
        10,
    )
