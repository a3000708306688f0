"""Test jobs that resume from the compacted ledger."""

import os
import re

import pyarrow.parquet as pq
import pytest

from placemill.catalog import JOBS
from placemill.plans.ledger import compaction
from placemill.plans.ledger.compaction import ledger_compaction_job
from placemill.plans.ledger.entries import ledger_categories
from placemill.plans.ledger.pending import pending_codes, get_pending_records
from placemill.plans.ledger.state import read_ledger
from placemill.plans.run import Run
from placemill.sources.tables import JOB_LEDGER, WORK_LIST
from tests.support.pages import code
from tests.support.plans import NO_BROADCAST, get_final_plan
from tests.support.rows import (
    assert_same_rows,
    write_to_inbox,
    run_reference_sql,
    link_tables_except,
)


def make_ledger_entry(
    entry_id, brand_id, job_name="profile", outcome="success", **extra_fields
):
    key = {"job_name": job_name, "record_key": code(brand_id)}
    return {"entry_id": entry_id, **key, "outcome": outcome, **extra_fields}


@pytest.fixture
def inputs(spark, tmp_path):
    """Create an input directory with five queued codes and a ledger file marking two as processed."""
    queued = [{"row_id": i, "code": code(i)} for i in range(1, 6)]
    entries = [make_ledger_entry(1, 1), make_ledger_entry(10**9, 2, outcome="failed")]
    write_to_inbox(
        tmp_path / "in put", "first", work_list=queued, brands=[], job_ledger=entries
    )
    return tmp_path / "in put"


@pytest.fixture
def pending(spark, inputs, out_dir):
    return lambda: sorted(
        row.row_id for row in pending_codes(spark, inputs, out_dir).collect()
    )


@pytest.fixture(scope="module")
def archived(spark, odd_dir, tmp_path_factory):
    """Return an edge-case input directory without the ledger, and an output one with its state."""
    data_dir = tmp_path_factory.mktemp("archived")
    out_dir = str(tmp_path_factory.mktemp("state"))
    ledger_compaction_job(spark, odd_dir, out_dir, instalments=1)
    link_tables_except(odd_dir, data_dir, "job_ledger")
    return str(data_dir), out_dir


@pytest.mark.parametrize(
    "job_name",
    [
        "pending_codes",
        "pending_searches",
        "pending_content",
        "batch_summary",
        "review_brand_lookup",
        "publish_readiness",
        "response_verdicts",
        "queue_commit_log",
    ],
)
def test_reports_do_not_require_archived_entries(spark, odd_dir, archived, job_name):
    assert_same_rows(
        JOBS[job_name](spark, *archived), run_reference_sql(odd_dir, job_name)
    )


@pytest.mark.parametrize(
    "job_name", ["photo_prompts", "collection_run_job", "search_listings_job"]
)
def test_job_output_from_compacted_state_matches_full_ledger(
    spark, odd_dir, archived, out_dir, job_name
):
    ledger_compaction_job(spark, odd_dir, out_dir, instalments=1)
    assert_same_rows(
        JOBS[job_name](spark, archived[0], out_dir), JOBS[job_name](spark, odd_dir)
    )


def test_reads_new_entries_without_reopening_compacted_files(
    spark, inputs, out_dir, pending
):
    ledger_compaction_job(spark, inputs, out_dir, instalments=1)
    compacted_file = inputs / "job_ledger.parquet" / "first.parquet"
    original_stat = compacted_file.stat()
    # Deliberately corrupt the file so that any attempt to read it fails.
    compacted_file.write_bytes(bytes(original_stat.st_size))
    os.utime(compacted_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_to_inbox(inputs, "late", job_ledger=[make_ledger_entry(2, 3)])
    assert pending() == [4, 5]

    run = Run(spark, inputs, out_dir)
    outcomes_df = spark.createDataFrame(
        [(code(4), "failed")], "record_key string, outcome string"
    )
    with run.store.batch("profile") as batch:
        batch.append(JOB_LEDGER, read_ledger(run).new_entries("profile", outcomes_df))
    assert run.store.read(JOB_LEDGER).first().entry_id > 10**9
    assert pending() == [5]


def test_interrupted_compaction_does_not_change_results(
    spark, inputs, out_dir, pending, monkeypatch
):
    def fail_after_first_batch(
        batch, entries_df, is_rebuild, original_fold=compaction.fold_entries
    ):
        if not is_rebuild:
            raise InterruptedError("stopped")
        original_fold(batch, entries_df, is_rebuild)

    overviews = [
        make_ledger_entry(3, 1, "overview", category="old"),
        make_ledger_entry(10**9 + 2, 1, "overview", "failed"),
    ]
    overviews.append(make_ledger_entry(10**9 + 1, 1, "overview", category="new"))
    write_to_inbox(inputs, "more", job_ledger=overviews)
    monkeypatch.setattr(compaction, "fold_entries", fail_after_first_batch)
    with pytest.raises(InterruptedError):
        ledger_compaction_job(spark, inputs, out_dir, instalments=2)
    ledger = read_ledger(Run(spark, inputs, out_dir))
    assert ledger.state.count() == 2 and pending() == [3, 4, 5]
    assert ledger_categories(ledger.entries).collect() == [(code(1), "new")]


def test_rewritten_ledger_invalidates_compacted_state(spark, inputs, out_dir, pending):
    ledger_compaction_job(spark, inputs, out_dir, instalments=1)
    write_to_inbox(inputs, "first", job_ledger=[make_ledger_entry(1, 1)])
    assert pending() == [2, 3, 4, 5]


def test_get_pending_records_does_not_shuffle_or_sort_state(
    spark, archived, configured
):
    with configured(NO_BROADCAST | {"spark.sql.shuffle.partitions": "13"}):
        run = Run(spark, *archived)
        plan = get_final_plan(
            get_pending_records(run.load(WORK_LIST), read_ledger(run), "profile")
        )
    join_subtree = plan.partition("SortMergeJoin")[2].splitlines()[1:]
    state_side = "\n".join(
        line for line in join_subtree if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in state_side and not re.search(
        "Exchange|Sort ", state_side
    )
    # The work list is shuffled twice: to deduplicate it, then to match the state's bucketing.
    assert plan.count("Exchange ") == 2
