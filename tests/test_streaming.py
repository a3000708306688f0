"""Test streaming jobs with out-of-order rows, duplicates and replayed micro-batches."""

import os
import random
import shutil
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placemill.catalog import STREAM_JOBS
from placemill.plans.run import Run
from placemill.sources.store import Store
from placemill.sources.tables import BRAND_REVIEWS, BRANDS
from placemill.streaming.brands import (
    BRAND_LOOKUP,
    BRAND_UPSERT,
    INVALID_BRAND_ROWS,
    stream_brand_upsert,
)
from placemill.streaming.content import (
    ARRIVED_VERDICTS,
    CONTENT_STATUS,
    CONTENT_TRACKER,
    IDS_PER_BLOCK,
    content_status,
)
from placemill.streaming.fetching import (
    CRAWL_SESSIONS,
    FETCH_PROGRESS,
    LATENCY_MONITOR,
    PROGRESS_MONITOR,
    QUEUE_LATENCY,
    SESSION_MONITOR,
    stream_fetch_progress,
)
from placemill.streaming.inbox import Inbox
from placemill.streaming.job import StreamJob
from placemill.streaming.reviews import (
    REVIEW_DEDUPE,
    distinct_reviews,
    deduplicate_within_watermark,
)
from tests.support.ahead import submit_selected_jobs
from tests.support.pages import NOON, make_capture, code, profile_page
from tests.support.rows import (
    assert_same_rows,
    write_to_inbox,
    read_table,
    run_reference_sql,
)


@pytest.mark.parametrize(
    "job, result",
    [
        (BRAND_UPSERT, BRAND_LOOKUP),
        (CONTENT_TRACKER, CONTENT_STATUS),
        (PROGRESS_MONITOR, FETCH_PROGRESS),
        (LATENCY_MONITOR, QUEUE_LATENCY),
        (SESSION_MONITOR, CRAWL_SESSIONS),
    ],
    ids=lambda value: value.name,
)
def test_results_are_independent_of_arrival_order(
    spark, odd_dir, tmp_path, out_dir, job, result
):
    run = Run(spark, odd_dir, out_dir)
    inbox = Inbox(spark, str(tmp_path / "in"), max_bytes_per_batch=1)
    for part in range(3):
        for table in reversed(job.sources):
            rows = pq.read_table(f"{odd_dir}/{table.name}.parquet")
            indices = random.Random(5).sample(range(len(rows)), len(rows))
            inbox.folder.create(table.file_name)
            pq.write_table(
                rows.take(indices[part::3]),
                inbox.folder / f"{table.file_name}/{part}.parquet",
            )
    job.start(run, inbox).awaitTermination()

    assert len(run.store.labels()) >= 3
    actual_df = (
        content_status(run.store) if job is CONTENT_TRACKER else run.store.read(result)
    )
    assert_same_rows(
        actual_df.drop("queued_at"), run_reference_sql(odd_dir, result.name)
    )
    if job is BRAND_UPSERT:
        invalid = [
            row for row in read_table(odd_dir, "brands") if len(row["code"] or "") != 36
        ]
        assert_same_rows(run.store.read(INVALID_BRAND_ROWS), invalid)
    if job is CONTENT_TRACKER:
        verdicts = run_reference_sql(odd_dir, "response_verdicts")
        errors_df = run.store.read(ARRIVED_VERDICTS, "failed").drop(
            "rejected_text", "route"
        )
        assert_same_rows(
            errors_df,
            [
                row
                for row in verdicts
                if row["verdict"] != "accepted" and row["code"] is not None
            ],
        )


@pytest.fixture(scope="module")
def long_runs(request, spark, make_data, tmp_path_factory):
    """Run each job on equal-sized batches of new keys, recording progress and folders per scan."""
    inbox_dir = tmp_path_factory.mktemp("inbox")
    profiles = []
    for batch_id in range(4):
        ids = range(20 * batch_id, 20 * batch_id + 20)
        rows = [{"row_id": n, "response_id": n, "code": code(n)} for n in ids]
        rows = [row | {"queued_at": NOON} for row in rows]
        pages = [
            make_capture("profile", code(n), profile_page()) | {"capture_id": n}
            for n in ids
        ]
        responses = [row | {"job_name": "menu"} for row in rows]
        profiles = profiles + pages
        base_tables = dict.fromkeys(["work_list", "brands", "brand_reviews"], rows)
        write_to_inbox(
            inbox_dir,
            str(batch_id),
            **base_tables,
            llm_responses=responses,
            page_captures=pages,
        )
    data_dir = make_data(page_captures=profiles)
    folder_counts = defaultdict(list)
    original_scan = Store.scan

    def spy_scan(store, table, folders):
        folder_counts[store.folder.path].append(len(folders))
        return original_scan(store, table, folders)

    def run_stream(job_name):
        run = Run(spark, data_dir)
        query = STREAM_JOBS[job_name].start(
            run, Inbox(spark, str(inbox_dir), max_bytes_per_batch=1)
        )
        query.awaitTermination()
        return query.recentProgress, folder_counts[run.store.folder.path]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "scan", spy_scan)
        return submit_selected_jobs(request, run_stream)


@pytest.mark.parametrize("job_name", STREAM_JOBS)
def test_per_batch_work_stays_constant_as_state_grows(long_runs, job_name):
    progress, folder_counts = long_runs[job_name].result()
    state_sizes, state_updates = (
        [
            sum(getattr(state, metric) for state in batch.stateOperators)
            for batch in progress
        ]
        for metric in ("numRowsTotal", "numRowsUpdated")
    )
    assert len(progress) == 4 and state_sizes[-1] > 3 * state_sizes[0]
    assert (
        len(set(state_updates)) == len({batch.numInputRows for batch in progress}) == 1
    )
    assert max(folder_counts, default=0) <= 1


def test_review_deduplication_keeps_lowest_row_id_across_restarts(
    spark, tmp_path, out_dir
):
    run = Run(spark, str(tmp_path), out_dir)
    text = "made-up text " * 20
    for ids in ([7, 5], [9], [3], [4]):
        rows = [{"row_id": n, "code": code(1), "review": text} for n in ids]
        rows = [
            row | {"scraped_at": None if row["row_id"] == 3 else NOON} for row in rows
        ]
        write_to_inbox(tmp_path / "in", str(ids[0]), brand_reviews=rows)
        REVIEW_DEDUPE.start(run, Inbox(spark, str(tmp_path / "in"))).awaitTermination()
    assert distinct_reviews(run.store).collect() == [
        (3, code(1), None, None, text, None)
    ]
    state_files = [
        path for path in Path(out_dir, "_streams").rglob("*") if path.is_file()
    ]
    assert state_files and not any(
        b"made-up text" in path.read_bytes() for path in state_files
    )


def test_late_capture_merges_two_sessions_after_restart(spark, tmp_path, out_dir):
    run = Run(spark, str(tmp_path), out_dir)
    just_past_gap = 1.5 + 1 / 3600e6

    def ingest_and_get_sessions(*captures):
        rows = [
            make_capture("about", None, "page", hours=hours, status=status)
            | {"capture_id": capture_id}
            for capture_id, hours, status in captures
        ]
        write_to_inbox(
            tmp_path / "in", str(len(run.store.labels())), page_captures=rows
        )
        SESSION_MONITOR.start(
            run, Inbox(spark, str(tmp_path / "in"))
        ).awaitTermination()
        sessions = run.store.read(CRAWL_SESSIONS).orderBy("session_start").collect()
        return [(row.session_end - row.session_start, *row[3:]) for row in sessions]

    singleton = timedelta(0), 1, 1, 0
    assert (
        ingest_and_get_sessions((1, 0, 200), (2, 1, 200), (3, just_past_gap, 200))
        == [singleton] * 3
    )
    assert ingest_and_get_sessions((4, 0.5, 429), (2, 1, 200)) == [
        (timedelta(hours=1), 3, 2, 1),
        singleton,
    ]


def test_attempts_are_counted_across_id_blocks(spark, make_data, tmp_path, out_dir):
    run = Run(spark, make_data(), out_dir)
    block = IDS_PER_BLOCK
    batches = [
        (
            {1: None, 3 * block: "menu", 3 * block + 1: None, 4 * block: None},
            (3 * block, 4, 2),
        ),
        ({block: None, block + 2: None, block + 1: "menu", 1: None}, (block + 1, 7, 3)),
    ]
    for texts, expected in batches:
        prompt_key = {"code": code(1), "job_name": "menu"}
        rows = [
            prompt_key | {"response_id": n, "answer_text": text}
            for n, text in texts.items()
        ]
        write_to_inbox(tmp_path / "in", str(expected[0]), llm_responses=rows)
        CONTENT_TRACKER.start(
            run, Inbox(spark, str(tmp_path / "in"))
        ).awaitTermination()
        assert content_status(run.store).collect() == [
            ("menu", code(1), *expected, False)
        ]


def test_running_stream_does_not_reread_static_tables(
    spark, odd_dir, tmp_path, out_dir
):
    file_names = "job_ledger.parquet", "taxonomy.parquet"
    static_paths = [
        Path(shutil.copy(Path(odd_dir, name), tmp_path)) for name in file_names
    ]
    run = Run(spark, str(tmp_path), out_dir)
    inbox = Inbox(spark, str(tmp_path / "in"))
    query = CONTENT_TRACKER.start(run, inbox, processingTime="0 seconds")
    try:
        # Deliberately corrupt the static tables so that any further read fails.
        for path in static_paths:
            path.write_bytes(bytes(path.stat().st_size))
        responses_path = Path(inbox.folder / "llm_responses.parquet/all.parquet")
        responses_path.hardlink_to(Path(odd_dir, "llm_responses.parquet"))
        while not run.store.labels():
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        content_status(run.store), run_reference_sql(odd_dir, "content_status")
    )


def test_subsequent_backfill_processes_only_new_rows(
    spark, make_data, tmp_path, out_dir
):
    rows = [{"code": code(1), "orignalname": name} for name in "abcde"]
    stream_brand_upsert(spark, make_data(brands=rows[:3]), out_dir, deliveries=1)
    (brand,) = stream_brand_upsert(
        spark, make_data(brands=rows), out_dir, deliveries=2
    ).collect()
    assert (brand.orignalname, brand.n_versions) == ("e", 5)
    assert len(list(Path(out_dir, "_commits").glob("0*"))) == 3

    run = Run(spark, str(tmp_path), out_dir)
    write_to_inbox(
        tmp_path / "in",
        "more",
        brands=[rows[0] | {"row_id": row_id} for row_id in (1, 6)],
    )
    BRAND_UPSERT.start(run, Inbox(spark, str(tmp_path / "in"))).awaitTermination()
    assert run.store.read(BRAND_LOOKUP).select(
        "orignalname", "n_versions"
    ).collect() == [("a", 6)]


def test_partitioned_table_is_streamed_in_place(spark, odd_dir, tmp_path, out_dir):
    captures_df = spark.read.parquet(f"{odd_dir}/page_captures.parquet")
    captures_df.write.partitionBy("kind").parquet(
        str(tmp_path / "page_captures.parquet")
    )
    for n_batches in (3, 100):
        progress_df = stream_fetch_progress(spark, str(tmp_path), out_dir, n_batches)
        assert_same_rows(progress_df, run_reference_sql(odd_dir, "fetch_progress"))
    assert len(list(Path(out_dir, "_commits").glob("0*"))) >= 3
    assert not Path(out_dir, "inbox").exists()


def test_late_file_with_old_mtime_is_processed(spark, odd_dir, tmp_path, out_dir):
    run = Run(spark, odd_dir, out_dir)
    inbox = Inbox(spark, str(tmp_path / "in"))
    inbox.folder.create(BRANDS.file_name)
    rows = pq.read_table(f"{odd_dir}/brands.parquet")
    for part, mtime in ((rows[:20], 1.7e9), (rows[20:], 1.6e9)):
        path = inbox.folder / f"{BRANDS.file_name}/{mtime:.0f}.parquet"
        pq.write_table(part, path)
        os.utime(path, (mtime, mtime))
        BRAND_UPSERT.start(run, inbox).awaitTermination()
    assert_same_rows(
        run.store.read(BRAND_LOOKUP), run_reference_sql(odd_dir, "brand_lookup")
    )


def test_micro_batches_enable_aqe_for_skewed_joins(spark, make_data):
    aqe_settings = []

    def process_batch(run, batch, df):
        aqe_settings.append(df.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    sources = {BRANDS: lambda df: df}
    job = StreamJob("probe", sources, lambda run, df: df.distinct(), process_batch)
    job.backfill(spark, make_data(brands=[{}]), None, deliveries=1)
    assert aqe_settings == ["true"]


def test_drops_duplicates_within_watermark(spark, make_data, tmp_path):
    reviews = [
        {"code": code(1), "review": text, "scraped_at": NOON + timedelta(hours=i)}
        for i, text in enumerate(["good", "", None, "good", None])
    ]
    reader = spark.readStream.schema(BRAND_REVIEWS.ddl).option(
        "pathGlobFilter", "brand_reviews.*"
    )
    stream_df = deduplicate_within_watermark(
        reader.parquet(make_data(brand_reviews=reviews)), "1 day"
    )
    writer = (
        stream_df.writeStream.format("memory")
        .queryName("recent")
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", str(tmp_path)).start().awaitTermination()
    assert sorted(
        map(repr, (row.review for row in spark.table("recent").collect()))
    ) == [
        "''",
        "'good'",
        "None",
    ]
