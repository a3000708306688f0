"""Test reruns with late-arriving data in any order or file layout. All rows are synthetic."""

import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from placemill.catalog import JOBS
from placemill.plans.brands.upsert import brand_upsert_job
from placemill.plans.directory import collect_and_hand_over
from placemill.plans.pages.gallery import GALLERY_JOB
from placemill.plans.reviews.archive import review_csv_append
from placemill.plans.run import Run
from placemill.sources.store import Store
from placemill.sources.tables import BRAND_IMAGES
from placemill.streaming.fetching import LATENCY_MONITOR, QUEUE_LATENCY
from placemill.streaming.inbox import Inbox
from tests.support.ahead import submit_selected_jobs
from tests.support.pages import NOON, make_capture, code, gallery_page, map_url
from tests.support.rows import (
    assert_same_rows,
    write_to_inbox,
    collect_rows,
    run_reference_sql,
    link_tables_except,
)

STREAM_JOB_TABLES = {
    "stream_brand_upsert": ("brands", "brand_lookup"),
    "stream_content_status": ("llm_responses", "content_status"),
    "stream_crawl_sessions": ("page_captures", "crawl_sessions"),
    "stream_fetch_progress": ("page_captures", "fetch_progress"),
    "stream_queue_latency": ("page_captures", "queue_latency"),
    "stream_review_dedupe": ("brand_reviews", "first_seen_reviews"),
}


@pytest.fixture(scope="module")
def runs_with_late_rows(request, spark, odd_dir, tmp_path_factory):
    """Run each stream on its table's second half, then on the same file rewritten with all rows."""
    input_dirs = {
        job_name: tmp_path_factory.mktemp("late") for job_name in STREAM_JOB_TABLES
    }

    def run_job(job_name):
        (table_name, _), out_dir = STREAM_JOB_TABLES[job_name], Store(spark).folder.path
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        path = link_tables_except(odd_dir, input_dirs[job_name], table_name)
        for snapshot in (table[len(table) // 2 :], table):
            pq.write_table(snapshot, path)
            result_df = JOBS[job_name](spark, str(path.parent), out_dir, deliveries=1)
        return collect_rows(result_df)

    return submit_selected_jobs(request, run_job)


@pytest.mark.parametrize("job_name", STREAM_JOB_TABLES)
def test_processes_late_rows_with_lower_ids_in_rewritten_file(
    runs_with_late_rows, odd_dir, job_name
):
    expected = run_reference_sql(odd_dir, STREAM_JOB_TABLES[job_name][1])
    assert_same_rows(runs_with_late_rows[job_name].result(), expected)


def test_profile_ingest_keeps_first_rows_when_files_arrive_in_reverse_order(
    spark, odd_dir, tmp_path
):
    table = pq.read_table(f"{odd_dir}/work_list.parquet")
    path = link_tables_except(odd_dir, tmp_path, "work_list")
    path.mkdir()
    duplicates = table.set_column(
        0, "row_id", [[n + 10**6 for n in table["row_id"].to_pylist()]]
    )
    for age, part in enumerate((table, duplicates)):
        pq.write_table(part, path / f"{age}.parquet")
        os.utime(path / f"{age}.parquet", (1.7e9 - age, 1.7e9 - age))
    streamed_df = JOBS["stream_profile_ingest"](spark, str(tmp_path), deliveries=2)
    assert streamed_df.filter("row_id > 1000000").isEmpty()
    common_columns = ["code", "map_url", "orignalname", "route"]
    batch_df = JOBS["brand_profile_job"](spark, odd_dir)
    assert_same_rows(
        streamed_df.select(common_columns), batch_df.select(common_columns)
    )


def test_queue_latency_matches_brute_force_regardless_of_batching(
    spark, tmp_path, out_dir
):
    rng = random.Random(0)
    start = datetime(2024, 10, 1)
    batches = [[(1, None, 0, 47)], [(None, 1, 0, 49)], [(None, 2, 0, 12)], []]
    for i in range(3, 160):
        ids = (i, None) if i % 3 else (None, i)
        rng.choice(batches).append((*ids, rng.randrange(1, 9), rng.randrange(24 * 9)))
    for i, batch in enumerate(batches):
        rows = [
            (*ids, code(key), start + timedelta(hours=hour))
            for *ids, key, hour in batch
        ]
        queued = [
            {"row_id": row_id, "code": key, "queued_at": ts}
            for row_id, _, key, ts in rows
            if row_id
        ]
        captures = [
            make_capture("profile", key, "page")
            | {"capture_id": capture_id, "captured_at": ts}
            for _, capture_id, key, ts in rows
            if capture_id
        ]
        write_to_inbox(
            tmp_path / "in", str(i), work_list=queued, page_captures=captures
        )
    run = Run(spark, str(tmp_path), out_dir)
    LATENCY_MONITOR.start(run, Inbox(spark, str(tmp_path / "in"), 1)).awaitTermination()
    assert len(run.store.labels()) == len(batches)

    events = [row for batch in batches for row in batch]
    expected = {}
    for row_id, _, key, queued in (row for row in events if row[0]):
        waits = [
            ((hour - queued) * 3600, n)
            for _, n, event_key, hour in events
            if n and event_key == key
        ]
        expected[row_id] = min(
            (w for w in waits if 0 <= w[0] <= 86_400), default=(None, None)
        )
    matches = run.store.read(QUEUE_LATENCY).collect()
    assert {
        row.row_id: (row.wait_seconds, row.capture_id) for row in matches
    } == expected
    assert expected[1] == (7200, 1)


def test_late_row_for_archived_month_is_appended_once(spark, make_data, out_dir):
    rows = [{"row_id": n, "review": 'a"b\0c', "scraped_at": NOON} for n in (20, 30, 10)]
    for input_rows in (rows[:2], rows, rows):
        archive_df = review_csv_append(
            spark, make_data(brand_reviews=input_rows), out_dir
        )
    assert sorted(archive_df.select("row_id", "review").collect()) == [
        (n, 'a"b\0c') for n in (10, 20, 30)
    ]


def test_brand_upsert_rerun_keeps_last_row_despite_older_timestamp(
    spark, make_data, out_dir
):
    rows = [
        {"code": code(1), "orignalname": name, "scraped_at": NOON - timedelta(days=age)}
        for age, name in enumerate(["first", "last"])
    ]
    brand_upsert_job(spark, make_data(brands=rows[:1]), out_dir)
    (brand,) = brand_upsert_job(spark, make_data(brands=rows), out_dir).collect()
    assert (brand.orignalname, brand.action) == ("last", "kept")


def test_appends_new_images_once_for_brand_with_existing_image(
    spark, make_data, out_dir
):
    data_dir = make_data(
        brands=[{"code": code(1), "map_url": map_url(1)}],
        brand_images=[{"code": code(1), "image_type": "video"}],
        page_captures=[
            make_capture("gallery", code(1), gallery_page(*range(12)), "all")
        ],
    )
    run = Run(spark, data_dir, out_dir)
    for _ in range(2):
        collect_and_hand_over(run, GALLERY_JOB)
        assert run.load(BRAND_IMAGES).count() == 13
