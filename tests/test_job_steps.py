"""Test the side outputs of jobs and their reuse of results from earlier runs."""

import shutil
import uuid
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from placemill.operators.columns import MissingColumnsError
from placemill.plans.brands.faq import FAQ_RECORDS, faq_csv_load
from placemill.plans.brands.hours import HOURS_REPORT, OPENING_HOURS, opening_hours_job
from placemill.plans.brands.images import (
    IMAGE_FILTER_REPORT,
    filter_images,
    image_filter_job,
)
from placemill.plans.brands.main_file import brand_export_job
from placemill.plans.brands.site import brand_site_records, publish_readiness
from placemill.plans.directory import directory_update_job
from placemill.plans.ledger.pending import pending_searches
from placemill.plans.pages.collection import collection_run_job
from placemill.plans.search.listings import FAILED_SEARCHES, search_listings_job
from placemill.plans.search.places import PLACE_RECORDS, place_records
from placemill.plans.search.work_list import UNUSABLE_WORK_ROWS, work_list_upsert_job
from placemill.sources.store import Store
from tests.support.odd_tables import taxonomy
from tests.support.pages import (
    NOON,
    make_capture,
    code,
    feature,
    gallery_page,
    map_url,
    overview_answer,
    photo_answer,
    place_page,
    profile_page,
    review_card,
)
from tests.support.rows import (
    assert_same_rows,
    read_table,
    collect_rows,
    run_reference_sql,
)

ONE_SEARCH = {
    "searches": [{"query_text": "cafe", "links": [map_url(1)]}],
    "place_pages": [{"link": map_url(1), "fetched_at": NOON, "html": place_page(1)}],
}


@pytest.fixture
def store(spark, out_dir):
    return Store(spark, out_dir)


def test_quarantines_unparseable_place_pages(spark, odd_dir, out_dir, store):
    place_records(spark, odd_dir, out_dir)
    failed_rows = (
        store.read(PLACE_RECORDS, "failed").select("page_id", "problem").collect()
    )
    assert sorted(failed_rows) == [
        (8, "no_valid_state"),
        (9, "broken_record"),
        (14, "no_html"),
        (15, "no_valid_state"),
    ]


def test_quarantines_malformed_faq_records(spark, odd_dir, out_dir, store):
    faq_csv_load(spark, odd_dir, out_dir)
    lines_by_id = {
        row["line_id"]: row["csv_record"] for row in read_table(odd_dir, "faq_lines")
    }
    failed_rows = store.read(FAQ_RECORDS, "failed").collect()
    assert Counter(row.problem for row in failed_rows) == {
        "too_many_fields": 3,
        "bad_quoting": 9,
    }
    assert all(row.bad_record == lines_by_id[row.line_id] for row in failed_rows)


def test_quarantines_invalid_hours_and_reports_code_counts(
    spark, make_data, out_dir, store
):
    hour_texts = ["Friday, 8-11 PM; Sunday, Closed", "Monday, 13:00 to 15:00", None]
    brands = [{"code": code(i), "hour_text": text} for i, text in enumerate(hour_texts)]
    hours_df = opening_hours_job(spark, make_data(brands=brands), out_dir)
    assert [row[2:8] for row in hours_df.collect()] == [
        ("Friday", 1, "08:00", "PM", "11:00", "AM")
    ]
    (failed_row,) = store.read(OPENING_HOURS, "failed").collect()
    assert failed_row.row_id == 2 and failed_row.problem.endswith(hour_texts[1])
    assert store.read(HOURS_REPORT).collect() == [(3, 2)]


def test_image_filter_applies_minimums_reports_code_counts_and_is_idempotent(
    spark, odd_dir, out_dir, store
):
    filtered_df = image_filter_job(spark, odd_dir, out_dir, min_general=5, min_menu=1)
    assert Counter(
        row.type for row in filtered_df.collect() if row.code == code(2)
    ) == {
        "MAIN": 1,
        "IMAGE": 5,
        "MENU": 1,
    }
    assert store.read(IMAGE_FILTER_REPORT).collect() == [(7, 6)]
    assert_same_rows(filter_images(filtered_df, min_general=5, min_menu=1), filtered_df)


def test_search_fails_without_places_and_stays_pending_with_low_rated_places(
    spark, make_data, out_dir, store
):
    pages = [place_page(0), place_page(1, {"4.7": 2.0})]
    data_dir = make_data(
        searches=[
            {"query_text": query, "links": [map_url(i)]}
            for i, query in enumerate(["good", "poor", "none"])
        ],
        place_pages=[
            {"link": map_url(i), "fetched_at": NOON, "html": html}
            for i, html in enumerate(pages)
        ],
    )
    assert search_listings_job(spark, data_dir, out_dir).select("query").collect() == [
        ("good",)
    ]
    assert store.read(FAILED_SEARCHES).collect() == [(3, "none")]
    assert pending_searches(spark, data_dir, out_dir).collect() == [(2, "poor")]


def test_work_list_upsert(spark, data_dir, out_dir, store):
    queued = read_table(data_dir, "work_list")
    listings = run_reference_sql(data_dir, "search_listings")
    valid_rows = [
        row for row in queued if row["place_id"] and len(row["code"] or "") == 36
    ]
    listing_counts = Counter(row["place_id"] for row in listings if row["place_id"])
    merged = collect_rows(work_list_upsert_job(spark, data_dir, out_dir))
    new_codes = {
        row["place_id"]: row["code"] for row in merged if row["origin"] == "new"
    }
    expected = {}
    for row in valid_rows + sorted(
        listings, key=lambda row: (row["search_id"], row["link_pos"])
    ):
        if (place_id := row["place_id"]) and place_id not in expected:
            expected[place_id] = {
                "place_id": place_id,
                "code": row.get("code") or new_codes[place_id],
                "map_url": row["map_url"],
                "origin": "existing" if "code" in row else "new",
                "times_found": listing_counts[place_id],
            }
    assert_same_rows(merged, list(expected.values()))
    assert new_codes and len(
        set(new_codes.values()) - {row["code"] for row in queued}
    ) == len(new_codes)
    assert all(
        str(uuid.UUID(new_code, version=4)) == new_code
        for new_code in new_codes.values()
    )
    n_rejected = len(queued) - len(valid_rows) + len(listings) - listing_counts.total()
    assert store.read(UNUSABLE_WORK_ROWS).count() == n_rejected


def test_generated_code_avoids_collisions_and_is_stable_across_runs(
    spark, make_data, out_dir
):
    default_code = work_list_upsert_job(spark, make_data(**ONE_SEARCH)).first().code
    data_dir = make_data(
        **ONE_SEARCH, work_list=[{"code": default_code, "place_id": None}]
    )
    codes = [
        work_list_upsert_job(spark, input_dir, out_dir).first().code
        for input_dir in (data_dir, data_dir, make_data())
    ]
    assert codes == [codes[0]] * 3 and codes[0] != default_code


def test_collection_runs_named_jobs_and_creates_their_tables(spark, make_data, out_dir):
    counts_df = collection_run_job(spark, make_data(), out_dir, jobs=["features"])
    assert counts_df.collect() == [("features", 0, 0, 0, 0, 0)]
    assert {path.name for path in Path(out_dir).glob("brand_features/*/route=*")} == {
        "route=success",
        "route=failed",
    }
    with pytest.raises(ValueError, match="Unknown jobs"):
        collection_run_job(spark, make_data(), jobs=["menus"])


def test_collection_validates_source_schemas_before_writing(spark, make_data, out_dir):
    data_dir = make_data()
    path = f"{data_dir}/brands.parquet"
    pq.write_table(pq.read_table(path).drop_columns("fulladdress"), path)
    with pytest.raises(MissingColumnsError, match="fulladdress"):
        collection_run_job(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_creates_brand_for_new_place_from_place_captures(spark, make_data, out_dir):
    new_place = work_list_upsert_job(spark, make_data(**ONE_SEARCH)).first()
    data_dir = make_data(
        **ONE_SEARCH,
        page_captures=[
            make_capture("profile", new_place.code, None, status=429),
            make_capture("gallery", new_place.code, gallery_page(*range(8)), "all"),
        ],
        place_captures=[
            make_capture("profile", new_place.place_id, profile_page()),
            make_capture(
                "gallery", new_place.place_id, gallery_page(*range(12)), "all", hours=1
            ),
            make_capture(
                "faq", feature(1), '<div class="EkyQO" data-question-id="q"></div>'
            ),
            make_capture(
                "faq", feature(1), '<div class="u1aFWb">Open late?</div>' * 2, "q"
            ),
        ],
    )
    added_counts = dict(directory_update_job(spark, data_dir, out_dir).collect())
    assert [added_counts[name] for name in ("brands", "brand_images", "faq_lines")] == [
        1,
        8,
        1,
    ]


def test_search_to_publishable_brand_end_to_end(spark, make_data, tmp_path, out_dir):
    new_code = work_list_upsert_job(spark, make_data(**ONE_SEARCH)).first().code
    phone_html = '<button data-tooltip="Copy phone number">+999 28-3829 1234</button>'
    full_data_dir = make_data(
        **ONE_SEARCH,
        taxonomy=taxonomy(),
        page_captures=[
            make_capture("profile", new_code, profile_page(more=phone_html)),
            make_capture("gallery", new_code, gallery_page(*range(12)), "all"),
            make_capture("reviews", new_code, "".join(map(review_card, range(10)))),
            make_capture(
                "faq", feature(1), '<div class="EkyQO" data-question-id="q"></div>'
            ),
            make_capture(
                "faq", feature(1), '<div class="u1aFWb">Open\nlate?</div>' * 3, "q"
            ),
        ],
        llm_responses=[
            {
                "code": new_code,
                "job_name": job_name,
                "answer_text": text,
                "received_at": NOON,
            }
            for job_name, text in (
                ("overview", overview_answer()),
                ("photo", photo_answer()),
            )
        ],
    )
    ignore_derived_tables = shutil.ignore_patterns(
        "work_list.*", "brand*", "faq_lines.*", "job_ledger.*"
    )
    data_dir = str(
        shutil.copytree(
            full_data_dir, tmp_path / "first_run", ignore=ignore_derived_tables
        )
    )
    added_counts = dict(directory_update_job(spark, data_dir, out_dir).collect())
    assert [
        added_counts[name]
        for name in ("brands", "brand_images", "brand_reviews", "faq_lines")
    ] == [
        1,
        12,
        10,
        2,
    ]
    assert (
        dict(directory_update_job(spark, data_dir, out_dir).collect()) == added_counts
    )

    assert publish_readiness(spark, data_dir, out_dir).collect() == [
        (new_code, [], True)
    ]
    (site,) = brand_site_records(spark, data_dir, out_dir).collect()
    assert [image.rpartition("/")[2] for image in site.images] == [
        f"{i}=s0" for i in range(1, 12)
    ]
    assert (site.category, site.n_questions, site.n_reviews) == ("Eateries", 1, 10)
    (exported,) = brand_export_job(spark, data_dir, out_dir).collect()
    assert (exported.phone_code, exported.phone) == ("999", "2838291234")
    assert exported.emble == "https://maps.example/embed?a=1&b=2"
