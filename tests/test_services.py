"""Test jobs that call external services. All services are stubbed with synthetic responses."""

import io
import json
import urllib.request
from dataclasses import replace
from urllib.error import HTTPError

import pytest

from placemill.plans.brands.main_file import brand_export_job
from placemill.plans.content.jobs import CONTENT_TABLES
from placemill.plans.run import Run
from placemill.services.calls import Service
from placemill.services.contacts import look_up_contacts
from placemill.services.generation import generate_content
from placemill.services.http import Endpoint
from placemill.services.reviews import (
    FEED_REPLIES,
    fetch_place_reviews,
)
from placemill.services.slices import REFUSED_CALLS
from placemill.services.translation import NAME_TRANSLATIONS, translate_names
from placemill.sources.files import Folder
from tests.support.odd_tables import taxonomy
from tests.support.pages import (
    NOON,
    code,
    feed_page,
    map_url,
    overview_answer,
    photo_answer,
    place_page,
)


def make_fast_service(send):
    return Service(send, calls_per_second=10_000, workers=2, retry_pause=0)


def test_retries_only_transient_failures(spark):
    def send(request):
        if request["id"] == 0:
            raise TimeoutError
        return {1: 503, 2: 404}.get(request["id"], 200), "body"

    attempts = (
        make_fast_service(send)
        .call(spark.range(4), ["id"])
        .select("id", "attempt", "http_status")
        .collect()
    )
    transient_failures = [
        (key, attempt, status)
        for key, status in enumerate([None, 503])
        for attempt in (1, 2, 3)
    ]
    assert sorted(attempts) == [*transient_failures, (2, 1, 404), (3, 1, 200)]


def test_rate_limit_is_enforced_across_tasks(spark):
    service = Service(lambda request: (200, ""), calls_per_second=40, workers=4)
    timestamps = sorted(
        row.received_at for row in service.call(spark.range(44), ["id"]).collect()
    )
    assert (timestamps[-1] - timestamps[0]).total_seconds() >= 0.99


def test_names_are_translated_once_and_cleaned(spark, make_data, out_dir):
    names = [("東京 ★", None), ("東京", "old"), ("アカ", "Aka (Aka)"), ("Café", None)]
    data_dir = make_data(
        brands=[
            {"orignalname": name, "englishname": english} for name, english in names
        ]
    )
    response = 200, json.dumps({"translatedText": "東京 Tokyo (Tokyo)"})
    for send in (
        lambda request: response if request["clean_name"] == "東京" else (500, ""),
        lambda request: (500, ""),
    ):
        run = Run(spark, data_dir, out_dir)
        translated = (
            translate_names(run, make_fast_service(send)).orderBy("row_id").collect()
        )
        assert [row.englishname for row in translated] == ["Tokyo", "Tokyo", "Aka"]
    assert run.store.read(NAME_TRANSLATIONS).count() == 1


def test_generation_retries_only_prompts_with_rejected_responses(
    spark, make_data, out_dir
):
    existing_response = {
        "code": code(3),
        "job_name": "overview",
        "answer_text": overview_answer(),
        "received_at": NOON,
    }
    data_dir = make_data(
        brands=[{"code": code(1)}],
        brand_reviews=[{"code": code(i), "review": "Good"} for i in (1, 2, 3)],
        brand_images=[{"code": code(2), "image_type": "MENU"}],
        llm_responses=[existing_response],
        taxonomy=taxonomy(),
    )
    texts = {
        ("overview", code(1), 2): overview_answer(),
        ("photo", code(1), 1): photo_answer(),
    }

    def send(request):
        text = texts.get(
            (request["job_name"], request["code"], request["try_no"]), "Too short"
        )
        return 200, json.dumps(
            {"choices": [{"message": {"content": text}}], "usage": {"prompt_tokens": 9}}
        )

    run = Run(spark, data_dir, out_dir)
    responses_df = generate_content(run, make_fast_service(send), max_tries=2).orderBy(
        "job_name", "code", "try_no"
    )
    assert [
        (row.job_name, row.code, row.verdict) for row in responses_df.collect()
    ] == [
        ("menu", code(2), "accepted"),
        ("overview", code(1), "missing_label"),
        ("overview", code(1), "accepted"),
        ("overview", code(2), "missing_label"),
        ("overview", code(2), "missing_label"),
        ("photo", code(1), "accepted"),
    ]
    content_rows = [
        sorted(run.store.read(table).select("code", "input_token").collect())
        for table in CONTENT_TABLES.values()
    ]
    assert content_rows == [
        [(code(1), 9), (code(3), None)],
        [(code(1), 9)],
        [(code(2), 9)],
    ]


def test_endpoint_builds_requests_and_returns_http_errors(monkeypatch):
    sent_requests = []

    def raise_http_error(request, timeout):
        sent_requests.append(request)
        raise HTTPError(request.full_url, 429, "busy", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    # Dummy value, not a real API key.
    monkeypatch.setenv("SERVICE_KEY", "not-a-key")
    endpoint = Endpoint(
        "https://service.example/v1", {"Authorization": "SERVICE_KEY"}, model="small"
    )
    assert endpoint.look_up_contacts({"website": "https://a.example/?x&y"}) == (
        429,
        "later",
    )
    endpoint.complete_chat({"prompt": "Hello", "max_tokens": 300})
    assert sent_requests[0].full_url.endswith(
        "?website=https%3A%2F%2Fa.example%2F%3Fx%26y"
    )
    assert sent_requests[1].get_header("Authorization") == "not-a-key"
    assert json.loads(sent_requests[1].data)["messages"] == [
        {"role": "user", "content": "Hello"}
    ]
    with pytest.raises(OSError):
        endpoint.get_page({"url": "file:///etc/hostname"})
    assert len(sent_requests) == 2


def make_fake_feed(n_pages):
    """Return a stub feed of full pages. Each pagination token is the count of preceding pages."""

    def send(request):
        page_index = int(request["url"].rpartition(":")[2] or 0)
        return 200, feed_page(
            10, str(page_index + 1) if page_index + 1 < n_pages else ""
        )

    return send


def test_feed_pages_per_commit_are_limited_to_slice_size(spark, make_data, out_dir):
    review_counts = {1: 70, 2: 20, 3: 10}
    data_dir = make_data(
        searches=[{"links": list(map(map_url, review_counts))}],
        place_pages=[
            {
                "link": map_url(i),
                "fetched_at": NOON,
                "html": place_page(i, {"4.8": n_reviews}),
            }
            for i, n_reviews in review_counts.items()
        ],
    )
    run = Run(spark, data_dir, out_dir)
    service = replace(make_fast_service(make_fake_feed(9)), slice_rows=5)
    assert fetch_place_reviews(run, service).count() == sum(review_counts.values())
    responses_df = run.store.scan(FEED_REPLIES, run.store.live_folders(FEED_REPLIES))
    assert max(size for _, size in responses_df.groupBy("batch").count().collect()) == 5


def test_interrupted_translation_resumes_from_last_commit_and_is_exported(
    spark, make_data, out_dir, monkeypatch
):
    data_dir = make_data(brands=[{"orignalname": f"東{n}"} for n in range(5)])
    run = Run(spark, data_dir, out_dir)
    original_touch = Folder.touch

    def make_translator(text):
        response = 200, json.dumps({"translatedText": text})
        return replace(
            make_fast_service(lambda r: response if r["attempt"] > 1 else (503, "")),
            slice_rows=2,
        )

    def fail_on_second_commit(folder, name):
        if run.store.labels():
            raise InterruptedError("stopped")
        original_touch(folder, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "touch", fail_on_second_commit)
        translate_names(run, make_translator("Before"))
    translate_names(run, make_translator("After"))
    exported = brand_export_job(spark, data_dir, out_dir).collect()
    assert (
        sorted(brand.englishname for brand in exported)
        == ["After"] * 3 + ["Before"] * 2
    )
    assert run.store.read(REFUSED_CALLS).filter("http_status = 503").count() == 5
