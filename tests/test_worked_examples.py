"""Test non-obvious business rules against manually computed expected results."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, lit

from placemill.functions import names, urls
from placemill.functions.arrays import zip_shortest
from placemill.functions.hours import WEEKDAYS
from placemill.functions.measures import split_phone
from placemill.plans.brands.hours import expand_hours
from placemill.plans.brands.images import image_filter_job, image_stats
from placemill.plans.content.jobs import photo_content_job
from placemill.plans.ledger.pending import pending_content, pending_searches
from placemill.plans.reviews.by_brand import top_reviews
from placemill.plans.search.places import meets_listing_criteria
from tests.support.odd_tables import taxonomy
from tests.support.pages import NOON, code, photo_answer

ALL_DAY = "00:01 AM 23:59 PM"


def test_opening_hours(spark):
    expected = {
        "Monday, 8 AM to 5:30 PM; Tuesday, Closed": ["Monday 08:00 AM 05:30 PM"],
        "Friday, 8-11 PM; Saturday, Open 24 hours": [
            "Friday 08:00 PM 11:00 AM",
            f"Saturday {ALL_DAY}",
        ],
        "14:00 - 11:00": [f"{day} 02:00 PM 11:00 AM" for day in WEEKDAYS[:6]],
        "Open 24 hours - always": [f"{day} {ALL_DAY}" for day in WEEKDAYS],
        "Sunday, 10 AM to 2 PM; Monday (Holiday), 9 AM to 12 PM, 1 to 5 PM": [
            "Monday 09:00 AM 12:00 PM",
            "Monday 01:00 PM 05:00 AM",
            "Sunday 10:00 AM 02:00 PM",
        ],
        "Monday, 13:00 to 15:00; Tuesday, 8 AM to 5 PM": [],
    }
    brands_df = spark.createDataFrame(
        [(1, text, "", text) for text in expected],
        ["row_id", "code", "orignalname", "hour_text"],
    )
    actual = {text: [] for text in expected}
    for row in expand_hours(brands_df).filter("route = 'success'").collect():
        actual[row.code].append(" ".join([row.day, *row[4:8]]))
    assert actual == expected


def test_image_filter_enforces_minimum_counts(spark, make_data):
    galleries = {
        "promotion leaves five": ["IMAGE"] * 6,
        "promoted": ["IMAGE"] * 7,
        "small menu": ["MAIN"] + ["IMAGE"] * 6 + ["MENU"] * 5,
        "too few": ["MAIN"] + ["IMAGE"] * 5 + ["MENU"] * 6,
        "older types": ["banner", "video"] + ["general_image", "menu_image"] * 6,
    }
    images = [
        {"code": key, "image_type": kind}
        for key in galleries
        for kind in galleries[key]
    ]
    valid_images = image_filter_job(spark, make_data(brand_images=images)).collect()
    assert Counter(row.code for row in valid_images) == {
        "promoted": 7,
        "small menu": 7,
        "older types": 13,
    }
    assert sorted(row.row_id for row in valid_images if row.type == "MAIN") == [
        7,
        14,
        38,
    ]


def test_image_stats_rounds_mean_of_two_and_a_half_to_two(spark, make_data):
    images = [{"code": key, "image_type": "IMAGE"} for key in "aabbb"]
    assert image_stats(spark, make_data(brand_images=images)).collect() == [
        ("IMAGE", 2, 1, 2, 2)
    ]


def test_listing_criteria_accept_null_but_reject_empty_address(spark):
    places = [
        (11, 3.8, "x", None),
        (11, 3.8, "x", ""),
        (10, 3.8, "x", "y"),
        (11, 3.7, "x", "y"),
    ]
    places_df = spark.createDataFrame(places, ["reviews", "rating", "name", "address"])
    assert places_df.filter(meets_listing_criteria()).collect() == places[:1]


def test_null_ledger_key_marks_content_complete_but_leaves_search_pending(
    spark, make_data
):
    data_dir = make_data(
        searches=[{"query_text": key} for key in (None, "a", "b")],
        brand_reviews=[{"code": key} for key in (None, "a", "b")],
        job_ledger=[
            {"job_name": job_name, "record_key": key, "outcome": "success"}
            for job_name in ("search", "menu")
            for key in (None, "a")
        ],
    )
    assert sorted(pending_searches(spark, data_dir).collect()) == [(1, None), (3, "b")]
    assert pending_content(spark, data_dir).filter("job_name = 'menu'").collect() == [
        ("menu", "b", 1)
    ]


def test_subcategory_validation_cascades_and_unparseable_scores_are_skipped(
    spark, make_data
):
    subcategories = {
        code(1): "Pizza###Soup###Grill",
        code(2): "Soup###Pizza###Grill",
        code(3): "Soup###Grill###Noodles",
    }
    scores = "Price###7.5###Service###bad###Location### 8.0"
    overview = {"job_name": "overview", "outcome": "success", "category": "Eateries"}
    photo = {"job_name": "photo", "received_at": NOON}
    data_dir = make_data(
        taxonomy=taxonomy(),
        brands=[{"code": key} for key in subcategories],
        brand_reviews=[{"code": key, "review": "Good"} for key in subcategories],
        job_ledger=[overview | {"record_key": key} for key in subcategories],
        llm_responses=[
            photo
            | {"code": key, "answer_text": photo_answer(subcategories[key], scores)}
            for key in subcategories
        ],
    )
    rows = photo_content_job(spark, data_dir).orderBy("code").collect()
    assert [row[4:7] for row in rows] == [
        ("Soup", None, None),
        ("Soup", "Grill", "Noodles"),
    ]
    assert rows[0].sub_score == {"Price": 7.5, "Location": 8.0}


def test_unknown_review_sort_order_defaults_to_relevance(spark, make_data):
    data_dir = make_data(
        brand_reviews=[{"code": "a", "star": star} for star in ("3", "5", None)]
    )
    top_df = top_reviews(
        spark, data_dir, limit=1, orders=["highest_rating", "what's best"]
    )
    assert dict(top_df.select("sort_by", "row_id").collect()) == {
        "highest_rating": 2,
        "what's best": 1,
    }


@pytest.mark.parametrize(
    "rule, value, expected",
    [
        (names.without_non_latin_run, "東京 Tokyo", "Tokyo"),
        (names.without_non_latin_run, "東京 Tokyo 寿司", "東京 Tokyo 寿司"),
        (names.without_repeated_words, "Cafe (Cafe) cafe", "Cafe cafe"),
        (names.without_decorations, "Bar № 7™ ★ 🍜", "Bar No 7"),
        (urls.site_name, "https://www.order.shop.example/a", "shop.example"),
        (urls.site_name, "https://host/", "host"),
        (urls.site_name, "https://a.b.example", ""),
        (
            lambda phone: array(*split_phone(phone)),
            "+999 28-3829 1234",
            ["999", "2838291234"],
        ),
        (
            lambda items: zip_shortest(a=items, b=lit([4, 5])),
            [1, 2, 3],
            [(1, 4), (2, 5)],
        ),
    ],
)
def test_column_function(spark, rule, value, expected):
    assert spark.range(1).select(rule(lit(value))).first()[0] == expected
