"""Test column functions on random and hand-picked values. Malformed inputs are synthetic."""

import json
import random
from datetime import UTC, datetime
from urllib.parse import quote_plus, unquote_plus

import pytest
from pyspark.sql.functions import col, lit

from placemill.functions import folding, text, urls
from placemill.functions.dates import parse_relative_time
from placemill.functions.html import every, first, html_fields, preceding, present
from placemill.functions.payload import parse_json
from placemill.plans.search.work_list import map_url_fields
from tests.support import by_hand, dom
from tests.support.by_hand import parse_coordinates, feature_id, group, record
from tests.support.rows import assert_same_rows, read_table, collect_rows


@pytest.fixture
def apply(spark):
    def apply_to_values(column_fn, values):
        df = spark.createDataFrame([(value,) for value in values], "value string")
        return [
            row["result"]
            for row in collect_rows(df.select(column_fn(col("value")).alias("result")))
        ]

    return apply_to_values


def random_strings(fragments, count=2000, longest=10):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest))) for _ in range(count)
    ]


EDGE_CASE_CHARS = [
    *by_hand.WHITESPACE,
    *"aZ9_'\"*~+%.éếđＢﬁ½´한ダ🍜\x00\x1c",
    chr(0x301),
    chr(0x180E),
    chr(0x93E),
]


@pytest.mark.parametrize(
    "rule, expected, pieces",
    [
        (text.trim, by_hand.trim, EDGE_CASE_CHARS),
        (text.squeeze, by_hand.squeeze, EDGE_CASE_CHARS),
        (text.plain_text, by_hand.plain, EDGE_CASE_CHARS),
        (text.word_count, lambda value: len(value.split(" ")), EDGE_CASE_CHARS),
        (folding.unaccented, by_hand.unaccented, EDGE_CASE_CHARS),
        (folding.ascii_only, by_hand.ascii_text, EDGE_CASE_CHARS),
        (urls.encode, quote_plus, EDGE_CASE_CHARS),
        (
            urls.decode,
            unquote_plus,
            "% %2 5 + é %2B %c3 %A9 %ED %A0 %80 %F0 %9F %E0 %FF z".split(),
        ),
    ],
)
def test_text_functions_match_python_reference(apply, rule, expected, pieces):
    values = random_strings(pieces)
    assert dict(zip(values, apply(rule, values))) == {
        value: expected(value) for value in values
    }


def test_parse_json_requires_entire_string_to_be_valid(apply):
    def is_json(value):
        try:
            json.loads(value)
        except ValueError:
            return False
        return True

    values = random_strings(
        ["[", "]", "{", "}", '"a"', ":", ",", "1", "null", " ", "[1]", "x"], longest=6
    )
    actual = apply(lambda value: parse_json(value).isNotNull(), values)
    assert dict(zip(values, actual)) == {value: is_json(value) for value in values}


@pytest.mark.parametrize(
    "language, ages",
    [
        (
            "en",
            {
                "a month ago": "2024-02-29 10",
                "an hour ago": "2024-03-31 09",
                "2 Weeks": "2024-03-17 10",
                "2023 years ago": "0001-03-31 10",
                "2024 years ago": None,
                "999999 days ago": None,
                "0 days ago": "2024-03-31 10",
                "Edited 2 days ago": None,
                "um ano atrás": None,
            },
        ),
        (
            "pt-br",
            {
                "um MÊS atrás": "2024-02-29 10",
                "3 dias atrás": "2024-03-28 10",
                "a day ago": None,
            },
        ),
    ],
)
def test_parse_relative_time(apply, language, ages):
    now = lit(datetime(2024, 3, 31, 10, tzinfo=UTC))
    timestamps = apply(lambda age: parse_relative_time(age, now, language), ages)
    assert [ts and str(ts)[:13] for ts in timestamps] == list(ages.values())


def test_map_url_fields(spark, data_dir):
    expected = []
    faq_base_url = "https://maps.example/local/place/qa/question/"
    for row in read_table(data_dir, "work_list"):
        url = row["map_url"] or ""
        name = group("place/(.*?)/", url)
        key = group("!1s(.*?)!", url)
        expected.append(
            record("row_id latitude longitude", row["row_id"], *parse_coordinates(url))
            | {
                "feature_id": feature_id(url),
                "place_name": name and unquote_plus(name),
                "faq_url": None if key is None else faq_base_url + key,
                "lang": group("[?&]hl=([^&]+)", url, "en"),
                "is_usable": "data=!" in url,
            }
        )
    assert_same_rows(map_url_fields(spark, data_dir), expected)


def test_html_fields_matches_stdlib_parser_on_malformed_html(apply):
    fragments = [
        '<div class="a b">',
        "<DIV title='x > y' class=a>",
        "</div>",
        '<p class="ab">',
        "</p>",
    ]
    fragments += [
        '<a href="?a=1&amp;b=&quot;">',
        "<a>",
        "</a>",
        "<br>",
        "<br/>",
        "<img class=a>",
        "text ",
    ]
    fragments += [
        "&lt;&#39;&eacute;",
        "1 < 2",
        "<!-- <a href=no> -->",
        "<script>'<a href=no class=a>'</script>",
    ]
    field_specs = {
        "texts": every(".a"),
        "link": first("a@href"),
        "nested": every("div.a p"),
        "any": present("p"),
    }
    pages = random_strings(fragments, longest=14)
    expected = [
        record(
            "texts link nested any",
            [element.text for element in tree.all(".a")],
            tree.value("a", "href"),
            [element.text for element in tree.inside("div.a", "p")],
            bool(tree.all("p")),
        )
        for tree in map(dom.parse, pages)
    ]
    actual = apply(lambda page: html_fields(page, field_specs), pages)
    assert dict(zip(pages, actual)) == dict(zip(pages, expected))


def test_html_fields_edge_cases(apply):
    field_specs = {
        "link": first("a@href"),
        "rows": every("li", mark=preceding("b"), inner=first("b")),
    }
    page = (
        '<a href="?x=1&copy=2"><li></li><b>1</b><b>2</b><li><b>3</b></li><li class="cut'
    )
    expected_rows = [{"mark": None, "inner": None}, {"mark": "2", "inner": "3"}]
    assert apply(lambda html: html_fields(html, field_specs), [page, None]) == [
        {"link": "?x=1&copy=2", "rows": expected_rows},
        None,
    ]


@pytest.mark.parametrize("selector", ["", "div > p", "p:first-child", "a, b"])
def test_rejects_unsupported_selectors(selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        first(selector)
