"""Builders for synthetic HTML pages and LLM responses used in tests."""

import json
import re
from datetime import UTC, datetime, timedelta
from html import escape

NOON = datetime(2024, 10, 5, 12, tzinfo=UTC)


def code(number: int) -> str:
    return f"{number % 16:x}0000000-0000-4000-8000-{number:012d}"


def feature(number: int) -> str:
    return f"0xab{number:x}:0xcd{number:x}"


def map_url(number: int) -> str:
    return f"https://maps.example/maps/place/Place+{number}/data=!1s{feature(number)}!3d1.5!4d-2.25"


def make_capture(
    kind: str,
    target_key: str | None,
    html: str | None,
    page_key="",
    hours=0.0,
    status=200,
):
    return {
        "kind": kind,
        "target_key": target_key,
        "page_key": page_key,
        "http_status": status,
        "captured_at": NOON + timedelta(hours=hours),
        "html": html,
    }


def nested(values: dict[str, object]) -> list:
    """Build nested lists, placing each value at its dotted index path, e.g. '6.4.7'."""
    root = []
    for path, value in values.items():
        node = root
        indices = [int(index) for index in re.findall(r"\d+", path)]
        for depth, index in enumerate(indices, 1):
            node.extend([None] * (index + 1 - len(node)))
            node[index] = value if depth == len(indices) else node[index] or []
            node = node[index]
    return root


def state_page(
    record: object, guard=")]}'\n", tail=";window.APP_FLAGS=[];</script>"
) -> str:
    payload = record if isinstance(record, str) else json.dumps(record)
    state = json.dumps(nested({"3.6": guard + payload}))
    return f"<script>a=1;window.APP_INITIALIZATION_STATE={state}{tail}"


def place_page(number: int, more: dict | None = None, **page_options) -> str:
    """Build a place page that passes the listing filter by default. ``more`` overrides fields."""
    defaults = {
        "78": f"P{number}",
        "11": f"Place {number}",
        "4.7": 4.5,
        "4.8": 25,
        "39": "1 Road",
    }
    return state_page(nested({"6": nested(defaults | (more or {}))}), **page_options)


def profile_page(name="Cafe", photos="12 photos", more="", stars="4.5 stars") -> str:
    embed = escape('<iframe src="https://maps.example/embed?a=1&b=2"></iframe>')
    return (
        f'<h1 class="DUwDvf x"><span class="a5H0ec"></span>{name}</h1>'
        f"<span aria-label='{stars}' class=ceNzKf></span>"
        '<span><span aria-label="1,204 reviews">(1,204)</span></span>'
        '<button data-tooltip="Copy address"><span>&#xe0c8;</span>\n<div>1 Road</div></button>'
        f'<div class="YkuOqf">{photos}</div><input class="yA7sBe" readonly value="{embed}">{more}'
    )


def gallery_page(
    *images: object, label: str | None = None, host="usercontent.example"
) -> str:
    caption = f'<div class="a3lFge">{label}</div>' if label else ""
    return "".join(
        f'<a class="OKAoZd"><div class="U39Pmb" style="background: '
        f'url(&quot;https://lh3.{host}/p/{image}=w20-h10&quot;)"></div>{caption}</a>'
        for image in images
    )


def review_card(
    number: int, body: str | None = "", stars="kvMYJc", age="rsqaWe"
) -> str:
    default_body = f'<span class="wiI7pd">Crème\nbrûlée\t {number}</span>'
    return (
        f'<div class="WNxzHc"><div class="d4r55">Guest {number}</div></div>'
        f'<span class="{stars}" aria-label="{number} stars"></span>'
        f'<span class="{age}">{number} days ago</span>'
        + ("" if body is None else f'<div class="MyEned">{body or default_body}</div>')
    )


def feed_page(
    count: object, token: str | None, reviews: list[str] | None = None
) -> str:
    if reviews is None:
        reviews = [
            f'<span class="review-full-text">{token} {i}</span>' for i in range(10)
        ]
    attributes = "" if count is None else f' data-review-count="{count}"'
    attributes += "" if token is None else f" data-next-page-token='{token}'"
    cards = "".join(
        f'<div class="gws-localreviews__review">{review}</div>' for review in reviews
    )
    return f")]}}'\n2c;<style>.a{{}}</style><div{attributes}>{cards}</div>c;[9,null]"


def filler_text(words: int = 101) -> str:
    return " ".join(["word"] * words)


def overview_answer(
    category="Eateries", words=101, pros="Good####Cheap", cons="Loud####Far"
) -> str:
    return (
        f"Overview Page Content: {filler_text(words)}\nBrand Category: {category}\n"
        f"Brand Advantage: {pros}\nBrand Disadvantage: {cons}"
    )


def photo_answer(
    subcategories="Grill###Noodles###Soup", scores="Taste###8.5", words=101
) -> str:
    return (
        f"Photo Page Content: {filler_text(words)}\nBrand Sub-Category: {subcategories}\n"
        f"Brand Criteria Score: {scores}"
    )
