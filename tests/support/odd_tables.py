"""Small input tables covering edge cases. All data is synthetic, and much of it is malformed."""

import json
from datetime import UTC, datetime, timedelta
from itertools import cycle, islice

from tests.support.pages import (
    NOON,
    make_capture,
    code,
    feature,
    feed_page,
    gallery_page,
    map_url,
    nested,
    overview_answer,
    photo_answer,
    place_page,
    profile_page,
    filler_text,
    review_card,
    state_page,
)

NBSP = "\N{NO-BREAK SPACE}"
NARROW = "\N{NARROW NO-BREAK SPACE}"
EMOJI_STYLE = "\N{VARIATION SELECTOR-16}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
ICON = chr(0xE0B0)
INVALID_CODES = [None, "", "torn", code(1) + " "]


def build_edge_case_tables() -> dict[str, list[dict]]:
    builders = [
        searches,
        place_pages,
        work_list,
        job_ledger,
        page_captures,
        brands,
        brand_reviews,
    ]
    builders += [brand_images, faq_lines, contact_responses, llm_responses, taxonomy]
    return {builder.__name__: builder() for builder in builders}


def make_cyclic_rows(n_rows: int, **columns: list) -> list[dict]:
    """Build rows by cycling through each column's values independently."""
    values = zip(*(islice(cycle(column), n_rows) for column in columns.values()))
    return [dict(zip(columns, row)) for row in values]


def with_duplicates(rows: list[dict], id_column: str) -> list[dict]:
    rows_with_ids = [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]
    return rows_with_ids + rows_with_ids[::3]


def searches() -> list[dict]:
    links = [map_url(number) for number in range(1, 14)]
    feeds = [
        links,
        [links[0], None, links[0], links[1], links[2]],
        [],
        ["unfetched"],
        [links[3]],
    ]
    feed_rows = make_cyclic_rows(
        21,
        query_text=["cafe", "done", None, "", "Done", "a *~é+/ b", "cafe", "failed"],
        lang=["en", None, "", "pt BR"],
        geo_coordinates=["1.5, 2", None, ""],
        zoom=[None, 14],
        max_results=[None, 2, None, 0, 30, -1],
        max_reviews=[None, 3, 11, 0, -5, 500, None],
        links=feeds,
        sponsored_links=[None, [None, links[0]], []],
    )
    pages = [
        state_page(nested({"6.27": links[0]})),
        state_page(nested({"6.27": "", "0.1.0.14.27": links[1]}), guard=""),
        state_page(nested({"6.27": 7, "0.1.0.14.27": "/maps/place/Relative"})),
        state_page(nested({"6.27": "https://maps.example/other?next=/maps/place"})),
        state_page("[1, 2"),
        "<html>consent</html>",
        None,
    ]
    return feed_rows + make_cyclic_rows(7, query_text=["single", None], page_html=pages)


def place_pages() -> list[dict]:
    photos = [
        "https://lh3.usercontent.example/p/Id=w3?x=/y",
        "https://a.example/usercontent.",
        "",
    ]
    full_review = {
        "0.0": "R1",
        "0.1.2": 1711879205999999,
        "0.1.6": "a week ago",
        "0.1.4.0": nested({"1": 7, "2": 0, "12.0": "LOCAL Guide"}),
        "0.2.0.0": 5,
        "0.2.2": [nested({"1.6.0": url}) for url in photos] + [None],
        "0.2.15": [["Two\nlines"], ["Zwei\nZeilen"]],
        "0.3": nested(
            {"1": 0, "2": 1700000000000000, "3": "", "4": "old", "14": [[""], ["Hi"]]}
        ),
        "0.4.1": 3,
    }
    mistyped_review = {
        "0.0": 1,
        "0.1.2": "17",
        "0.2.0.0": "5",
        "0.2.15.0.0": ["x"],
        "0.4.1": True,
    }
    reviews = [
        nested(full_review),
        nested({"0.2.15.0.0": ""}),
        None,
        nested(mistyped_review),
        nested(full_review),
    ]
    site_url = "https://site{}.example/".format
    pages = [
        (
            1,
            place_page(
                1,
                {
                    "175.9.0.0": reviews,
                    "7.0": f"/url?q={site_url(1)}&opi=1",
                    "13": ["A"],
                },
            ),
        ),
        (
            2,
            place_page(
                2,
                {"7.0": site_url(2), "13": ["A", "B", "A", "D"], "4.7": 3.8, "4.8": 11},
            ),
        ),
        (
            3,
            place_page(
                3, {"7.0": site_url(3), "39": "", "37.0.0.17.0": "Second", "11": None}
            ),
        ),
        (
            4,
            place_page(
                4,
                {
                    "7.0": site_url(4),
                    "4.8": 10,
                    "4.3.0": "/url?q=https://r.example&opi=2",
                },
            ),
        ),
        (
            5,
            place_page(
                5,
                {
                    "7.0": site_url(5),
                    "11": "",
                    "183.1": ["W", " S ", 1, "C", "007", 5, "XA"],
                },
            ),
        ),
        (
            6,
            place_page(
                6,
                {"78": 6, "11": ["x"], "4.7": "4.5", "4.8": 12.5, "13": "A", "7.0": ""},
            ),
        ),
        (7, place_page(1, {"7.0": site_url(1), "13": [3, "B"]}, guard="", tail="")),
        (8, place_page(8, tail=";</script>")),
        (9, state_page("[1] junk")),
        (10, state_page("null")),
        (11, place_page(11, {"78": "", "7.0": "https://never.example/"})),
        (12, place_page(12, {"11": "Same time, lower id", "7.0": site_url(6)})),
        (12, place_page(12, {"7.0": site_url(7)})),
        (13, None),
    ]
    rows = [
        {"link": map_url(number), "fetched_at": NOON, "html": html}
        for number, html in pages
    ]
    rows.append(
        {"link": map_url(1), "fetched_at": NOON + timedelta(1), "html": "<p>consent"}
    )
    rows.append(
        {"link": map_url(2), "fetched_at": NOON - timedelta(1), "html": place_page(99)}
    )
    return with_duplicates(rows, "page_id")


def work_list() -> list[dict]:
    urls = [
        map_url(1),
        None,
        "https://maps.example/",
        "https://maps.example/place/B%E1%BA%BF+%zz%E1%BA+100%+%ED%A0%80%2B/@-1.50,2.25,17z?hl=",
        "https://maps.example/maps/place//data=!1s!3d1!4d2.0?hl=&x=1&hl=pt-BR",
        "place/last!1s0XAB:0xCd",
    ]
    return make_cyclic_rows(
        31,
        code=[code(number) for number in range(1, 11)] + INVALID_CODES,
        map_url=urls,
        place_id=["P1", None, "", "P2", "P50"],
        queued_at=[NOON, NOON - timedelta(1), None, NOON - timedelta(1, microseconds=1)]
        + [NOON + timedelta(seconds=0.5)],
    )


def job_ledger() -> list[dict]:
    entries = [
        ("search", "done", "success", None),
        ("search", "failed", "failed", None),
        ("search", None, "failed", None),
        ("profile", code(10), "failed", None),
        ("profile", "torn", "success", None),
        ("images", code(20), "success", None),
        ("images", code(20), "failed", None),
        ("images", code(999), "success", None),
        ("overview", code(1), "failed", "Eateries"),
        ("overview", code(5), "success", "Lodgings"),
        *[
            ("overview", code(number), "success", "Eateries")
            for number in (5, 6, 7, 40)
        ],
        ("overview", code(8), "success", "Lodgings"),
        ("overview", code(9), "success", "Eateries"),
        ("overview", code(9), "success", None),
        ("overview", code(10), "success", "Unlisted"),
        ("overview", "torn", "success", "Eateries"),
        ("overview", None, "success", "Eateries"),
        ("photo", code(7), "success", None),
        ("menu", code(5), "success", None),
        ("brands", code(1), "success", None),
    ]
    return [
        dict(zip(("job_name", "record_key", "outcome", "category"), row))
        for row in entries
    ]


def page_captures() -> list[dict]:
    rows = _profiles() + _galleries() + _about_pages() + _review_pages()
    return with_duplicates(
        rows + _question_pages() + _geocodes() + _feeds(), "capture_id"
    )


def _captures_by_code(kind: str, pages: list[str]) -> list[dict]:
    return [
        make_capture(kind, code(number), html) for number, html in enumerate(pages, 1)
    ]


def _profiles() -> list[dict]:
    order_links = (
        '<a data-tooltip="Place an order" href="https://Www.Main.example/a?utm=1&amp;b"></a>'
        '<div class="rXaZJb"><div class="rXaZJb"><a class="CsEnBe" href="https://a.b.test?utm/">'
        '</a></div><a class="CsEnBe" href="https://host/x"></a></div>'
    )
    booking_link = (
        '<div class="M4DWu"><p><a href="https://book.example/s?utm=2">Book</a></div>'
    )
    check_in_out = (
        "<span>Check-in time: 14:00 </span><span>Late Check-out time: 11:00</span>"
    )
    details = (
        '<button role="tab" aria-label="About &quot;it&quot; > all">About</button>'
        f'<button data-tooltip="Copy phone number">{ICON}<div>+999 28-3829 1234</div></button>'
        '<div class="t39EBf" aria-label="Monday, 8 AM to 5 PM. Hide open hours for the week"></div>'
        f'<SPAN CLASS="price">{NBSP}$$ </SPAN><button class="DkEaL"> </button>'
    )
    ignored_markup = (
        '<!-- <h1 class="DUwDvf">x</h1> --><script>"<span class=aSftqf>"</script>'
    )
    pages = [
        ignored_markup
        + profile_page(
            "東京 Tea<br>&amp; Co ★", more=details + order_links + booking_link
        ),
        profile_page(photos="1,206 photos", more=check_in_out + booking_link),
        profile_page(more='<span class="aSftqf "></span>' + order_links),
        profile_page(photos="5 photos", more="<span>Check-in time: 14:00</span>"),
        profile_page(photos="See photos", stars="4,5 stars"),
        profile_page(name="", photos="6"),
        "<form>consent</form>",
    ]
    return _captures_by_code("profile", pages) + [
        make_capture("profile", code(1), profile_page("Older"), hours=-3),
        make_capture("profile", code(1), "slow down", hours=3, status=429),
        make_capture("profile", code(2), None, hours=4),
        make_capture(
            "profile", code(7), profile_page("Hidden by the consent page"), hours=-1
        ),
        make_capture("profile", code(8), None, status=None),
        make_capture("profile", code(10), profile_page("Finished"), hours=24),
        make_capture("profile", code(77), profile_page("Unknown brand"), hours=13),
        *(
            make_capture("profile", invalid_code, profile_page())
            for invalid_code in INVALID_CODES
        ),
    ]


def _galleries() -> list[dict]:
    other_media = gallery_page("v", label="0:12 VIDEO") + gallery_page(
        "s", host="street.example"
    )
    tabs = [
        (
            1,
            "all",
            gallery_page(*range(40), 1, 1) + other_media + '<a class="OKAoZd"></a>',
        ),
        (1, "owner", gallery_page(0, 2, "o")),
        (1, "menu", gallery_page(3, "o", *(f"m{i}" for i in range(35)))),
        (2, "all", gallery_page(1, 1, 1, 1, 1, 1, 2)),
        (2, "menu", gallery_page(2, *"abcde")),
        (3, "all", gallery_page(*range(6)) + other_media),
        (3, "menu", gallery_page(*"abcdef")),
        (4, "owner", gallery_page(*range(9))),
        (5, "all", ""),
    ]
    return [
        make_capture("gallery", code(number), html, tab) for number, tab, html in tabs
    ]


def _about_pages() -> list[dict]:
    entries = '<li><div class="iNvpkb"><img> Free\nramp </div><li><div class="iNvpkb">Wifi</div>'
    section = f'<div class="iP2t7d"><h2 class="iL3Qke"> Getting in </h2><ul>{entries}</ul></div>'
    amenity = '<div class="CK16pd"><span class="gSamH"> Pool\nbar </span><span>off</span></div>'
    panel = '<div class="m6QErb">{}</div>'.format
    untitled_section = f'<div class="iP2t7d">{entries}</div>'
    pages = [
        panel(section * 2 + amenity),
        panel(amenity),
        section,
        panel(section + untitled_section),
    ]
    return _captures_by_code("about", [*pages, panel("")])


def _review_pages() -> list[dict]:
    cell = '<span class="RfDO5c">{}</span>'.format
    blocks = f'<div class="PBK6be">{cell(" Ta" + chr(10) + "ste ")}{cell(5)}{cell("Odd")}</div>'
    blocks += '<div class="PBK6be"></div>'
    edge_case_cards = [
        review_card(20, stars="none"),
        review_card(21, None),
        review_card(22, blocks),
    ]
    cards = [review_card(number) for number in range(9)]
    pages = [
        "".join(edge_case_cards + cards),
        "".join(
            review_card(number, stars="BHOKXe", age="qmhsmd") for number in range(10)
        ),
        "".join(cards),
        "".join(review_card(number, None) for number in range(10)),
    ]
    return _captures_by_code("reviews", pages)


def _question_pages() -> list[dict]:
    list_page = "".join(
        f'<div class="EkyQO" data-question-id="{qid}"></div>' for qid in "abcab"
    )
    texts = [
        'Is it "open", or not?',
        "(Translated by Maps) It's open (Original) x (Original) y",
        "(Translated by Maps) two\nlines (Original) z",
        " ",
    ]
    thread = [f'<div class="u1aFWb">{text}</div>' for text in texts]
    return [
        make_capture("faq", feature(1), list_page),
        make_capture("faq", feature(1), "".join(thread), "a"),
        make_capture("faq", feature(1), thread[0], "b"),
        make_capture("faq", feature(2), "<p>No questions</p>"),
        make_capture("faq", feature(3), "".join(thread), "a"),
        make_capture("faq", feature(4), list_page),
    ]


def _geocodes() -> list[dict]:
    def make_result(location: str | None, *components: tuple, number: int = 0) -> str:
        cells = (
            "".join(f'<td class="vtop">{text}</td>' for text in row)
            for row in components
        )
        table = "".join(f"<tr>{row}</tr>" for row in cells)
        location_html = (
            "" if location is None else f'<p class="result-location">{location}</p>'
        )
        return f'<div id="result-{number}">{location_html}<table>{table}</table></div>'

    point = "<b>Location:</b>\n  1.5,-2.5\n    (type: ROOF, x)"
    country = (
        "country",
        "Land\n    XA",
    )
    address_components = [
        ("country", " "),
        ("country",),
        country,
        ("country", "Second"),
        (" administrative_area_level_1 ", "\n Upper\tVale\n    U\tV \nthird"),
        ("sublocality_level_1", "Old\nTown"),
    ]
    pages = [
        make_result(point, *address_components)
        + make_result(point, ("administrative_area_level_2", "Other"), number=1),
        make_result(point, ("route", "1 Road")),
        make_result("Location: 1.5", country),
        make_result(None, country),
        make_result(point, country, number=1),
    ]
    return _captures_by_code("geocode", pages)


def _feeds() -> list[dict]:
    full_review = (
        '<div class="TSUbDb"> Ann </div><a class="Msppse"><b class="QV3IV">Guide</b> 1,204 · 0</a>'
        '<span class="z3HNkc" aria-label="Rated 4,5 out of 5"></span>'
        '<i class="dehysf">a month ago</i>'
        f'<p class="review-full-text"> It\'s\t"ok"<br>{NBSP}so </p>'
        '<p class="review-full-text">Gut</p>'
        '<div class="k8MTF"> Taste: 4 \n | <b>Beds: 5</b></div><u jsname="CMh1ye">7</u>'
        '<a class="RvU3D" href="/r?postId=Rv1&amp;t=1"></a>'
        '<p class="d6SCIc">Thanks</p><p class="d6SCIc"> </p><i class="pi8uOe">2 weeks ago</i>'
    )
    sparse_review = (
        '<p data-expandable-section>Short</p><a class="Msppse"></a><u jsname="CMh1ye">Like</u>'
        '<span class="z3HNkc" aria-label="4 of 5"></span><a class="RvU3D" href="/r?postId=Rv2"></a>'
    )
    pages = [
        (1, "", feed_page(10, "a==", [full_review, sparse_review, "", full_review])),
        (1, "a==", feed_page(None, "b")),
        (1, "b", feed_page("ten", "c")),
        (1, "c", feed_page(10, "a==")),
        (1, "unreached", feed_page(10, "")),
        *((2, str(i) if i else "", feed_page(10, str(i + 1))) for i in range(13)),
        (3, "", feed_page(9, "x")),
        (3, "x", feed_page(10, None)),
        (4, "x", feed_page(10, "")),
        (5, "", feed_page(10, "")),
        (6, "", "<form>consent</form>"),
    ]
    return [
        make_capture("review_feed", feature(number), html, token)
        for number, token, html in pages
    ]


def brands() -> list[dict]:
    hour_texts = [
        "Monday, 8 AM to 5:30 PM; Tuesday, Closed",
        "Friday, 8-11 PM; Saturday, Open 24 hours",
        "14:00 - 11:00",
        "Open 24 hours - always",
        "Sunday, 10 AM to 2 PM; Monday (Holiday), 9 AM to 12 PM, 1 to 5 PM, Hours might differ",
        "Monday, 13:00 to 15:00; Tuesday, 8 AM to 5 PM",
        "Funday, 8:60 to 9; Tuesday, 8 AM to 5 PM",
        f"Monday, 1 to 2; Monday, 3{NARROW}PM to 4PM; Tuesday, 1 to 2; Tuesday, Closed",
        f"Monday (Ann's Day), 44 to 55; Mondays, 1 to 2; {NBSP}Friday ,1 to 2, 3 to 4 to 5; x",
        "0:30 - 12:00",
        "2:00 PM - 11:00 AM",
        "2:00 PM - 11:00",
        "24:00 - 11:00",
        "9:00 - M",
        "Monday, 0 to 5",
        "Monday, 8 AM to 5 PM",
        "Closed",
        "",
        None,
    ]
    names = [
        "Cafe № 7®  ★ Bar",
        f"⚓{EMOJI_STYLE} ⚓ ☀★{EMOJI_STYLE}",
        f"⭐{EMOJI_STYLE} Éa 🍜",
    ]
    rows = make_cyclic_rows(
        43,
        code=[code(number) for number in range(1, 22)]
        + INVALID_CODES
        + [code(30)] * 15,
        orignalname=[*names, f"Кафе{NBSP}1º", "東京", None, ""],
        englishname=[
            "アカ Tavo",
            "アカ Tavo ソヌ",
            None,
            "Cafe (Cafe)  cafe",
            "(アカ)",
            "",
            f"a{NBSP}a",
        ],
        fulladdress=["1 Road"] * 7 + ["", None],
        rating=[4.5] * 10 + [None],
        num_reviews=[25],
        emble=[
            '<i src="" data-src="a"><i src="b">',
            "none",
            '<iframe src="c">',
            "",
            None,
        ],
        hour_text=hour_texts,
        num_image=[6, 6, 9, 5, 30, None],
        scraped_at=[
            NOON - timedelta(1),
            None,
            NOON - timedelta(9),
            NOON,
            NOON + timedelta(1),
        ],
    )
    phones = [
        f"{ICON}\n+999 28-3829 1234",
        "(999) 2838291234",
        "+123-456",
        "123456",
        "",
        ICON,
        " 1",
    ]
    url_overrides = {15: None, 16: "https://maps.example/", 17: map_url(1)}
    for number, row in enumerate(rows, 1):
        row["map_url"] = url_overrides.get(number, map_url(number))
        row["phone"] = phones[number - 1] if number <= len(phones) else None
        row["place_id"] = {2: "P1", 3: "P1", 8: "", 9: "", 11: "p1", 22: "P2"}.get(
            number
        )
    rows[17]["map_url"] = map_url(19).upper()
    return rows


def brand_reviews() -> list[dict]:
    texts = [
        "The soup is not good, it's ＢＡＤ_1 x2 ﬁne",
        f'Crème\t brûlée{NBSP} đ ´ 한글 🍜 "quoted" \\ back\r\nslash\r',
        None,
        "",
        "  ",
        f"{BOM}#null,\x00\x1f",
        filler_text(260),
    ]
    relative_times = [
        "a month ago",
        "An Hour Ago",
        f" 2{NBSP}weeks\t ago ",
        "3 days",
        "Edited 2 days ago",
        "",
    ]
    relative_times += [
        "2022 years ago",
        "2024 years ago",
        "9" * 30 + " seconds ago",
        "2  days",
        None,
        "1 year",
    ]
    statuses = [
        "Local Guide · 1,204 reviews · 9 photos",
        "LOCAL",
        None,
        "0 reviews 2",
        "9" * 20 + " 1",
    ]
    base_url = "https://maps.example/maps/contrib/"
    rows = make_cyclic_rows(
        330,
        code=[code(number) for number in (*range(1, 11), 40)]
        + INVALID_CODES
        + [code(1)] * 16,
        reviewer=["Ann", None, ""],
        reviewer_url=[
            f"{base_url}17?hl=en",
            None,
            f"{base_url}x {base_url}18",
            "other",
        ],
        status_text=statuses,
        time_text=[*relative_times, "2 meses atrás"],
        star=[
            "4 stars",
            "4/5",
            "4,5 of 5",
            "Rated 2.0 out of 5,",
            None,
            "",
            "9.",
            "1 star",
        ],
        review=texts,
        cat=[
            "Taste: 5, Kind: Takeaway, Taste:4",
            None,
            ": 3, a:b: 1, Beds : 6",
            f"taste:{NBSP}2 , 3",
        ],
        scraped_at=[
            datetime(2024, 3, 31, 23, 59, 59, 999999, UTC),
            NOON,
            None,
            NOON,
            NOON,
        ],
    )
    return rows + [{"code": code(11), "review": None}]


def brand_images() -> list[dict]:
    galleries = {
        code(1): ["IMAGE"] * 7 + ["MENU"] * 6,
        code(2): ["IMAGE"] * 6 + ["MENU"],
        code(3): ["MENU"] * 5 + ["IMAGE"] * 6 + ["MAIN"] * 2,
        code(4): ["MAIN"] + ["IMAGE"] * 5 + ["menu_image"] * 6,
        code(5): ["banner", "video", "main", "", None] + ["general_image", "MENU"] * 6,
        code(6): [None],
        "torn": ["IMAGE"] * 8,
        None: ["IMAGE"] * 8 + ["lost"],
    }
    rows = [
        {"code": key, "image_type": kind}
        for key, kinds in galleries.items()
        for kind in kinds
    ]
    return [
        row | extra
        for row, extra in zip(
            rows, make_cyclic_rows(len(rows), image=[None, "a", "b", "c"])
        )
    ]


def faq_lines() -> list[dict]:
    header = "code,map_url,question,answer"
    suffixes = [
        ",u,a,1",
        ',"u,v",a,"say ""hi""\r\n\tnow"',
        ",u,b,And",
        ",u,(Translated by Maps) a(Original) x,(Translated by Maps)y",
        "",
        ',"",And',
        ',u,back\\,5" tall',
        ", u ,null, ",
        ",u,a,b,",
        ',u,"open,b',
        ',u,"a"b,c',
        ',u,a,"b""',
        ",u,a,end\n",
    ]
    records = [code(number) + suffix for number in (1, 2, 50) for suffix in suffixes]
    records += [
        header,
        BOM + header,
        header + " ",
        None,
        "",
        ",",
        "torn,u,a,b",
        BOM + code(1),
    ]
    return [{"csv_record": record} for record in records]


def contact_responses() -> list[dict]:
    def make_error_body(message: str) -> str:
        return json.dumps({"message": message})

    valid_body = json.dumps(
        {"emails": ["a@site.example"], "phones": [], "github": None, "pinterest": "p"}
    )
    attempts = [
        (1, 429, make_error_body("Too many requests")),
        (1, 200, valid_body),
        (1, 200, '{"emails": ["later@site.example"]}'),
        (1, 500, "{}"),
        (2, 200, " {} "),
        (3, 403, make_error_body("You are not subscribed to this API.")),
        (3, 429, make_error_body("exceeded the MONTHLY quota, too many requests")),
        (4, 429, make_error_body("exceeded the rate limit per second for your plan")),
        (5, 200, valid_body + " junk"),
        (6, 200, "[1]"),
        (6, 429, "<p>Too many requests</p>"),
        (6, 200, None),
        (6, None, valid_body),
        (6, 429, make_error_body("MANY REQUESTS")),
        (7, None, make_error_body("You are not subscribed to this API.")),
    ]
    rows = [
        {
            "website": f"https://site{site}.example/",
            "http_status": status,
            "body_text": body,
        }
        for site, status, body in attempts
    ]
    rows += [
        {"website": website, "http_status": 200, "body_text": valid_body}
        for website in (None, "")
    ]
    return with_duplicates([row | {"received_at": NOON} for row in rows], "response_id")


def llm_responses() -> list[dict]:
    reordered_answer = f"{filler_text()}\nBrand Category:\n Lodgings \nBrand Disadvantage: c####d\nBrand Advantage:"
    answers = [
        ("overview", 1, overview_answer(words=100)),
        ("overview", 1, overview_answer(pros=f" *Go\nod* ####{NBSP}####Cheap####")),
        ("overview", 1, overview_answer("Lodgings")),
        ("overview", 2, overview_answer("**Eateries**")),
        ("overview", 2, overview_answer(cons="a####b####c")),
        ("overview", 2, overview_answer().replace("Brand Advantage:", "Pros:")),
        ("overview", 2, ""),
        ("overview", 2, None),
        ("overview", 3, reordered_answer + " a Brand Disadvantage: b"),
        ("overview", 3, overview_answer(cons="a####b Brand Disadvantage: c####d")),
        ("overview", 4, overview_answer("\n Lodgings ")),
        ("overview", 5, overview_answer()),
        ("overview", 11, overview_answer()),
        ("photo", 1, photo_answer()),
        ("photo", 5, photo_answer("Grill")),
        ("photo", 5, photo_answer("Grill###Soup")),
        ("photo", 5, photo_answer("Pizza###Grill###Soup")),
        ("photo", 5, photo_answer(scores="")),
        ("photo", 5, photo_answer(words=100)),
        (
            "photo",
            5,
            photo_answer(" Grill ### Pizza", "Taste###5###Taste### 9.5###Taste###bad"),
        ),
        ("photo", 6, filler_text()),
        (
            "photo",
            6,
            photo_answer(
                "Soup###x###Grill", "A###10### Taste ###6.0###B###1e1###C###NaN"
            ),
        ),
        *[("photo", number, photo_answer()) for number in (7, 8, 9, 10, 40)],
        ("menu", 1, None),
        ("menu", 1, " Soup\r\nand bread\n"),
        *[("menu", number, "") for number in (2, 4, 5)],
        ("other", 1, "text"),
    ]
    rows = [
        {"job_name": job, "code": code(number), "answer_text": text}
        for job, number, text in answers
    ]
    rows += [
        {"job_name": "overview", "code": invalid_code, "answer_text": overview_answer()}
        for invalid_code in INVALID_CODES
    ]
    rows.append(
        {
            "job_name": "photo",
            "code": "torn",
            "answer_text": photo_answer(scores="A###x"),
        }
    )
    metadata = make_cyclic_rows(
        len(rows),
        token_usage=[
            {"prompt_tokens": 10, "completion_tokens": 3},
            None,
            {"prompt_tokens": 7},
        ],
        received_at=[
            NOON,
            NOON + timedelta(hours=11, minutes=59),
            NOON + timedelta(hours=12),
            NOON,
        ],
    )
    return with_duplicates(
        [row | fields for row, fields in zip(rows, metadata)], "response_id"
    )


def taxonomy() -> list[dict]:
    term_lists = {
        ("category", None): [
            "Lodgings ",
            "Eateries",
            f"Eateries{NBSP}",
            None,
            " ",
            "Bare",
        ],
        ("category", "x"): ["Eateries"],
        ("subcategory", "Eateries "): ["Soup", "Grill", "Noodles", "Soup"],
        ("subcategory", "Lodgings"): ["Inn"],
        ("subcategory", "Unlisted"): ["Grill"],
        ("criterion", "Eateries"): ["Taste", "taste"],
        ("criterion", "Unlisted"): ["Taste"],
        ("feature", "Getting in"): ["Free ramp", "wifi"],
        ("stop_word", None): ["the", "is", "not", "it", "s", ","],
        ("odd/list: 1%", ""): ["term"],
        ("", ""): ["term"],
    }
    return [
        {"list_name": list_name, "parent_term": parent, "term": term}
        for (list_name, parent), terms in term_lists.items()
        for term in terms
    ]
