"""Test page jobs against row-by-row reference implementations that traverse an element tree."""

import re
from collections import Counter

import pytest

from placemill.catalog import JOBS
from placemill.plans.brands.upsert import brand_upsert_job, read_deleted_codes
from placemill.plans.pages.collection import collection_run_job
from placemill.plans.pages.features import feature_catalog_coverage
from placemill.plans.pages.profile import (
    NAMES_TO_TRANSLATE,
    affiliate_links_job,
    profile_field_coverage,
)
from placemill.sources.store import Store
from placemill.streaming.brands import stream_profile_ingest
from tests.support.by_hand import (
    parse_coordinates,
    current_pages,
    group,
    number,
    get_current_page,
    pending,
    record,
    trim,
    unaccented,
)
from tests.support.pages import code
from tests.support.rows import assert_same_rows, read_table, run_reference_sql

ICONS_AND_LINE_FEEDS = re.compile(f"[{chr(0xE000)}-{chr(0xF8FF)}\n]")


def has(name, value):
    return lambda attributes: attributes.get(name) == value


def aria_label_contains(substring):
    return lambda attributes: substring in attributes.get("aria-label", "")


def profile_fields(page):
    fields = {
        "name": page.value("h1.DUwDvf"),
        "stars": page.value("span.ceNzKf", "aria-label"),
        "count": page.value("span", "aria-label", aria_label_contains("reviews")),
        "price": page.value("span.price"),
        "type": page.value("button.DkEaL"),
        "address": page.value("button", where=has("data-tooltip", "Copy address")),
        "phone": page.value("button", where=has("data-tooltip", "Copy phone number")),
        "hours": page.value("div.t39EBf", "aria-label"),
        "photo_count": page.value("div.YkuOqf"),
        "embed": page.value("input.yA7sBe", "value"),
    }
    return {name: trim(value) for name, value in fields.items()}


def profile(page, pending_row):
    fields = profile_fields(page)
    first_tokens = {name: group(r"(\S+)", value, "") for name, value in fields.items()}
    address, phone = (
        fields[name] and ICONS_AND_LINE_FEEDS.sub("", fields[name])
        for name in ("address", "phone")
    )
    phone_code = None
    if phone:
        phone_code, *rest = phone.split(" ")
        phone_code = phone_code.replace("+", "")
        phone = trim("".join(rest).replace("-", ""))
    check_in_out_times = [
        next(
            (
                trim(span.text.partition(label)[2])
                for span in page.all("span")
                if label in span.text
            ),
            None,
        )
        for label in ("Check-in time: ", "Check-out time: ")
    ]
    hours = None if None in check_in_out_times else " - ".join(check_in_out_times)
    if fields["hours"] is not None:
        hours = fields["hours"].replace(". Hide open hours for the week", "")
    if page.all(".aSftqf"):
        hours = "Closed"
    about_tabs = [
        tab
        for tab in page.all("button", aria_label_contains("About"))
        if tab.attributes.get("role") == "tab"
    ]
    row = {
        "code": pending_row["code"],
        "orignalname": fields["name"],
        "fulladdress": address,
        "price_levels": fields["price"],
        "phone": phone,
        "phone_code": phone_code,
        "rating": number(first_tokens["stars"], float),
        "num_reviews": number(first_tokens["count"].replace(",", "")),
        **record("ordinatex ordinatey", *parse_coordinates(pending_row.get("map_url"))),
        "emble": group('src="([^"]+)"', fields["embed"]),
        "map_url": pending_row.get("map_url"),
        "hour": hours,
        "brand_type": fields["type"],
        "about_status": "Yes" if about_tabs else "No",
        "num_image": number(first_tokens["photo_count"].replace(",", "")) or 0,
        "place_id": pending_row.get("place_id"),
    }
    required_values = [
        row[name]
        for name in ("emble", "orignalname", "fulladdress", "rating", "num_reviews")
    ]
    is_valid = (
        None not in required_values and row["num_image"] > 5 and hours != "Closed"
    )
    return row | {"route": "success" if is_valid else "failed"}


def profiles(data_dir):
    for pending_row in pending(data_dir, "profile"):
        page = get_current_page(data_dir, "profile", pending_row["code"])
        if page and page.all(".a5H0ec"):
            yield profile(page, pending_row)


def tab_images(page):
    for tile in page.all("a.OKAoZd") if page else []:
        image = re.sub(
            "=.*",
            "=s0",
            group(r'url\("(.*?)"\)', tile.value("div.U39Pmb", "style"), ""),
        )
        if (
            "usercontent.example/p/" in image
            and "video" not in (tile.value("div.a3lFge") or "").lower()
        ):
            yield image


def gallery_images(data_dir):
    columns = "code image_pos image type menu_check map_url route"
    for row in pending(data_dir, "images"):
        key, url = row["code"], row["map_url"]
        tabs = [
            get_current_page(data_dir, "gallery", key, tab)
            for tab in ("all", "owner", "menu")
        ]
        all_images, owner_images, menu_images = (
            list(tab_images(page)) for page in tabs
        )
        general_images = [image for image in all_images if image not in owner_images]
        menu_images = [
            image for image in menu_images if image not in all_images + owner_images
        ]
        if "data=!" not in (url or ""):
            yield record(columns, key, 0, "", "", "", url, "failed")
        elif tabs[0] and len(general_images) <= 6:
            yield record(
                columns, key, 0, str(len(general_images)), "", "", url, "failed"
            )
        elif tabs[0]:
            labeled_images = [(general_images[0], "MAIN")] + [
                (image, "IMAGE") for image in general_images[1:30]
            ]
            labeled_images += [
                (image, "MENU") for image in menu_images[:30] if len(menu_images) >= 6
            ]
            for position, pair in enumerate(labeled_images, 1):
                yield record(
                    columns,
                    key,
                    position,
                    *pair,
                    "x" if tabs[2] else "",
                    url,
                    "success",
                )


def features(data_dir):
    columns = "code feature_pos main_feature feature route"
    for row in pending(data_dir, "features"):
        page = get_current_page(data_dir, "about", row["code"])
        if not page:
            continue
        sections = [
            (section.value("h2.iL3Qke"), section) for section in page.all("div.iP2t7d")
        ]
        if not page.all("div.m6QErb") or None in dict(sections):
            yield record(columns, row["code"], 0, "", "", "failed")
            continue
        pairs = [
            (trim(heading), trim(entry.text).replace("\n", " "))
            for heading, section in sections
            for entry in section.all("div.iNvpkb")
        ]
        if not sections:
            pairs = [
                ("Amenities", trim(span.text))
                for span in page.inside("div.CK16pd", "span.gSamH")
            ]
        for position, pair in enumerate(pairs, 1):
            yield record(columns, row["code"], position, *pair, "success")


def page_reviews(data_dir):
    columns = "code review_pos gg_url reviewer status time star review cat route"
    for row in pending(data_dir, "reviews"):
        key, url = row["code"], row["map_url"]
        page = get_current_page(data_dir, "reviews", key)
        if "data=!" not in (url or "") or page and len(page.all("div.d4r55")) < 10:
            yield record(columns, key, 0, url, *[None] * 6, "failed")
        elif page:
            dom_order = {id(element): i for i, element in enumerate(page.descendants())}
            rating_spans = page.all("span.BHOKXe") + page.all("span.kvMYJc")
            ages = page.all(".rsqaWe") or page.all(".qmhsmd")
            review_elements = page.all("div.MyEned"), page.all(".WNxzHc"), ages
            for position, (body, author, age) in enumerate(zip(*review_elements), 1):
                preceding = [
                    span
                    for span in rating_spans
                    if dom_order[id(span)] < dom_order[id(body)]
                ]
                star = preceding[-1].attributes["aria-label"] if preceding else ""
                pairs = []
                for block in body.all("div.PBK6be"):
                    cells = [
                        trim(cell.text).replace("\n", "")
                        for cell in block.all("span.RfDO5c")
                    ]
                    pairs += [
                        f"{name}: {value}"
                        for name, value in zip(cells[::2], cells[1::2] + [""])
                    ]
                name, status = (
                    author.value(selector) or ""
                    for selector in ("div.d4r55", "div.RfnDt")
                )
                text = unaccented((body.value("span.wiI7pd") or "").replace("\n", "."))
                yield record(
                    columns,
                    key,
                    position,
                    url,
                    name,
                    status,
                    age.text,
                    star,
                    text,
                    ", ".join(pairs),
                    "success",
                )


def answers(data_dir):
    columns = "code question_pos answer_pos map_url question answer route"
    for row in pending(data_dir, "faq"):
        key = row["code"]
        url = row["map_url"]
        target = group("!1s(.*?)!", row["map_url"])
        listing = get_current_page(data_dir, "faq", target)
        if listing and not listing.all("div.EkyQO"):
            yield record(columns, key, 0, 0, url, "", "", "failed")
        for question_pos, item in enumerate(
            listing.all("div.EkyQO") if listing else [], 1
        ):
            thread = get_current_page(
                data_dir, "faq", target, item.attributes["data-question-id"]
            )
            texts = (
                [element.text for element in thread.all("div.u1aFWb")] if thread else []
            )
            texts = [
                group(r"\(Translated by Maps\) (.*?)\(Original\)", text, text)
                for text in texts
            ]
            texts = [re.sub("[\"',]", "", text) for text in texts]
            for answer_pos, answer in enumerate(texts[1:], 1):
                yield record(
                    columns,
                    key,
                    question_pos,
                    answer_pos,
                    url,
                    texts[0],
                    answer,
                    "success",
                )


def locations(data_dir):
    columns = "code map_url address latitude longitude"
    columns += " lv0_or lv1_or lv2_or lv3_or lv4_or sublocality lv1_short route"
    component_types = [
        "country",
        *(f"administrative_area_level_{n}" for n in range(1, 5)),
        "sublocality_level_1",
    ]
    addresses = {
        row["row_id"]: row["fulladdress"] for row in read_table(data_dir, "brands")
    }
    for row in pending(data_dir, "location"):
        page = get_current_page(data_dir, "geocode", row["code"])
        if not page:
            continue
        values = ["N/A"] * 9 + ["failed"]
        for result in page.all("div", has("id", "result-0"))[:1]:
            rows = [
                [trim(cell.text) for cell in tr.all("td.vtop")]
                for tr in result.all("tr")
            ]
            components = dict(
                reversed([cells for cells in rows if len(cells) == 2 and cells[1]])
            )
            raw_levels = [components.get(key, "") for key in component_types]
            levels = [
                trim(text.replace("\n", " ").replace("\t", "-").split("   ")[0])
                for text in raw_levels
            ]
            levels.append(
                trim((raw_levels[1] + "\n").split("\n")[1]).replace("\t", "-")
            )
            coordinates = (
                (result.value("p.result-location") or "").partition(":")[2].split(",")
            )
            if len(coordinates) > 1 and any(levels):
                values = [trim(coordinates[0]), trim(coordinates[1].split("   ")[0])]
                values += [level or "N/A" for level in levels] + ["success"]
        yield record(
            columns, row["code"], row["map_url"], addresses[row["row_id"]], *values
        )


REFERENCE_IMPLEMENTATIONS = {
    "profile": ("brand_profile_job", profiles),
    "images": ("gallery_images_job", gallery_images),
    "features": ("brand_features_job", features),
    "reviews": ("review_pages_job", page_reviews),
    "faq": ("faq_collect_job", answers),
    "location": ("brand_location_job", locations),
}


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_page_job_matches_reference(spark, data_dir, name):
    entry_point, reference_impl = REFERENCE_IMPLEMENTATIONS[name]
    expected = list(reference_impl(data_dir))
    assert {row["route"] for row in expected} == {"success", "failed"}
    assert_same_rows(JOBS[entry_point](spark, data_dir), expected)


def test_collection_run_accounts_for_every_code(spark, data_dir):
    expected = []
    for name, (_, reference_impl) in REFERENCE_IMPLEMENTATIONS.items():
        rows = [(row["code"], row["route"]) for row in reference_impl(data_dir)]
        route_counts = Counter(route for _, route in set(rows))
        n_pending = len(pending(data_dir, name))
        counts = (
            route_counts["success"],
            route_counts["failed"],
            sum(route == "success" for _, route in rows),
        )
        columns = "job_name pending_before succeeded failed success_rows pending_after"
        expected.append(
            record(columns, name, n_pending, *counts, n_pending - route_counts.total())
        )
    assert_same_rows(collection_run_job(spark, data_dir), expected)


def test_affiliate_links(spark, data_dir):
    expected = []
    for row in profiles(data_dir):
        page = get_current_page(data_dir, "profile", row["code"])
        main_link = page.value("a", "href", has("data-tooltip", "Place an order"))
        order_links = [
            a.attributes["href"].split("?utm")[0]
            for a in page.inside("div.rXaZJb", "a.CsEnBe")
        ]
        booking_links = [a.attributes["href"] for a in page.inside("div.M4DWu", "a")]
        links = [main_link] * (main_link is not None) + (order_links or booking_links)
        for position, link in enumerate(links if row["route"] == "success" else [], 1):
            domain = ".".join(group("//(.*?)/", link, "").split(".")[-2:])
            values = (
                row["code"],
                position,
                domain,
                link,
                "Restaurant" if order_links else "Accommodation",
            )
            expected.append(
                record("code link_pos name link type map_url", *values, row["map_url"])
            )
    assert expected
    assert_same_rows(affiliate_links_job(spark, data_dir), expected)


def test_profile_job_lists_names_to_translate(spark, odd_dir, out_dir):
    affiliate_links_job(spark, odd_dir, out_dir)
    names = Store(spark, out_dir).read(NAMES_TO_TRANSLATE)
    assert_same_rows(names, [{"code": code(1), "clean_name": "東京 Tea & Co"}])


def test_streaming_profiles_match_batch_results(spark, data_dir):
    row_ids = {row["code"]: row["row_id"] for row in pending(data_dir, "profile")}
    columns = "code row_id map_url orignalname rating num_image route".split()
    rows = (row | {"row_id": row_ids[row["code"]]} for row in profiles(data_dir))
    expected = [{name: row[name] for name in columns} for row in rows]
    assert_same_rows(stream_profile_ingest(spark, data_dir), expected)


def test_brand_upsert(spark, data_dir, out_dir):
    columns = "code orignalname fulladdress rating num_reviews hour brand_type num_image as_of action"
    brands = {
        row["code"]: row
        | {"hour": row["hour_text"], "as_of": row["scraped_at"], "action": "kept"}
        for row in read_table(data_dir, "brands")
        if len(row["code"] or "") == 36
    }
    deleted = []
    for (key, _), capture in current_pages(data_dir, "profile").items():
        if len(key) == 36 and capture["page"].all(".a5H0ec"):
            incoming = profile(capture["page"], {"code": key}) | {
                "as_of": capture["captured_at"]
            }
            as_of = brands.get(key, {}).get("as_of")
            if as_of is None or incoming["as_of"] > as_of:
                if incoming["route"] == "success":
                    brands[key] = incoming | {
                        "action": "updated" if key in brands else "inserted"
                    }
                elif incoming["hour"] == "Closed" and brands.pop(key, None):
                    deleted.append({"code": key, "as_of": incoming["as_of"]})
    expected = [
        {name: row[name] for name in columns.split()} for row in brands.values()
    ]
    assert {row["action"] for row in expected} == {"kept", "updated", "inserted"}
    assert_same_rows(brand_upsert_job(spark, data_dir, out_dir), expected)
    assert_same_rows(read_deleted_codes(Store(spark, out_dir)), deleted)


def test_profile_field_coverage(spark, data_dir):
    page_counts, found_counts = Counter(), Counter()
    for capture in current_pages(data_dir, "profile").values():
        if capture["page"].all(".a5H0ec"):
            for name, value in profile_fields(capture["page"]).items():
                page_counts[capture["captured_at"].date(), name] += 1
                found_counts[capture["captured_at"].date(), name] += bool(value)
    columns = "capture_date field_name n_pages n_found"
    expected = [
        record(columns, *key, page_counts[key], found_counts[key])
        for key in page_counts
    ]
    assert_same_rows(profile_field_coverage(spark, data_dir), expected)


def test_field_coverage_accepts_custom_page_kind_and_selectors(spark, odd_dir):
    coverage = profile_field_coverage(
        spark,
        odd_dir,
        kind="about",
        selectors={"heading": "div.m6QErb h2"},
        loaded_mark=None,
    )
    assert [row[1:] for row in coverage.collect()] == [("heading", 5, 2)]


def test_feature_catalog_coverage(spark, data_dir):
    rows = [row for row in features(data_dir) if row["route"] == "success"]
    brand_features = {
        (row["main_feature"], row["feature"], row["code"]) for row in rows
    }
    counts = Counter(entry[:2] for entry in brand_features)
    n_brands = len({row["code"] for row in rows})
    terms = [
        row
        for row in run_reference_sql(data_dir, "clean_lists")
        if row["list_name"] == "feature"
    ]
    catalog_features = {(row["parent_term"], row["term"]) for row in terms}
    columns = "main_feature feature is_listed n_brands brand_share"
    expected = [
        record(
            columns,
            *pair,
            pair in catalog_features,
            counts[pair],
            counts[pair] / n_brands,
        )
        for pair in catalog_features | set(counts)
    ]
    assert_same_rows(feature_catalog_coverage(spark, data_dir), expected)
