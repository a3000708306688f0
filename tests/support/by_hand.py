"""Shared row-by-row Python reference implementations of rules that SQL cannot express."""

import re
import unicodedata
from datetime import datetime
from functools import cache

from dateutil.relativedelta import relativedelta

from tests.support.dom import Element, parse
from tests.support.rows import read_table, run_reference_sql

# Exclude the four ASCII separators that Python treats as whitespace but Unicode does not.
WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def trim(text: str | None) -> str | None:
    return text and text.strip(WHITESPACE)


def squeeze(text: str) -> str:
    return re.sub(f"[{WHITESPACE}]+", " ", text).strip(" ")


def plain(text: str) -> str:
    return (
        re.sub(f"[{WHITESPACE}]", " ", text)
        .replace("'", "")
        .replace('"', "")
        .strip(" ")
    )


def unaccented(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return squeeze(
        "".join(c for c in decomposed if not unicodedata.combining(c) and c != "\t")
    )


def ascii_text(text: str) -> str:
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode()


def group(pattern: str, text: str | None, default=None):
    match = re.search(pattern, text or "")
    return match[1] if match else default


def feature_id(url: str | None) -> str | None:
    return group(r"(?i)(0x[0-9a-f]+:0x[0-9a-f]+)", url)


def parse_coordinates(url: str | None) -> tuple[str, str]:
    for pattern in (r"3d(-?\d+\.\d+).*?4d(-?\d+\.\d+)", r"@(-?\d+\.\d+),(-?\d+\.\d+)"):
        if match := re.search(pattern, url or ""):
            return match.groups()
    return "", ""


def number(text: str | None, kind=int):
    try:
        return kind(text)
    except (TypeError, ValueError):
        return None


def parse_relative_time(
    relative_time: str, reference_time: datetime
) -> datetime | None:
    units = "second|minute|hour|day|week|month|year"
    match = re.fullmatch(
        rf"(\d+|an?)\s({units})s?(\s+ago)?", relative_time.lower().strip()
    )
    return match and reference_time - relativedelta(
        **{match[2] + "s": number(match[1]) or 1}
    )


@cache
def current_pages(data_dir: str, kind: str) -> dict[tuple[str, str], dict]:
    """Return the latest valid capture per (target_key, page_key), with its parsed DOM as 'page'."""
    captures = read_table(data_dir, "page_captures")
    return {
        (row["target_key"], row["page_key"]): row | {"page": parse(row["html"])}
        for row in sorted(
            captures, key=lambda row: (row["captured_at"], row["capture_id"])
        )
        if row["kind"] == kind and row["http_status"] == 200
        if row["html"] is not None and row["target_key"] is not None
    }


def get_current_page(
    data_dir: str, kind: str, target_key: str | None, page_key: str = ""
) -> Element | None:
    return current_pages(data_dir, kind).get((target_key, page_key), {}).get("page")


def pending(data_dir: str, job_name: str) -> list[dict]:
    return [
        row
        for row in run_reference_sql(data_dir, "pending_codes")
        if row["job_name"] == job_name
    ]


def record(columns: str, *values) -> dict:
    return dict(zip(columns.split(), values, strict=True))
