"""Registry of jobs and tables by name. Entry points and tables are discovered automatically."""

import importlib
import inspect
import pkgutil
from collections.abc import Iterator

from placemill import plans, services, streaming
from placemill.services.contacts import look_up_contacts
from placemill.services.export import search_to_export
from placemill.services.generation import generate_content
from placemill.services.pages import fetch_pages
from placemill.services.reviews import fetch_place_reviews
from placemill.services.translation import translate_names
from placemill.sources.tables import Table
from placemill.streaming.brands import BRAND_UPSERT, PROFILE_INGEST
from placemill.streaming.content import CONTENT_TRACKER
from placemill.streaming.fetching import (
    LATENCY_MONITOR,
    PROGRESS_MONITOR,
    SESSION_MONITOR,
)
from placemill.streaming.reviews import REVIEW_DEDUPE


def _iter_public_members() -> Iterator[object]:
    """Yield the public objects that job modules define or import, expanding dicts to values."""
    for package in (plans, services, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in vars(importlib.import_module(module.name)).items():
                if not name.startswith("_"):
                    yield from member.values() if isinstance(member, dict) else [member]


def _is_entry_point(member: object) -> bool:
    parameters = (
        inspect.signature(member).parameters if inspect.isfunction(member) else {}
    )
    return list(parameters)[:3] == ["spark", "data_dir", "out_dir"]


_MEMBERS = list(_iter_public_members())
JOBS = {member.__name__: member for member in _MEMBERS if _is_entry_point(member)}
TABLES = {member.name: member for member in _MEMBERS if isinstance(member, Table)}

STREAM_JOBS = {
    job.name: job
    for job in (
        PROFILE_INGEST,
        BRAND_UPSERT,
        REVIEW_DEDUPE,
        CONTENT_TRACKER,
        PROGRESS_MONITOR,
        SESSION_MONITOR,
        LATENCY_MONITOR,
    )
}

# Jobs that call external services, each followed by one Endpoint method name per service.
SERVICE_JOBS = {
    "pages": (fetch_pages, "get_page"),
    "reviews": (fetch_place_reviews, "get_page"),
    "contacts": (look_up_contacts, "look_up_contacts"),
    "export": (search_to_export, "get_page", "look_up_contacts"),
    "translation": (translate_names, "translate"),
    "content": (generate_content, "complete_chat"),
}
