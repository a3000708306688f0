"""Fetch contact details for websites from the contact service."""

import json

from pyspark.sql import DataFrame

from placemill.operators.joins import anti_join
from placemill.plans.contacts.places import plan_requests
from placemill.plans.contacts.websites import (
    ERROR_PHRASES,
    RATE_LIMITED,
    cached_contacts,
    classify_responses,
)
from placemill.plans.run import Run
from placemill.plans.search.places import read_places
from placemill.services.calls import RequestPolicy, Service
from placemill.services.slices import call_in_slices
from placemill.sources.tables import CONTACT_RESPONSES, PLACE_PAGES


def fetch_contacts(run: Run, service: Service, websites: DataFrame) -> None:
    """Look up each ``website``, retrying only when rate-limited, and store every response."""
    phrases = ERROR_PHRASES

    def is_rate_limited(status: int | None, body: str | None) -> bool:
        try:
            message = json.loads(body)["message"]
        except (ValueError, TypeError, KeyError):
            return False
        if status == 200 or not isinstance(message, str):
            return False
        matches = (
            name
            for name in phrases
            if any(phrase in message for phrase in phrases[name])
        )
        return next(matches, None) == RATE_LIMITED

    def build_outputs(raw_responses: DataFrame) -> dict:
        key_cols = ["website", "attempt"]
        last_id = run.last_id(CONTACT_RESPONSES)
        responses = run.continuing(
            CONTACT_RESPONSES, raw_responses, key_cols, last_id=last_id
        )
        return {CONTACT_RESPONSES: responses.withColumnRenamed("body", "body_text")}

    store = run.store
    policy = RequestPolicy(should_retry=is_rate_limited)
    call_in_slices(
        store, "contact_lookup", service, websites, ["website"], build_outputs, policy
    )


def look_up_contacts(run: Run, service: Service) -> DataFrame:
    """Look up each distinct website without a successful response; return the stored responses.

    Only rate-limit errors are retried within a run; other errors are retried in the next run.
    """
    planned = plan_requests(
        read_places(run.load(PLACE_PAGES)), run.load(CONTACT_RESPONSES)
    )
    uncached = planned.filter("NOT is_cached").select("website").distinct()
    fetch_contacts(
        run, service, anti_join(uncached, cached_contacts(run.store), "website")
    )
    responses = classify_responses(run.store.read(CONTACT_RESPONSES))
    return responses.select(
        "response_id", "website", "http_status", "outcome", "body_text"
    )
