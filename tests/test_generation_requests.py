"""Test the requests sent to the LLM, using a fake model with synthetic responses."""

import json

from placemill.plans.run import Run
from placemill.services.calls import Service
from placemill.services.generation import generate_until_accepted
from placemill.sources.tables import LLM_RESPONSES
from tests.support.odd_tables import taxonomy
from tests.support.pages import code


def test_prompts_are_prepared_once_across_slices_without_duplicate_reviews(
    spark, make_data
):
    prepare_calls = []

    class SpyService(Service):
        def prepare(self, requests_df):
            prepare_calls.append(requests_df)
            return requests_df

    def echo_request(request):
        return 200, json.dumps(
            {"choices": [{"message": {"content": json.dumps(request)}}]}
        )

    reviews = [{"code": code(i), "review": "Warm soup"} for i in (1, 2, 3)]
    run = Run(spark, make_data(brand_reviews=reviews, taxonomy=taxonomy()))
    generate_until_accepted(
        run, SpyService(echo_request, 10_000, workers=2, slice_rows=2), "overview", 1
    )
    responses = run.store.read(LLM_RESPONSES).collect()
    assert [response.answer_text.count("Warm soup") for response in responses] == [
        1,
        1,
        1,
    ]
    assert len({response.response_id for response in responses}) == 3
    assert (len(prepare_calls), len(run.store.labels())) == (1, 2)
