"""Test the job that merges collected reviews into the site's review table."""

import unicodedata

import pytest
from placemill.plans.reviews.merge import review_merge_job
from tests.support.pages import code
from tests.support.rows import read_table


def folded(text):
    cleaned = " ".join((text or "").split()).replace('"', "").replace("'", "")
    base_chars = (
        c
        for c in unicodedata.normalize("NFKD", cleaned)
        if not unicodedata.combining(c)
    )
    return " ".join("".join(base_chars).split())


def test_rerun_overwrites_table_and_deduplicates_by_normalized_text(
    spark, make_data, out_dir
):
    for texts in (
        ["gone"],
        ['"Café"  au\tlait', None, " ", "Cafe au lait", "cafe au lait"],
    ):
        reviews = [{"code": code(1), "review": text} for text in texts]
        reviews.append({"code": code(2), "review": "of no brand"})
        data_dir = make_data(brands=[{"code": code(1)}], brand_reviews=reviews)
        merged = review_merge_job(spark, data_dir, out_dir, sources=["stored"])
    assert sorted(merged.select("review_pos", "content", "n_copies").collect()) == [
        (1, texts[0], 2),
        (2, texts[-1], 1),
    ]
    with pytest.raises(ValueError, match="blog"):
        review_merge_job(spark, data_dir, sources=["blog"])
