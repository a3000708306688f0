import hashlib
from collections import defaultdict

import pytest

from placemill.llm.exact import drop_exact_duplicates, exact_duplicates
from placemill.llm.queries import exact_copy_groups
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, documents
from tests.support.plans import NO_BROADCAST
from tests.support.rows import assert_same_rows, read_table


def reference_duplicate_groups(texts: dict, select_keep_id) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": select_keep_id(ids),
            "group_size": len(ids),
            "kept": doc_id == select_keep_id(ids),
            "text_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("hash_bits", [128, 4])
def test_groups_are_exact_even_if_hashes_collide(spark, configured, hash_bits):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(f"text {n % 40}" for n in range(100)),
        *["hot " * 500] * 200,
    ]
    texts += ["long " * 10**6 + suffix for suffix in "aab"]
    with configured(NO_BROADCAST):
        result = exact_duplicates(documents(spark, texts), hash_bits=hash_bits)
        expected = reference_duplicate_groups(
            {n: text or "" for n, text in enumerate(texts)}, min
        )
        assert_same_rows(result, expected)


def test_ignores_only_ascii_case_and_preserves_columns(spark):
    docs = documents(
        spark, ["Ab", "aB", "É", "é", None, ""], [(3, "é"), (None, "no id")]
    )
    deduped_df = drop_exact_duplicates(docs, keep="largest", ignore_ascii_case=True)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 2, 3, 5]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_sample_documents_match_reference(spark, sample_dir):
    texts = {
        doc["doc_id"]: ascii_lower(doc["text"])
        for doc in read_table(sample_dir, "documents")
    }
    assert_same_rows(
        exact_copy_groups(spark, sample_dir), reference_duplicate_groups(texts, max)
    )
