import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from placemill.llm.arrays import sizes_to_offsets
from placemill.llm.pre_tokens import DEFAULT_TOKENIZER, load_rules, pre_tokenize
from placemill.llm.queries import document_token_counts
from placemill.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support.rows import assert_same_rows, read_table

TOKENIZER_FILES = [DEFAULT_TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"   \t\n\r\x1c\x85\xa0 　▁́\0İΣςé梦😀.,<7",
    *["the", " the", "Cat", "'s", "'RE"],
    *["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</s>"],
]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name):
    if name.endswith(".model"):
        tokenizer = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(tokenizer.encode(text or ""))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def reference_token_counts(rows, name):
    reference_counter = make_reference_counter(name)
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": reference_counter(text),
        }
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pre_token_piece_counts_sum_to_reference_count(name):
    rules = load_rules(tokenizer_path(name))
    reference_counter = make_reference_counter(name)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_counts_match(texts):
        pre_tokens, indices, sizes = pre_tokenize(pa.array(texts), rules)
        assert len(set(pre_tokens.to_pylist())) == len(pre_tokens)
        n_pieces = np.array(rules.count_pieces(pre_tokens.to_pylist()), int)[indices]
        assert np.diff(
            sizes_to_offsets(n_pieces)[sizes_to_offsets(sizes)]
        ).tolist() == list(map(reference_counter, texts))

    assert_counts_match()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_long_and_duplicate_texts_across_blocks(spark, name):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        "ab" * 20_000,
        *["the same text"] * 300,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(100)]
    extra_rows = [(None, "no id"), (4, "one"), (4, "another")]
    counts_df = count_tokens(
        documents(spark, texts, extra_rows), tokenizer_path(name), block_bytes=500
    )
    assert_same_rows(
        counts_df, reference_token_counts([*enumerate(texts), *extra_rows], name)
    )


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    expected = reference_token_counts(enumerate(texts), DEFAULT_TOKENIZER)
    assert_same_rows(count_tokens(documents(spark, texts)), expected)


def test_rejects_tokenizer_that_merges_across_word_boundaries(spark, tmp_path):
    # Synthetic vocabulary in which "a b" is a single token.
    vocabulary = {piece: n for n, piece in enumerate(["a", " ", "b", "a ", "a b"])}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "b")])).save(
        str(tmp_path / "wide.json")
    )
    with pytest.raises(Exception, match="add up"):
        count_tokens(documents(spark, ["a b"]), tmp_path / "wide.json")


def test_sample_token_counts_match_reference(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    expected = reference_token_counts(rows, DEFAULT_TOKENIZER)
    expected = [row | {"over_limit": row["n_tokens"] > 2048} for row in expected]
    assert {row["over_limit"] for row in expected} == {False, True}
    assert_same_rows(document_token_counts(spark, sample_dir), expected)
