import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.llm import pieces
from placemill.llm.queries import piece_round_trip
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, table
from tests.support.rows import read_table

FRAGMENTS = st.sampled_from(
    [" ", "   ", "▁", "\n", "the", "in", "e", "<s>", "<0x41>", "==", "1"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=60).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary()


@settings(max_examples=200, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_sentencepiece(vocabulary, texts):
    assert vocabulary.encode(texts, 1000).to_pylist() == vocabulary.library.encode(
        texts
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 270) | st.sampled_from([1, 28705, 229, 153, 132, 31999])
        )
    )
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(vocabulary, id_lists):
    decoded = vocabulary.decode(
        pa.array(id_lists, pa.list_(pa.int32())), 1000
    ).to_pylist()
    assert decoded == [
        vocabulary.library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_encode_raises_on_sentencepiece_mismatch():
    corrupted_vocabulary = pieces.Vocabulary()
    corrupted_vocabulary.scores[:-1] *= -1
    with pytest.raises(pieces.LibraryMismatchError):
        corrupted_vocabulary.encode(["unquestionably misrepresented thoroughfares"], 1)


def test_round_trip_handles_edge_cases(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, " " * 1000, "ab" * 20_000, "long text " * 500_000]
    encoded_df = pieces.encode(
        documents(spark, texts, [(None, "no id"), (4, "one")]), check_every=1
    )
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    decoded = [tuple(row) for row in pieces.decode(encoded_df).collect()]
    assert sorted(decoded, key=str) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=str
    )


def test_decode_handles_null_and_out_of_range_ids(spark):
    df = table(
        spark,
        [(0, None), (1, [None]), (2, [-5, 10**12])],
        "doc_id long, ids array<long>",
    )
    assert [row.text for row in sorted(pieces.decode(df).collect())] == [
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
    ]


def test_empty_input_returns_no_rows(spark):
    assert pieces.decode(pieces.encode(documents(spark, []))).count() == 0


def test_sample_round_trip_matches_sentencepiece(spark, sample_dir, vocabulary):
    result = index_by_id(piece_round_trip(spark, sample_dir))
    for doc in read_table(sample_dir, "documents"):
        ids = vocabulary.library.encode(doc["text"])
        texts = ",".join(map(str, ids)), vocabulary.library.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(result[doc["doc_id"]].values())[1:] == [len(ids), *digests]
