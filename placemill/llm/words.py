"""Tokenize texts once into compact, dictionary-encoded blocks that are cheap to re-read."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from placemill.llm.arrays import build_list_array, sizes_to_offsets, slice_batches
from placemill.llm.corpus import stored

# Bytes of text per block. Tasks process one block at a time, which bounds their memory usage.
BLOCK_BYTES = 4 * 1024**2

_BLOCK_SCHEMA = (
    "doc_ids array<long>, sizes array<long>, words binary, hashes binary, n_words long"
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded, ASCII-lowercased words of consecutive texts.

    ``numbers`` holds one index per token into ``hashes``, which holds the 64-bit hash of each
    distinct word. ``sizes`` holds the token count of each text.
    """

    numbers: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and return the flattened lowercase words and per-text counts."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    sizes = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces an empty token.
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        sizes -= np.diff(sizes_to_offsets(is_empty)[sizes_to_offsets(sizes)])
        words = words.filter(~is_empty)
    return pc.dictionary_encode(words), sizes


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def tokenize_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, TokenizedTexts]]:
    """Split batches of ``doc_id`` and ``text`` into blocks and yield their IDs and tokens."""
    for batch in slice_batches(batches, "text", BLOCK_BYTES):
        words, sizes = split_words(batch["text"])
        yield batch["doc_id"], TokenizedTexts(
            words.indices.to_numpy(), hash_strings(words.dictionary), sizes
        )


def word_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize ``doc_id``/``text`` rows and store one row per ``block``, without a shuffle."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens in tokenize_blocks(batches):
            # Split the indices into byte planes: the near-constant high bytes compress best together.
            byte_planes = tokens.numbers.view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.record_batch(
                {
                    "doc_ids": build_list_array(doc_ids, [len(doc_ids)]),
                    "sizes": build_list_array(tokens.sizes, [len(doc_ids)]),
                    "words": [zstandard.compress(byte_planes, 1)],
                    "hashes": [tokens.hashes.tobytes()],
                    "n_words": [len(tokens.numbers)],
                }
            )

    blocks = texts.mapInArrow(encode_blocks, _BLOCK_SCHEMA)
    return stored(
        blocks.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )


def read_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[int, pa.Array, TokenizedTexts]]:
    """Decode each row of ``word_blocks`` and yield its block ID, document IDs and tokens."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            byte_planes = np.frombuffer(
                zstandard.decompress(batch["words"][row_idx].as_py()), np.uint8
            )
            tokens = TokenizedTexts(
                byte_planes.reshape(4, -1).T.ravel().view(np.int32),
                np.frombuffer(batch["hashes"][row_idx].as_py(), np.uint64),
                batch["sizes"][row_idx].values.to_numpy(),
            )
            yield batch["block"][row_idx].as_py(), batch["doc_ids"][
                row_idx
            ].values, tokens
