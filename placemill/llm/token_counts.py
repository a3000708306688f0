"""Compute exact token counts without encoding the full texts.

1. Store each block of texts as its distinct pre-tokens and their frequencies in each text.
2. Count the subword pieces of each distinct pre-token once for the whole corpus.
3. Join those counts back to the blocks and compute a frequency-weighted sum per text.

The join has one row per block and pre-token, which limits skew: even the most frequent word
contributes at most one row per block. Token IDs are never stored, and only the tokenizer is
broadcast.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
)

from placemill.llm.arrays import (
    compress_integers,
    decompress_integers,
    build_list_array,
    sizes_to_offsets,
    parent_indices,
    run_starts,
    slice_batches,
)
from placemill.llm.corpus import select_texts, stored
from placemill.llm.pieces import LibraryMismatchError
from placemill.llm.pre_tokens import Rules, load_rules, pre_tokenize

# Bytes of text per block. Larger blocks store fewer duplicate pre-tokens but need more memory.
BLOCK_BYTES = 8 * 1024**2

# Number of characters per block that are also encoded directly, to detect incompatible tokenizers.
_PROBE_CHARS = 4096

_BLOCK_SCHEMA = """doc_ids array<long>, n_bytes array<long>, n_entries array<long>, steps binary,
    frequencies binary, pre_tokens array<string>"""

Batches = Iterator[pa.RecordBatch]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for each input row.

    Counts match the tokenizer library's count for the full text, excluding BOS and EOS tokens.
    Special token strings within a text follow the library's default behavior. The job fails if the
    tokenizer produces pieces that cross word boundaries.

    Null text is treated as empty and has zero tokens. Rows with null or duplicate IDs are counted
    normally, and empty input produces empty output. Other columns are ignored, regardless of their
    names.
    """
    # Workers cache broadcast values across tasks, so each builds the tokenizer only once.
    rules = docs.sparkSession.sparkContext.broadcast(load_rules(tokenizer_path))
    texts = select_texts(docs, id_col, text_col)
    blocks = texts.mapInArrow(
        partial(_count_pre_tokens, rules, block_bytes), _BLOCK_SCHEMA
    )
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    blocks = stored(blocks, "pre-tokens", "zstd")
    entries = blocks.select(
        "block", posexplode("pre_tokens").alias("number", "pre_token")
    )

    @arrow_udf("int")
    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return pa.array(rules.value.count_pieces(pre_tokens.to_pylist()), pa.int32())

    vocabulary = entries.select("pre_token").distinct()
    piece_counts = stored(
        vocabulary.withColumn("n_pieces", count_pieces("pre_token")),
        "piece-counts",
        "zstd",
    )
    # Avoid broadcasting: both sides of both joins grow with the corpus.
    joined = entries.join(piece_counts.hint("shuffle_hash"), "pre_token")
    packed_entry = shiftleft(col("number").cast("long"), 32) + col("n_pieces")
    by_block = joined.select("block", packed_entry.alias("numbered")).groupBy("block")
    by_block = stored(
        by_block.agg(collect_list("numbered").alias("pieces")), "block-pieces"
    )
    blocks_with_counts = blocks.drop("pre_tokens").join(
        by_block.hint("merge"), "block", "left"
    )
    return blocks_with_counts.mapInArrow(
        _sum_tokens_by_doc, "doc_id long, n_bytes long, n_tokens long"
    )


def _count_pre_tokens(rules: Broadcast, block_bytes: int, batches: Batches) -> Batches:
    """Yield a sparse text-by-pre-token frequency matrix per block, with delta-encoded indices."""
    for batch in slice_batches(batches, "text", block_bytes):
        _validate_token_count(rules.value, batch["text"][0].as_py()[:_PROBE_CHARS])
        pre_tokens, pre_token_ids, sizes = pre_tokenize(batch["text"], rules.value)
        flat_indices = np.sort(parent_indices(sizes) * len(pre_tokens) + pre_token_ids)
        starts = run_starts(flat_indices)
        doc_columns = {
            "doc_ids": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_entries": np.diff(starts.searchsorted(sizes_to_offsets(sizes))),
        }
        yield pa.record_batch(
            {
                **{
                    name: build_list_array(values, [len(sizes)])
                    for name, values in doc_columns.items()
                },
                "steps": [compress_integers(np.diff(flat_indices[starts], prepend=0))],
                "frequencies": [
                    compress_integers(np.diff(starts, append=len(flat_indices)))
                ],
                "pre_tokens": build_list_array(pre_tokens, [len(pre_tokens)]),
            }
        )


def _sum_tokens_by_doc(batches: Batches) -> Batches:
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch[name][row] for name in batch.schema.names}
            n_tokens = np.zeros(len(block["doc_ids"]), np.int64)
            if block["pieces"].is_valid:
                n_pieces = np.sort(block["pieces"].values.to_numpy()) & 0xFFFFFFFF
                pre_token_ids = decompress_integers(
                    block["steps"].as_py()
                ).cumsum() % len(n_pieces)
                prefix_sums = sizes_to_offsets(
                    n_pieces[pre_token_ids]
                    * decompress_integers(block["frequencies"].as_py())
                )
                n_tokens = np.diff(
                    prefix_sums[sizes_to_offsets(block["n_entries"].values.to_numpy())]
                )
            columns = [block["doc_ids"].values, block["n_bytes"].values, n_tokens]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])


def _validate_token_count(rules: Rules, text: str) -> None:
    pre_tokens, pre_token_ids, _ = pre_tokenize(pa.array([text]), rules)
    n_pieces = np.array(rules.count_pieces(pre_tokens.to_pylist()))
    if n_pieces[pre_token_ids].sum() != rules.count_whole(text):
        raise LibraryMismatchError(
            "The tokenizer's counts don't add up over its pre-tokens"
        )
