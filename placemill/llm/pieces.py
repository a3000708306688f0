"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

A word starts as one symbol per character. Every adjacent pair of symbols that forms a piece is a
merge candidate. The highest-scoring candidate is merged (leftmost on ties), and the two new
adjacent pairs are considered as candidates. This repeats until no candidates remain.

The sentencepiece library loads the model and applies its normalisation rules. It is also the
reference implementation: every Arrow batch is validated against it, and a mismatch fails the task.
"""

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from placemill.llm.arrays import (
    strings_to_buffers,
    split_ranges_by_size,
    build_list_array,
    sizes_to_offsets,
    slice_batches,
    buffers_to_strings,
)
from placemill.llm.corpus import select_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

# The model represents a space with this character. This module uses a plain space throughout.
_SPACE_MARKER = "▁"

# Words up to this many characters use the vectorized merge; longer ones are merged one at a time.
_SHORT_WORD_LENGTH = 32
_BATCH_BYTES = 4 * 1024**2
_NO_MERGE = -np.inf


class LibraryMismatchError(RuntimeError):
    """Output differs from the sentencepiece library, so the model needs an unsupported feature."""


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    round_trip: bool = False,
    check_every: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    order_col: str | None = None,
) -> DataFrame:
    """Tokenize each input row into ``doc_id`` and ``ids``, without BOS or EOS tokens.

    No shuffle is needed unless the rows are sorted by an integer ``order_col``, which is then
    returned as ``position``.

    ``round_trip`` adds the decoded text as ``decoded``. In each batch, every ``check_every``-th
    text, starting with the first, is validated against the library; 1 validates all. The model file
    is read on the driver, by default from the directory in ``TOKENIZER_DIR``.

    Null text is treated as empty and yields no ids. Rows with a null or duplicate id are encoded
    normally, and empty input gives empty output. Other columns are ignored, whatever their names.
    """
    vocabulary = Vocabulary(model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BATCH_BYTES):
            ids = vocabulary.encode(batch["text"].to_pylist(), check_every)
            decoded = (
                {"decoded": vocabulary.decode(ids, check_every)} if round_trip else {}
            )
            position = {"position": batch["position"]} if order_col else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, **decoded, **position}
            )

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    if not order_col:
        return select_texts(docs, id_col, text_col).mapInArrow(encode_batches, schema)
    texts = docs.select(
        docs[id_col].cast("long"), docs[text_col], docs[order_col].cast("long")
    )
    sorted_texts = (
        texts.toDF("doc_id", "text", "position")
        .fillna({"text": ""})
        .orderBy("position")
    )
    return sorted_texts.mapInArrow(encode_batches, f"{schema}, position long")


def decode(
    encoded_docs: DataFrame,
    model_path: str | None = None,
    check_every: int = 64,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Decode each input row into ``doc_id`` and ``text``, validating as in ``encode``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids map to the unknown
    piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    vocabulary = Vocabulary(model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).to_numpy()
            for start, stop in split_ranges_by_size(sizes, _BATCH_BYTES // 4):
                texts = vocabulary.decode(batch["ids"][start:stop], check_every)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    ids = coalesce(encoded_docs[ids_col].try_cast("array<int>"), array())
    sequences = encoded_docs.select(
        encoded_docs[id_col].cast("long").alias("doc_id"), ids.alias("ids")
    )
    return sequences.mapInArrow(decode_batches, "doc_id long, text string")


class Vocabulary:
    """A model's pieces and merges, stored as fixed-size arrays and copied to every task.

    A *symbol* is a piece id or, for an out-of-vocabulary character, its code point plus ``size``.
    """

    def __init__(self, model_path: str | None = None):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self.library = processor = SentencePieceProcessor(model_file=str(path))
        self.size = processor.vocab_size()
        pieces = processor.id_to_piece(list(range(self.size)))
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{n:02X}>") for n in range(256)], "i4"
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError("The model has no byte fallback")

        surfaces = [piece.replace(_SPACE_MARKER, " ").encode() for piece in pieces]
        special = {
            piece_id: b""
            for piece_id in range(self.size)
            if processor.is_control(piece_id)
        }
        special[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        special |= {
            piece_id: bytes([n]) for n, piece_id in enumerate(self.byte_ids.tolist())
        }
        piece_to_id = {
            text.decode(): i for i, text in enumerate(surfaces) if i not in special
        }
        if any(" " in text.lstrip(" ") for text in piece_to_id):
            raise ValueError("The model has pieces that span several words")
        self.surfaces = pa.array(
            [special.get(i, text) for i, text in enumerate(surfaces)]
        )
        adds_prefix_space = processor.normalize("a").startswith(_SPACE_MARKER)
        self.has_added_blank = np.array(
            [adds_prefix_space and piece[0] == _SPACE_MARKER for piece in pieces]
        )

        char_ids = {
            ord(text): piece_id
            for text, piece_id in piece_to_id.items()
            if len(text) == 1
        }
        self.letters = pd.Index(char_ids)
        self.letter_ids = np.array(list(char_ids.values()))

        def to_symbol(text: str) -> int | None:
            return piece_to_id.get(
                text, self.size + ord(text) if len(text) == 1 else None
            )

        merges = {
            left << 32 | right: piece_id
            for text, piece_id in piece_to_id.items()
            for i in range(1, len(text))
            if (left := to_symbol(text[:i])) is not None
            and (right := to_symbol(text[i:])) is not None
        }
        # A missing pair gets index -1, which selects the sentinel entry at the end.
        self.pairs = pd.Index(merges)
        self.merged = np.array([*merges.values(), -1])
        self.scores = np.array(
            [*map(processor.get_score, merges.values()), _NO_MERGE], np.float32
        )

    def encode(self, texts: list[str], check_every: int) -> pa.ListArray:
        """Encode a batch. Pieces never span words, so each distinct word is encoded only once."""
        normalized = [
            self.library.normalize(text).replace(_SPACE_MARKER, " ") for text in texts
        ]
        data, offsets = strings_to_buffers(pa.array(normalized, pa.string()))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(buffers_to_strings(data, boundaries))
        ids_by_word = self._encode_words(words.dictionary.cast(pa.string())).take(
            words.indices
        )
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(boundaries, offsets)),
            ids_by_word.values,
        )
        expected = self.library.encode(texts[::check_every], num_threads=1)
        for row, expected_ids in zip(range(0, len(texts), check_every), expected):
            if not np.array_equal(ids[row].values, expected_ids):
                raise LibraryMismatchError(
                    f"Other ids for the text {texts[row][:80]!r}"
                )
        return ids

    def decode(self, ids: pa.ListArray, check_every: int) -> pa.StringArray:
        bounds = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        piece_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_ids = np.where(
            (piece_ids >= 0) & (piece_ids < self.size), piece_ids, self.library.unk_id()
        )
        data, offsets = strings_to_buffers(self.surfaces.take(piece_ids))
        control_indices = np.flatnonzero(offsets[1:] == offsets[:-1])
        control_bounds = np.searchsorted(control_indices, bounds).tolist()
        texts, data = [], data.tobytes()
        for row, (start, end) in enumerate(
            zip(bounds[:-1].tolist(), bounds[1:].tolist())
        ):
            # Control pieces decode to nothing, but a UTF-8 sequence must not span one.
            splits = offsets[
                [
                    start,
                    *control_indices[control_bounds[row] : control_bounds[row + 1]],
                    end,
                ]
            ]
            text = "".join(_decode_utf8(data[a:b]) for a, b in zip(splits, splits[1:]))
            if (
                text
                and self.has_added_blank[
                    piece_ids[offsets.searchsorted(splits[0], "right") - 1]
                ]
            ):
                text = text[1:]
            if row % check_every == 0 and start < end:
                if text != self.library.decode(piece_ids[start:end].tolist()):
                    raise LibraryMismatchError(f"Another text than {text[:80]!r}")
            texts.append(text)
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        lengths = pc.utf8_length(words).to_numpy()
        starts = sizes_to_offsets(lengths)
        code_points = np.frombuffer(
            strings_to_buffers(words)[0].tobytes().decode().encode("utf-32-le"),
            np.int32,
        )
        char_indices = self.letters.get_indexer(code_points.astype(np.int64))
        symbols = np.where(
            char_indices >= 0, self.letter_ids[char_indices], self.size + code_points
        )

        long_words = (
            (np.array([i]), self._merge_alone(symbols[starts[i] : starts[i + 1]]))
            for i in np.flatnonzero(lengths > _SHORT_WORD_LENGTH)
        )
        merged_groups = [*self._merge_together(symbols, starts, lengths), *long_words]
        order = np.argsort(
            np.concatenate([word_indices for word_indices, _ in merged_groups])
        )
        sizes = np.concatenate([np.full(*rows.shape) for _, rows in merged_groups])
        symbols = np.concatenate([rows.ravel() for _, rows in merged_groups])
        return self._fall_back_to_bytes(symbols, sizes).take(order)

    def _merge_together(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and merged symbols of the short words, one matrix per symbol count.

        Each row of ``candidates`` holds one word's merge candidates. Each iteration merges the best
        pair in every row; the next appends the words whose initial length equals the new width.
        """
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, _SHORT_WORD_LENGTH), int)
        candidates = np.empty((0, _SHORT_WORD_LENGTH - 1), int)
        for width in range(_SHORT_WORD_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_rows = symbols[starts[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate([rows, new_rows])
            candidates = np.concatenate(
                [candidates, self._find(new_rows[:, :-1], new_rows[:, 1:])]
            )
            can_merge = (candidates >= 0).any(axis=1)
            yield word_indices[~can_merge], rows[~can_merge]
            if width == 1:
                return
            word_indices = word_indices[can_merge]
            rows = rows[can_merge]
            candidates = candidates[can_merge]
            row_indices = np.arange(len(word_indices))
            best = self.scores[candidates].argmax(axis=1)
            is_before = np.arange(width - 1) < best[:, None]
            rows = np.where(is_before, rows[:, :-1], rows[:, 1:])
            rows[row_indices, best] = self.merged[candidates[row_indices, best]]
            candidates = np.where(
                is_before[:, :-1], candidates[:, :-1], candidates[:, 1:]
            )
            for changed in (best - 1, best):
                row = np.flatnonzero((changed >= 0) & (changed < width - 2))
                col = changed[row]
                candidates[row, col] = self._find(rows[row, col], rows[row, col + 1])

    def _merge_alone(self, word: np.ndarray) -> np.ndarray:
        """Merge a long word into one row of symbols, using a candidate heap over a linked list."""
        symbols, end = word.tolist(), len(word)
        next_index = list(range(1, end + 1))
        prev_index = list(range(-1, end))
        candidates = []

        def push_candidate(left: int) -> None:
            if left >= 0 and next_index[left] < end:
                if (
                    pair := symbols[left] << 32 | symbols[next_index[left]]
                ) in self.pairs:
                    pair_index = self.pairs.get_loc(pair)
                    entry = (
                        -self.scores.item(pair_index),
                        left,
                        pair,
                        self.merged.item(pair_index),
                    )
                    heapq.heappush(candidates, entry)

        for left in range(end):
            push_candidate(left)
        while candidates:
            _, left, pair, piece_id = heapq.heappop(candidates)
            right = next_index[left]
            if right < end and symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = piece_id, -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left])
                push_candidate(left)
        return np.array([[symbol for symbol in symbols if symbol >= 0]])

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer((left << 32 | right).ravel()).reshape(left.shape)

    def _fall_back_to_bytes(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> pa.ListArray:
        """Convert symbols to id lists, encoding out-of-vocabulary characters as UTF-8 bytes."""
        is_unknown = symbols >= self.size
        utf8_chars = [
            chr(code_point).encode()
            for code_point in (symbols[is_unknown] - self.size).tolist()
        ]
        n_ids = np.ones(len(symbols), np.int64)
        n_ids[is_unknown] = [len(character) for character in utf8_chars]
        ids = np.repeat(symbols.astype(np.int32), n_ids)
        ids[np.repeat(is_unknown, n_ids)] = self.byte_ids[
            np.frombuffer(b"".join(utf8_chars), "u1")
        ]
        return build_list_array(
            ids, np.diff(sizes_to_offsets(n_ids)[sizes_to_offsets(sizes)])
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
