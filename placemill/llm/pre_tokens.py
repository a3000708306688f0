"""The two stages of tokenization: splitting text into pre-tokens, and counting the pieces of each.

Pieces never span pre-tokens, so a text's token count is the sum over its pre-tokens. The libraries'
own pre-tokenization is slow, so it runs only once per distinct *chunk* in a block of texts. A chunk
starts at a single space between two non-whitespace characters.
"""

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from placemill.llm.arrays import (
    strings_to_buffers,
    build_list_array,
    sizes_to_offsets,
    ranges,
    buffers_to_strings,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Placeholder for a special token in the text; counts as one token. No other pre-token is empty.
_SPECIAL = ""

# Bytes that may end or start a whitespace character or SentencePiece's space marker.
_WHITESPACE_END_BYTES = [*range(0x21), 0x81]
_WHITESPACE_START_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class JsonRules:
    """Wraps a Hugging Face tokenizer file, without truncating, padding or adding special tokens."""

    text_prefix = ""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        added_tokens = self.library.get_added_tokens_decoder().values()
        for token in added_tokens:
            has_match_flags = token.lstrip or token.rstrip or token.single_word
            if (
                has_match_flags
                or " " in token.content
                or token.normalized
                and self.library.normalizer
            ):
                raise ValueError(
                    f"The added token {token.content!r} is no plain string"
                )
        self.specials = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )

    def split(self, chunks: list[str]) -> list[list[str]]:
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str
        split_text = (
            pre_tokenizer.pre_tokenize_str
            if pre_tokenizer
            else lambda text: [(text, None)]
        )
        split_on_specials = re.compile(
            "|".join(map(re.escape, self.specials)) or "(?!)"
        ).split

        def split_chunk(chunk: str) -> list[str]:
            parts = split_on_specials(chunk)
            pre_tokens = [
                word
                for part in parts
                for word, _ in split_text(normalize(part))
                if word
            ]
            return pre_tokens + [_SPECIAL] * (len(parts) - 1)

        return list(map(split_chunk, chunks))

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        tokenize = self.library.model.tokenize
        return [1 if word == _SPECIAL else len(tokenize(word)) for word in pre_tokens]

    def count_whole(self, text: str) -> int:
        return len(self.library.encode(text, add_special_tokens=False))


class SentencePieceRules:
    """Wraps a SentencePiece model. Text is prefixed with a space, and each chunk is a pre-token."""

    text_prefix, specials = " ", ()

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)

    def split(self, chunks: list[str]) -> list[list[str]]:
        return [[chunk.removeprefix(" ")] for chunk in chunks]

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, self.library.encode(pre_tokens, num_threads=1)))

    def count_whole(self, text: str) -> int:
        return len(self.library.encode(text))


Rules = JsonRules | SentencePieceRules


def load_rules(path: str | None = None) -> Rules:
    """Load a .json or .model tokenizer, by default from the directory in ``TOKENIZER_DIR``."""
    path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if not path.endswith((".json", ".model")):
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return JsonRules(path) if path.endswith(".json") else SentencePieceRules(path)


def pre_tokenize(
    texts: pa.Array, rules: Rules
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, each occurrence's index into them, and the count per text."""
    chunks, chunk_offsets = _split_into_chunks(texts, rules)
    split_chunks = _split_distinct(chunks.dictionary.cast(pa.string()), rules)
    pre_tokens = pc.dictionary_encode(split_chunks.flatten())
    bounds = split_chunks.offsets.to_numpy()
    chunk_indices = chunks.indices.to_numpy()
    sizes = np.diff(bounds)[chunk_indices]
    indices = pre_tokens.indices.to_numpy()[ranges(bounds[chunk_indices], sizes)]
    return (
        pre_tokens.dictionary,
        indices,
        np.diff(sizes_to_offsets(sizes)[chunk_offsets]),
    )


def _split_into_chunks(
    texts: pa.Array, rules: Rules
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the chunks of all texts as a flat array, and each text's offset into it."""
    if rules.text_prefix:
        texts = pc.binary_replace_slice(texts, 0, 0, rules.text_prefix)
    data, offsets = strings_to_buffers(texts)
    unsafe_bytes = [
        *_WHITESPACE_START_BYTES,
        *(special.encode()[0] for special in rules.specials),
    ]
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    is_single_space = ~np.isin(data[spaces - 1], _WHITESPACE_END_BYTES) & ~np.isin(
        data[spaces + 1], unsafe_bytes
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[is_single_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pc.dictionary_encode(
        buffers_to_strings(data, boundaries)
    ), boundaries.searchsorted(offsets)


def _split_distinct(chunks: pa.Array, rules: Rules) -> pa.ListArray:
    """Split distinct chunks into pre-tokens.

    Most chunks are a space followed by lowercase letters. A single probe determines whether these
    can take a vectorized fast path.
    """
    (probe_tokens,) = rules.split([" " + string.ascii_lowercase])
    if len(probe_tokens) != 1 or not probe_tokens[0].endswith(string.ascii_lowercase):
        return pa.array(rules.split(chunks.to_pylist()), pa.list_(pa.string()))
    is_simple = pc.match_substring_regex(chunks, r"\A [a-z]+\z").to_numpy(
        zero_copy_only=False
    )
    prefix = probe_tokens[0].removesuffix(string.ascii_lowercase)
    simple_tokens = pc.binary_replace_slice(chunks.filter(is_simple), 0, 1, prefix)
    other_tokens = rules.split(
        chunks.filter(~is_simple).to_numpy(zero_copy_only=False).tolist()
    )
    parts = [
        build_list_array(simple_tokens, np.ones(len(simple_tokens), int)),
        pa.array(other_tokens, pa.list_(pa.string())),
    ]
    order = (
        np.where(
            is_simple, is_simple.cumsum(), len(simple_tokens) + (~is_simple).cumsum()
        )
        - 1
    )
    return pa.concat_arrays(parts).take(order)
