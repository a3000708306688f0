"""Accent removal and word tokenization.

Spark has no Unicode normalization, so that step runs in Arrow's native kernels. ASCII strings
are unaffected by normalization and are not sent to the UDF.
"""

import re
import sys
import unicodedata
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    when,
)

from placemill.functions.text import (
    Text,
    to_column,
    delete,
    extract_matches,
    replace,
    squeeze,
)


def unaccented(text: Text) -> Column:
    """Remove accents and tabs, then collapse and trim whitespace.

    Non-Latin scripts and emoji are preserved. Null becomes ''.
    """
    return squeeze(replace(coalesce(_strip_combining_marks(text), text, lit("")), "\t"))


def ascii_only(text: Text) -> Column:
    """Decompose the text and keep only ASCII, so 'é' becomes 'e'. Null becomes ''."""
    return coalesce(
        delete(_strip_combining_marks(text), r"[^\x00-\x7F]+"), text, lit("")
    )


def ascii_tokens(text: Text) -> Column:
    """Tokenize the ASCII-folded text into lowercase words and single punctuation marks."""
    return extract_matches(lower(ascii_only(text)), r"\w+|\S")


def ascii_words(text: Text) -> Column:
    """Return the ``ascii_tokens`` that consist of two or more letters."""
    return extract_matches(lower(ascii_only(text)), r"\b[a-z]{2,}\b")


@cache
def _combining_marks_pattern() -> str:
    """Build a regex matching runs of characters with a non-zero Unicode combining class."""
    marks = filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1)))
    return f"[{re.escape(''.join(marks))}]+"


def _strip_combining_marks(text: Text) -> Column:
    """Normalize to NFKD and remove combining marks. Return null for all-ASCII input."""
    pattern = _combining_marks_pattern()

    @arrow_udf("string")
    def remove_marks(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, form="NFKD"), pattern, ""
        )

    return remove_marks(when(octet_length(text) != length(text), to_column(text)))
