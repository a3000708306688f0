"""Clean brand names before and after machine translation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_join, coalesce, lit, rlike

from placemill.functions.text import (
    SPACE,
    Text,
    collapse_whitespace,
    delete,
    extract_matches,
    replace,
)

# Symbols removed from names, in order: trademark and degree signs and stars; the anchor and sun
# emoji; ordinal indicators and the main emoji blocks.
DECORATIVE_SYMBOL_PATTERNS = (
    r"[®°™★☆⭐✨]",
    r"[⚓☀]\ufe0f",
    r"[ºª\x{1F300}-\x{1F64F}\x{1F680}-\x{1F77F}\x{1F900}-\x{1F9FF}]",
)

# Symbols and caseless letters. Covers Chinese, Japanese, Thai and Arabic, but not Cyrillic.
_NON_LATIN = r"\p{So}\p{Lo}"


def without_decorations(name: Text) -> Column:
    """Remove decorative emoji and symbols from a name."""
    name = replace(name, "№", "No")
    for pattern in DECORATIVE_SYMBOL_PATTERNS:
        name = delete(name, pattern)
    return collapse_whitespace(name)


def has_non_latin(name: Text) -> Column:
    return coalesce(rlike(name, lit(f"[{_NON_LATIN}]")), lit(False))


def without_non_latin_run(name: Text) -> Column:
    """Remove non-Latin characters if they are all contiguous, as in an untranslated fragment."""
    return collapse_whitespace(F.replace(name, delete(name, f"[^{_NON_LATIN}]+")))


def without_repeated_words(name: Text) -> Column:
    """Remove parentheses and deduplicate words case-sensitively, keeping the first occurrence."""
    return array_join(
        array_distinct(extract_matches(delete(name, "[()]"), f"[^{SPACE}]+")), " "
    )
