"""String column functions. Whitespace follows the Unicode definition, including no-break spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substring_index,
    when,
)

Text = Column | str

# Characters with the Unicode White_Space property, as a literal string and as a regex class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def to_column(value: Text) -> Column:
    return col(value) if isinstance(value, str) else value


def trim(text: Text) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Text) -> Column:
    """Replace each whitespace character with a space."""
    # Fast path: most values are printable ASCII, and checking that is 10x faster than searching.
    is_printable = rlike(text, lit(r"\A[ -~]*\z"))
    replaced = regexp_replace(text, f"[{SPACE}&&[^ ]]", " ")
    return when(is_printable, to_column(text)).otherwise(replaced)


def squeeze(text: Text) -> Column:
    """Replace each run of whitespace with a single space, then trim."""
    return F.trim(regexp_replace(normalize_whitespace(text), "  +", " "))


def collapse_whitespace(text: Text) -> Column:
    """Replace each run of two or more whitespace characters with a single space, then trim."""
    return trim(regexp_replace(text, SPACE + "{2,}", " "))


def replace(text: Text, old: str, new: str = "") -> Column:
    return F.replace(text, lit(old), lit(new))


def delete(text: Text, pattern: str) -> Column:
    return regexp_replace(text, pattern, "")


def replace_newlines(text: Text) -> Column:
    """Replace each line feed with a space."""
    return replace(text, "\n", " ")


def before(text: Text, delimiter: str) -> Column:
    """Return the substring before the first ``delimiter``, or the whole text if there is none."""
    return substring_index(text, delimiter, 1)


def extract_matches(text: Text, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def extract_first_match(text: Text, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or null if none (``regexp_extract`` returns '')."""
    return get(extract_matches(text, pattern, group), 0)


def null_to_default(value: Text, default: object) -> Column:
    return coalesce(value, lit(default))


def null_to_empty(text: Text) -> Column:
    return null_to_default(text, "")


def empty_to_null(text: Text) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def word_count(text: Text) -> Column:
    """Count the tokens delimited by single spaces, including empty tokens."""
    return (octet_length(text) - octet_length(replace(text, " ")) + 1).cast("bigint")


def plain_text(text: Text) -> Column:
    """Replace each whitespace character with a space, remove straight quotes, and trim."""
    return F.trim(replace(replace(normalize_whitespace(text), "'"), '"'))


def strip_icons(text: Text) -> Column:
    """Remove line feeds and the private-use characters that icon fonts leave in page text."""
    return delete(text, r"[\ue000-\uf8ff\n]")
