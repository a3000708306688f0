"""Parse numbers and flags from display text such as "4,5 of 5" or "Local Guide · 12 reviews"."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nullifzero, regexp_extract, rlike

from placemill.functions.text import (
    SPACE,
    Text,
    before,
    delete,
    extract_matches,
    empty_to_null,
    null_to_default,
    replace,
    trim,
    strip_icons,
)

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def parse_integer(text: Text) -> Column:
    """Parse text as a bigint. Return null if it is not an integer or overflows."""
    return regexp_extract(text, rf"\A{SPACE}*({_INTEGER}){SPACE}*\z", 1).try_cast(
        "bigint"
    )


def parse_decimal(text: Text) -> Column:
    """Parse a plain decimal number. A direct cast would also accept 'NaN', '1e3' and '7d'."""
    return regexp_extract(text, rf"\A{SPACE}*({_DECIMAL}){SPACE}*\z", 1).try_cast(
        "double"
    )


def first_word(text: Text) -> Column:
    return regexp_extract(text, f"[^{SPACE}]+", 0)


def parse_leading_count(label: Text) -> Column:
    """Parse the leading count from a label such as "1,204 photos"."""
    return parse_integer(replace(first_word(label), ","))


def parse_star_rating(label: Text) -> Column:
    """Parse the first number in the label, accepting a decimal point or comma."""
    number = regexp_extract(label, "[0-9]+(?:[.,][0-9]+)?", 0)
    return empty_to_null(replace(number, ",", ".")).cast("double")


def parse_reviewer_counts(status: Text) -> tuple[Column, Column]:
    """Parse the first two numbers in the status as review and photo counts. Zero becomes null."""
    numbers = extract_matches(delete(status, "[.,]"), "[0-9]+")
    n_reviews, n_photos = (
        nullifzero(get(numbers, i).try_cast("bigint")) for i in (0, 1)
    )
    return n_reviews, n_photos


def is_local_guide(status: Text) -> Column:
    return null_to_default(rlike(status, lit("(?i)local ")), False)


def split_phone(raw_phone: Text) -> tuple[Column, Column]:
    """The country code and the number of a phone shown like '+999 28-3829 1234'."""
    phone = strip_icons(raw_phone)
    country_code = replace(before(empty_to_null(phone), " "), "+")
    return country_code, trim(delete(phone, r"\A[^ ]+|[ -]"))
