"""Parse positional JSON payloads as variant columns.

Missing paths and type mismatches both return null. By default, Spark would coerce a number or
array to a string, and the string "12" to a number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    instr,
    lit,
    nullifzero,
    schema_of_variant,
    startswith,
    substr,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from placemill import provider
from placemill.functions.text import Text, before

Json = Column | str

_END_SENTINEL = "end of document"


def parse_json(text: Text) -> Column:
    """Parse text as a variant. Return null unless the entire input is a single JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel, which must be parsed as the second element.
    """
    items = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    is_single_value = try_variant_get(items, "$[1]", "string") == _END_SENTINEL
    # Subexpression elimination skips conditional branches, so using items in one would parse twice.
    return get(array(value_at(items, "[0]")), when(is_single_value, 0))


def parse_object(text: Text, keys: list[str]) -> Column:
    """Parse the given keys into a variant. Return null unless the input is a single JSON object.

    Duplicate keys keep their last value, whereas ``parse_json`` would reject the input.
    """
    fields = ", ".join(f"`{key}` variant" for key in keys)
    items = from_json(
        concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]')),
        f"array<struct<{fields}, `{_END_SENTINEL}` boolean>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return to_variant_object(get(items, when(get(items, 1)[_END_SENTINEL], 0)))


def parse_guarded_json(text: Text) -> Column:
    """Strip the provider's anti-XSSI prefix, if present, then apply ``parse_json``."""
    prefix = provider.XSSI_PREFIX
    start = when(startswith(text, lit(prefix)), len(prefix) + 1).otherwise(1)
    return parse_json(substr(text, start))


def extract_page_state(html: Text) -> Column:
    """Extract the JSON state embedded in a page's script; null if missing or malformed."""
    start = nullifzero(instr(html, provider.STATE_START)) + len(provider.STATE_START)
    return parse_json(before(substr(html, start), provider.STATE_END))


def value_at(json: Json, path: str) -> Column:
    return try_variant_get(json, f"${path}", "variant")


def text_at(json: Json, path: str = "") -> Column:
    return _typed_value_at(json, path, "STRING", "string")


def integer_at(json: Json, path: str) -> Column:
    return _typed_value_at(json, path, "BIGINT", "bigint")


def number_at(json: Json, path: str) -> Column:
    is_number = schema_of_variant(value_at(json, path)).rlike(
        "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return when(is_number, try_variant_get(json, f"${path}", "double"))


def list_at(json: Json, path: str = "") -> Column:
    return try_variant_get(json, f"${path}", "array<variant>")


def texts_at(json: Json, path: str = "") -> Column:
    return transform(list_at(json, path), lambda item: text_at(item))


def _typed_value_at(json: Json, path: str, json_type: str, sql_type: str) -> Column:
    type_matches = schema_of_variant(value_at(json, path)) == json_type
    return when(type_matches, try_variant_get(json, f"${path}", sql_type))
