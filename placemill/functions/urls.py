"""Column functions for parsing and building the map provider's URLs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from placemill import provider
from placemill.functions.text import (
    Text,
    before,
    delete,
    extract_first_match,
    empty_to_null,
    null_to_default,
    null_to_empty,
    replace,
)

_DEGREES = r"(-?[0-9]+\.[0-9]+)"
# In a map URL, the place's coordinates follow 3d and 4d, and the viewport centre follows @.
_COORDINATE_PATTERNS = (f"(?s)3d{_DEGREES}.*?4d{_DEGREES}", f"@{_DEGREES},{_DEGREES}")

# Captures the authority and path of any string. Spark's parse_url fails on spaces or bad escapes.
_URL_PARTS = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://([^/?#]*))?([^?#]*)"


def host(url: Text) -> Column:
    return regexp_extract(url, _URL_PARTS, 1)


def path(url: Text) -> Column:
    return regexp_extract(url, _URL_PARTS, 2)


def encode(text: Text) -> Column:
    """Form-encode text, leaving only letters, digits and ``_.-~`` unchanged."""
    return replace(replace(url_encode(text), "*", "%2A"), "%7E", "~")


def decode(text: Text) -> Column:
    """Decode form-encoded text. Malformed escapes are kept; each invalid byte becomes U+FFFD."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM would treat the three bytes of an encoded surrogate as a single invalid byte.
    return try_url_decode(regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def extract_coordinates(map_url: Text) -> tuple[Column, Column]:
    """Extract the latitude and longitude strings from the URL, or '' if they are missing."""
    latitude, longitude = (
        coalesce(
            *(
                extract_first_match(map_url, pattern, group)
                for pattern in _COORDINATE_PATTERNS
            ),
            lit(""),
        )
        for group in (1, 2)
    )
    return latitude, longitude


def feature_id(map_url: Text) -> Column:
    """Extract the provider's ID for a place's review feed."""
    return extract_first_match(map_url, "0[xX][0-9a-fA-F]+:0[xX][0-9a-fA-F]+", 0)


def extract_question_key(map_url: Text) -> Column:
    """Extract the provider's ID for a place's questions."""
    return extract_first_match(map_url, "!1s([^!]*)!")


def place_name(map_url: Text) -> Column:
    return decode(extract_first_match(map_url, "place/([^/]*)/"))


def extract_language(url: Text) -> Column:
    return null_to_default(extract_first_match(url, "[?&]hl=([^&]+)"), "en")


def is_place_url(map_url: Text) -> Column:
    """Check whether the URL contains place data. False for null and for the bare home page."""
    return null_to_default(contains(map_url, lit("data=!")), False)


def unwrap_redirect(link: Text) -> Column:
    """Strip the provider's redirect prefix and tracking parameters from an outbound link."""
    return delete(before(link, "&opi"), r"\A/url\?q=")


def site_name(link: Text) -> Column:
    """Return the last two labels of the link's host, or '' if no '/' follows the host."""
    return substring_index(regexp_extract(link, "//([^/]*)/", 1), ".", -2)


def extract_embed_source(snippet: Text) -> Column:
    return extract_first_match(snippet, 'src="([^"]+)"')


def full_size_image_url(url: Text) -> Column:
    """Rewrite a gallery image URL to request the original size."""
    return regexp_replace(url, "(?s)=.*", "=s0")


def high_resolution_photo_url(url: Text) -> Column:
    """Request a provider-hosted review photo at 1024 px. Other URLs are kept; '' becomes null."""
    photo_id = before(substring_index(path(url), "/", -1), "=")
    high_res_url = concat(lit(provider.PHOTO_URL), photo_id, lit("=s1024"))
    return when(host(url).contains(provider.PHOTO_HOST), high_res_url).otherwise(
        empty_to_null(url)
    )


def contributor_url(reviewer_url: Text) -> Column:
    """Build the URL of the page that lists all of a reviewer's reviews."""
    profile_url = extract_first_match(
        reviewer_url, re.escape(provider.CONTRIBUTOR_URL) + "[0-9]+", 0
    )
    return concat(profile_url, lit("/reviews?entry=ttu"))


def question_url(key: Text) -> Column:
    return concat(lit(provider.QUESTION_URL), key)


def reviews_url(link: Text, place_id: Text, country_code: Text) -> Column:
    """Build the URL of a place's reviews. The provider accepts 'None' for missing values."""
    name = extract_first_match(link, "maps/place/([^/]+)")
    place_id, name, country_code = (
        null_to_default(part, "None") for part in (place_id, name, country_code)
    )
    return format_string(
        provider.REVIEWS_URL, place_id, name, extract_language(link), country_code
    )


def search_url(query: Text, lang: Text, geo_coordinates: Text, zoom: Text) -> Column:
    """Build a search URL, omitting null options. The zoom is ignored without coordinates."""
    zoom_part = null_to_empty(concat(lit(","), zoom, lit("z")))
    return concat(
        lit(provider.SEARCH_URL),
        encode(query),
        null_to_empty(concat(lit("/@"), replace(geo_coordinates, " "), zoom_part)),
        lit("?authuser=0"),
        null_to_empty(concat(lit("&hl="), encode(lang))),
        lit("&entry=ttu"),
    )
