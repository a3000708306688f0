"""Date and time functions. All calculations use UTC, regardless of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_diff,
    date_format,
    date_from_unix_date,
    expr,
    pmod,
    regexp_extract,
    timestamp_add,
    timestamp_micros,
    translate,
    trunc,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
    year,
)

from placemill.functions.text import SPACE, Text

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
_EARLIEST = -719_162 * DAY
_LATEST = 2_932_897 * DAY - 1

_UNIT_MICROS = {
    "second": SECOND,
    "minute": 60 * SECOND,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}
_UNIT_MONTHS = {"month": 1, "year": 12}


@dataclass(frozen=True)
class RelativeTimeLocale:
    """Localized terms for relative times like "a week ago". Alternatives are separated by '|'."""

    one: str
    ago: str
    units: dict[str, str]


RELATIVE_TIME_LOCALES = {
    "en": RelativeTimeLocale(
        "a|an", "ago", {unit: f"{unit}|{unit}s" for unit in _UNIT_MICROS | _UNIT_MONTHS}
    ),
    "pt-br": RelativeTimeLocale(
        "um|uma",
        "atrás",
        {
            "second": "segundo|segundos",
            "minute": "minuto|minutos",
            "hour": "hora|horas",
            "day": "dia|dias",
            "week": "semana|semanas",
            "month": "mês|mes|meses",
            "year": "ano|anos",
        },
    ),
}


def floor_micros(timestamp: Text, step: int) -> Column:
    """Convert a timestamp to epoch microseconds, rounded down to a multiple of ``step``."""
    micros = unix_micros(timestamp)
    return micros - pmod(micros, step)


def utc_date(timestamp: Text) -> Column:
    return date_from_unix_date((floor_micros(timestamp, DAY) / DAY).cast("int"))


def utc_month(timestamp: Text) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def micros_to_timestamp_ntz(micros: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def iso_seconds(micros: Column) -> Column:
    """Format epoch microseconds like 2024-03-31T10:00:05; null outside the years 1 to 9999."""
    valid_micros = when(micros.between(_EARLIEST, _LATEST), micros)
    return date_format(micros_to_timestamp_ntz(valid_micros), "yyyy-MM-dd'T'HH:mm:ss")


def parse_relative_time(
    text: Text, reference_time: Text, language: str = "en"
) -> Column:
    """Resolve a relative time such as "a month ago" against ``reference_time``.

    Return null for unrecognized text or a result before the year 1. Months and years use calendar
    arithmetic: a month before 31 March 2024 is 29 February.
    """
    locale = RELATIVE_TIME_LOCALES[language]
    unit_pattern = "|".join(locale.units.values())
    pattern = (
        rf"(?iu)\A{SPACE}*(?:{locale.one}|([0-9]+))[ \u00a0\u202f]({unit_pattern})"
        rf"(?:{SPACE}+{locale.ago})?{SPACE}*\z"
    )
    digits, unit = (regexp_extract(text, pattern, group) for group in (1, 2))
    letters = "".join(sorted(set(unit_pattern)))
    unit = translate(unit, letters.upper(), letters)
    count = when(digits == "", 1).otherwise(digits.try_cast("bigint"))

    def compute_offset(unit_sizes: dict[str, int]) -> Column:
        entries = [
            f"'{word}', {unit_sizes.get(name, 0)}L"
            for name, alternatives in locale.units.items()
            for word in alternatives.split("|")
        ]
        return try_multiply(count, expr(f"map({', '.join(entries)})")[unit])

    months = compute_offset(_UNIT_MONTHS)
    base_date = utc_date(reference_time)
    shifted_date = add_months(
        base_date, -when(months < 12 * year(base_date), months).cast("int")
    )
    calendar_micros = date_diff(base_date, shifted_date).cast("bigint") * DAY
    micros = try_subtract(
        unix_micros(reference_time) - calendar_micros, compute_offset(_UNIT_MICROS)
    )
    return timestamp_micros(when(micros >= _EARLIEST, micros))
