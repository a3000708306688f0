"""Parse opening hours from the provider's display format.

A time range is a struct of ``opening_hour``, ``opening_type``, ``closing_hour`` and
``closing_type``: two hh:mm times, each with an AM/PM marker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    get,
    instr,
    lit,
    lpad,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from placemill.functions.text import (
    SPACE,
    before,
    extract_matches,
    null_to_default,
    trim,
)

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
RANGE_FIELDS = ["opening_hour", "opening_type", "closing_hour", "closing_type"]

# The provider's label for a day with no closing time, and the range the site stores for it.
ALL_DAY = "Open 24 hours"
ALL_DAY_RANGE = ("00:01", "AM", "23:59", "PM")

_AM_PM_PATTERN = r"(?<![\p{L}\p{N}_])[AP]M(?![\p{L}\p{N}_])"
_TIME_12H_PATTERN = r"\A(0[1-9]|1[0-2]):[0-5]"
_TIME_24H_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]"


def has_uniform_hours(text: Column) -> Column:
    """Check whether one range applies to the whole week, as with hotel check-in and check-out."""
    return text.contains("-") & ~text.contains("; ")


def parse_uniform_hours(text: Column) -> Column:
    """Parse uniform hours into ``day`` and ``ranges`` entries; null if the times are invalid.

    A range with explicit times applies Monday to Saturday, matching the site's existing tables.
    """
    times = extract_matches(text, "[0-9]{1,2}:[0-9]{2}")
    meridiems = extract_matches(text, _AM_PM_PATTERN)
    parts = []
    for i in (0, 1):
        hour = before(times[i], ":").cast("int")
        hour_12 = lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0")
        parts.append(concat(hour_12, substring(times[i], -3, 3)))
        parts.append(
            coalesce(get(meridiems, i), when(hour >= 12, "PM").otherwise("AM"))
        )
    is_valid = forall(times, lambda time: time.rlike(_TIME_24H_PATTERN)) & (
        size(meridiems) != 1
    )
    return (
        when(text.contains(ALL_DAY), _build_day_entries(WEEKDAYS, _all_day_range()))
        .when(size(times) != 2, array())
        .when(is_valid, _build_day_entries(WEEKDAYS[:6], _range(parts)))
    )


def parse_weekly_hours(text: Column) -> Column:
    """The ``day`` and ``ranges`` entries of a text like "Monday, 8 AM to 5 PM; Tuesday, Closed".

    Entries come as written, so a day may be unknown or repeated. A time that lacks AM or PM
    counts as AM, and the first such word goes to the opening time: "8-11 PM" opens at 8 PM.
    """
    entries = F.filter(
        split(text, "; "), lambda entry: entry.rlike(rf"\A[A-Za-z(){SPACE}]+,")
    )
    return transform(entries, _parse_day_entry)


def has_invalid_time(days: Column) -> Column:
    """Check ``parse_weekly_hours`` output for invalid 12-hour times, ignoring all-day ranges."""

    def is_invalid_range(time_range: Column) -> Column:
        is_valid = time_range["opening_hour"].rlike(_TIME_12H_PATTERN) & time_range[
            "closing_hour"
        ].rlike(_TIME_12H_PATTERN)
        return ~time_range["all_day"] & ~is_valid

    return exists(flatten(days["ranges"]), is_invalid_range)


def last_per_weekday(days: Column) -> Column:
    """Return the last entry for each weekday, ordered from Monday to Sunday."""
    return array_compact(
        transform(
            lit(WEEKDAYS),
            lambda weekday: try_element_at(
                F.filter(days, lambda entry: entry["day"] == weekday), lit(-1)
            ),
        )
    )


def _parse_day_entry(entry: Column) -> Column:
    raw_ranges = transform(
        split(substr(entry, instr(entry, ",") + 1), ", "),
        lambda piece: struct(
            extract_matches(piece, "[0-9]{1,2}(?::[0-9]{2})?").alias("clocks"),
            extract_matches(piece, _AM_PM_PATTERN).alias("halves"),
        ),
    )
    ranges = transform(
        F.filter(raw_ranges, lambda piece: size(piece["clocks"]) == 2),
        _parse_time_range,
    )
    return struct(
        before(trim(before(entry, ",")), " ").alias("day"),
        when(entry.contains(ALL_DAY), array(_all_day_range()))
        .otherwise(ranges)
        .alias("ranges"),
    )


def _parse_time_range(piece: Column) -> Column:
    parts = []
    for i in (0, 1):
        time = piece["clocks"][i]
        with_minutes = when(time.contains(":"), time).otherwise(
            concat(time, lit(":00"))
        )
        parts += [
            lpad(with_minutes, 5, "0"),
            null_to_default(get(piece["halves"], i), "AM"),
        ]
    return _range(parts)


def _range(parts: list[Column], all_day: bool = False) -> Column:
    fields = (part.alias(name) for part, name in zip(parts, RANGE_FIELDS, strict=True))
    return struct(*fields, lit(all_day).alias("all_day"))


def _all_day_range() -> Column:
    return _range([lit(part) for part in ALL_DAY_RANGE], all_day=True)


def _build_day_entries(days: list[str], time_range: Column) -> Column:
    ranges = array_repeat(array(time_range), len(days))
    return arrays_zip(lit(days).alias("day"), ranges.alias("ranges"))
