"""Array column functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    collect_list,
    least,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from placemill.functions.text import to_column


def collect_ordered_list(
    value: Column | str, *order_by: Column | str, where: Column | None = None
) -> Column:
    """Aggregate values into an array sorted by ``order_by``, keeping duplicates and nulls."""
    entry = struct(*order_by, to_column(value).alias("_value"))
    entries = collect_list(entry if where is None else when(where, entry))
    return sort_array(entries)["_value"]


def null_to_empty_array(items: Column | str) -> Column:
    return coalesce(items, array())


def coalesce_non_empty(items: Column, fallback: Column) -> Column:
    """Return ``items``, or ``fallback`` if the array is null or empty."""
    return when(size(items) > 0, items).otherwise(fallback)


def zip_shortest(**arrays: Column) -> Column:
    """Zip arrays into an array of structs, truncated to the shortest input."""
    zipped = arrays_zip(*(items.alias(name) for name, items in arrays.items()))
    return F.slice(zipped, 1, least(*map(size, arrays.values())))


def combine_pairs(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine items 1 and 2, 3 and 4, and so on. An unpaired last item is combined with null."""
    left_items = F.filter(items, lambda _, index: index % 2 == 0)
    right_items = F.filter(items, lambda _, index: index % 2 == 1)
    return zip_with(left_items, right_items, combine)
