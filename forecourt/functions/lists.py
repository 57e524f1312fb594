"""Array and map helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    flatten,
    get,
    map_from_entries,
    reverse,
    size,
    transform,
    when,
)


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from an array of (key, value) structs. Duplicate keys keep their last value instead of raising."""

    def deduplicate_keys(pairs: Column) -> Column:
        keys = pairs["key"]
        deduped = F.filter(
            pairs,
            lambda pair, i: ~array_contains(
                F.slice(keys, i + 2, size(pairs)), pair["key"]
            ),
        )
        return when(size(array_distinct(keys)) == size(pairs), pairs).otherwise(deduped)

    # The one-element array binds `entries` to a lambda variable, so it is evaluated once rather than once per entry.
    return map_from_entries(transform(array(entries), deduplicate_keys)[0])


def lookup_last_value(keys: Column, values: Column, key: str) -> Column:
    """Return the element of `values` at the last index of `key` in `keys`, or null if the key is absent."""
    position_from_end = array_position(reverse(keys), key).cast("int")
    return get(values, size(values) - position_from_end)


def take_until_null(values: Column) -> Column:
    """Return the elements before the first null. A null array is treated as empty."""
    null_mask = array_append(transform(values, lambda value: value.isNull()), True)
    return coalesce(
        F.slice(values, 1, array_position(null_mask, True).cast("int") - 1), array()
    )


def distinct_option_items(options: Column) -> Column:
    """Return the distinct items across all option groups, regardless of category. Never returns null."""
    items = flatten(array_compact(options["items"]))
    return coalesce(array_distinct(array_compact(items)), array())


def flatten_gallery(gallery: Column) -> Column:
    """Join photo URLs into a pipe-delimited string, `url|url`."""
    return array_join(gallery, "|")


def flatten_options(options: Column) -> Column:
    """Serialize equipment option groups as `category: item|item; category: item`."""

    def format_group(group: Column) -> Column:
        parts = array(group["category"], array_join(group["items"], "|"))
        return when(group.isNotNull(), array_join(parts, ": ", null_replacement=""))

    return array_join(transform(options, format_group), "; ")
