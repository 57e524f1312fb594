"""General-purpose string normalization and parsing helpers."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

EN_DASH = "\u2013"

# The no-break space and the thin space, which the sites use inside prices and measurements.
SPECIAL_SPACES = ("\u00a0", "\u2009")


def replace_text(text: Column, old: str, new: str = "") -> Column:
    """Replace every literal occurrence of `old`. Operates on bytes, so it is several times faster than `translate`."""
    return replace(text, lit(old), lit(new))


def normalize_text(text: Column) -> Column:
    """Replace each character in `SPECIAL_SPACES` with a regular space."""
    for space in SPECIAL_SPACES:
        text = replace_text(text, space, " ")
    return text


def normalize_nested(value: Column, data_type: DataType) -> Column:
    """Recursively apply `normalize_text` to every string in a value of `data_type`, preserving nulls at every level."""
    if isinstance(data_type, StringType):
        return normalize_text(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: normalize_nested(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            normalize_nested(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def normalize_column(field: StructField) -> Column:
    """Apply `normalize_nested` to a table column. Nested values are rebuilt only if they contain a special space."""
    value = col(field.name)
    normalized = normalize_nested(value, field.dataType)
    if not isinstance(field.dataType, ArrayType | StructType):
        return normalized
    has_special_space = reduce(
        or_, (value.cast("string").contains(space) for space in SPECIAL_SPACES)
    )
    return when(has_special_space, normalized).otherwise(value)


def join_comment_lines(comment: Column) -> Column:
    """Replace the newlines in a seller's comment with pipes."""
    return replace_text(comment, "\n", "|")


def first_word(text: Column) -> Column:
    """Return the first word, delimited by Unicode whitespace, or null if there is none."""
    return regexp_substr(text, lit(r"(?U)\S+"))


def words(text: Column) -> Column:
    """Split a string on spaces, dropping empty tokens."""
    return array_remove(split(text, " "), "")


def is_missing(text: Column) -> Column:
    """Check whether a field is null, blank or an en dash (site A's placeholder). Never returns null."""
    return coalesce(trim(text), lit("")).isin("", EN_DASH)


def parse_digits(text: Column, max_digits: int) -> Column:
    """Strip non-digit characters and cast to long. Return null if there are no digits or more than `max_digits`."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return regexp_substr(digits, lit(f"^[0-9]{{1,{max_digits}}}$")).cast("long")
