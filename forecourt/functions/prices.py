"""Price parsing and bucketing into price bands."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    split,
    substr,
    substring_index,
    trim,
    when,
)

from forecourt.functions.text import replace_text
from forecourt.schemas import DOLLARS
from forecourt.sites import BAND_WIDTH

# A dollar sign followed by one to ten digits with thousands separators.
PRICE_PATTERN = r"^\$(\d{1,3}(,\d{3}){0,2}|\d(,\d{3}){3})\z"
HISTORY_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{2}\z"


def _strip_price_formatting(text: Column) -> Column:
    return replace_text(replace_text(text, "$"), ",")


def price_usd(text: Column) -> Column:
    """Strictly parse a price for the lake: `$19,995` is 19995. Other formats, including cents or padding, are null."""
    return when(
        text.rlike(PRICE_PATTERN), _strip_price_formatting(text).try_cast("long")
    ).cast(DOLLARS)


def parse_scraped_price(text: Column) -> Column:
    """Leniently parse a scraped price as a whole number, ignoring `$`, commas and surrounding whitespace."""
    digits = regexp_extract_all(
        _strip_price_formatting(text), lit(r"(?U)^\s*([0-9]{1,18})\s*\z"), 1
    )
    return get(digits, 0).cast("long")


def price_range(price: Column) -> Column:
    """Return the price band label, such as `10000-19999`, or `Unknown` for a null price."""
    lower_bound = call_function("div", price.cast("long"), lit(BAND_WIDTH)) * BAND_WIDTH
    label = concat(
        lower_bound.cast("string"),
        lit("-"),
        (lower_bound + BAND_WIDTH - 1).cast("string"),
    )
    return coalesce(label, lit("Unknown"))


def price_history_split(history: Column) -> Column:
    """Split `3/02/23: $18,900 | 4/11/23: $18,450` into entries, or return null if the string is blank."""
    return split(nullif(trim(history), lit("")), r" \| ")


def parse_price_history_entry(entry: Column) -> dict[str, Column]:
    """Parse the `date` (years 2000 to 2099) and `price` from a history entry. Each is null if malformed."""
    raw_date = substring_index(entry, ": ", 1)
    amount = substring_index(substr(entry, length(raw_date) + 3), ": ", 1)
    month_and_day = replace_text(substring_index(raw_date, "/", 2), "/", "-")
    iso_date = concat(
        lit("20"), substring_index(raw_date, "/", -1), lit("-"), month_and_day
    )
    return {
        "date": when(raw_date.rlike(HISTORY_DATE_PATTERN), iso_date.try_cast("date")),
        "price": price_usd(amount),
    }
