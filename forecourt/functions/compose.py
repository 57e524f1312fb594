"""Build the text fields of a site A card from scraped page values. See `card_fields` for the matching parsers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    transform,
    when,
)

from forecourt.functions.card_fields import LABEL_FLAGS
from forecourt.functions.text import EN_DASH, first_word, replace_text

# The site's placeholder for unknown fuel economy.
UNKNOWN_MPG = "0–0"


def card_id(basics: Column) -> Column:
    """Return the dealer's stock number, falling back to the VIN, from a map or struct of basic page attributes."""
    return coalesce(
        *(when(~basics[key].isin("", "-"), basics[key]) for key in ("stock #", "vin"))
    )


def compose_labels(badges: Column, vin: Column, has_warranty: Column) -> Column:
    """Join the badges, VIN and warranty label into a pipe-delimited string."""
    warranty = when(has_warranty, LABEL_FLAGS["included_warranty"])
    return concat_ws("|", badges, concat(lit("VIN: "), vin), warranty)


def compose_description(title: Column, basics: Column, body_style: Column) -> Column:
    """Format a description as `year, transmission, engine, fuel (N mpg), mileage | body, drive, colour`.

    Commas within a value are replaced with spaces so that they cannot shift subsequent fields.
    """

    def replace_commas(value: Column) -> Column:
        return replace_text(value, ",", " ")

    mpg = replace_text(basics["mpg"], UNKNOWN_MPG)
    mpg_suffix = when(
        ~mpg.isin("", EN_DASH), concat(lit(" ("), mpg, lit(" mpg)"))
    ).otherwise("")
    parts = array(
        first_word(title),
        replace_commas(basics["transmission"]),
        replace_commas(basics["engine"]),
        concat(replace_commas(basics["fuel type"]), mpg_suffix),
        concat(
            replace_commas(basics["mileage"]), lit(" | "), replace_commas(body_style)
        ),
        replace_commas(basics["drivetrain"]),
        replace_commas(basics["exterior color"]),
    )
    return array_join(parts, ", ", null_replacement="")


def compose_history(pairs: Column) -> Column:
    """Format an array of [key, value] arrays as `a: b | c: d ` (with a trailing space), or '' if there are none."""
    return concat_ws(
        "| ", transform(pairs, lambda pair: concat(array_join(pair, ": "), lit(" ")))
    )
