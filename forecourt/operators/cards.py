"""Transform raw site A cards into the data lake tables.

Each card is transformed independently, with no shuffles or Python UDFs, so the same code works for
batch and streaming DataFrames.
"""

from collections.abc import Callable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    when,
)

from forecourt import schemas
from forecourt.functions import card_fields, prices
from forecourt.functions.text import is_missing
from forecourt.functions.urls import ARCHIVE_FOLDER, relocate_path
from forecourt.functions.utc import timestamp_literal
from forecourt.operators.frames import built_once, with_column_once

# Producer name, spelled exactly as in the lake's `source_id` column.
SITE_A_PRODUCER = "site_a scrapper"

# Text fields that a valid card must have, besides its price.
REQUIRED_FIELDS = ("card_id", "transmission", "engine", "drive", "milage")

AUDIT_COLUMNS = schemas.AUDIT.names


def with_lineage(
    cards: DataFrame, load_time: datetime, producer: str = SITE_A_PRODUCER
) -> DataFrame:
    """Add lineage columns for the producer and load timestamp."""
    return cards.withColumns(
        {"source_id": lit(producer), "dl_loaded_date": timestamp_literal(load_time)}
    )


@built_once
def _attribute_columns() -> dict[str, Column]:
    price = prices.price_usd(col("price_primary"))
    return {
        **card_fields.parse_title(col("title")),
        "price_usd": price,
        "price_range": prices.price_range(price),
        "price_history_split": prices.price_history_split(col("price_history")),
        **card_fields.parse_label_flags(col("labels")),
        "VIN": card_fields.vin(col("labels")),
        **card_fields.parse_description_fields(col("description_parts")),
        "vehicle_history_map": card_fields.vehicle_history_map(col("vehicle_history")),
        "source_file_name": relocate_path(col("input_file_name"), ARCHIVE_FOLDER),
    }


def tokenize(cards: DataFrame) -> DataFrame:
    """Add all typed attributes to each card, valid or not. Spark prunes the columns that are unused downstream."""
    parsed = with_column_once(
        cards, "description_parts", card_fields.description_parts(col("description"))
    )
    return parsed.withColumns(_attribute_columns()).drop("description_parts")


def with_attributes(cards: DataFrame, *names: str) -> DataFrame:
    """Add the named `tokenize` attributes, parsing the description only if one of them requires it."""
    if set(names) & set(schemas.DESCRIPTION_FIELDS.names):
        return tokenize(cards).select(*cards.columns, *names)
    return cards.withColumns({name: _attribute_columns()[name] for name in names})


@built_once
def _failed_checks() -> dict[str, Column]:
    return {
        **{name: is_missing(col(name)) for name in REQUIRED_FIELDS},
        "price_usd": col("price_usd").isNull(),
    }


@built_once
def is_valid() -> Column:
    """Return whether a tokenized card has all required fields and a price. The result is never null."""
    return ~reduce(or_, _failed_checks().values())


def is_valid_column(tokens: DataFrame) -> Column:
    """Return the `is_valid` column if the cards are already validated, otherwise the validation expression."""
    return col("is_valid") if "is_valid" in tokens.columns else is_valid()


def validate_cards(cards: DataFrame, *extra_columns: str) -> DataFrame:
    """Return all cards in the raw table's storage schema, with lineage, landing time and an `is_valid` flag."""
    return (
        tokenize(cards)
        .withColumn("is_valid", is_valid())
        .select(*schemas.CHECKED_CARD.names, *extra_columns)
    )


def valid_cards(tokens: DataFrame) -> DataFrame:
    """Return the tokenized cards that pass validation for the clean tables."""
    return tokens.filter(is_valid_column(tokens))


def rejected_cards(tokens: DataFrame, *extra_columns: str) -> DataFrame:
    """Return exactly the cards excluded by `valid_cards`, listing all failing fields in `reject_reasons`."""
    reasons = concat_ws(
        ",", *(when(failed, name) for name, failed in _failed_checks().items())
    )
    rejected = tokens.filter(~is_valid_column(tokens)).withColumn(
        "reject_reasons", reasons
    )
    return rejected.select(*schemas.REJECTED_CARDS.names, *extra_columns)


def batch_counts(tokens: DataFrame, *keys: str) -> DataFrame:
    """Count valid and rejected cards, optionally grouped by `keys`."""
    grouped = tokens.select(*keys, is_valid_column(tokens).alias("valid")).groupBy(
        *keys
    )
    return grouped.agg(
        count_if("valid").alias("n_valid"), count_if(~col("valid")).alias("n_rejected")
    )


def vehicle_history_entries(cards: DataFrame) -> DataFrame:
    """Explode the vehicle history into one row per card and key, including invalid cards."""
    history = card_fields.vehicle_history_map(col("vehicle_history"))
    return cards.select(
        "input_file_name",
        "scrap_date",
        explode(history).alias("history_key", "history_value"),
    )


def card_direct(cards: DataFrame) -> DataFrame:
    """Build the raw table of all cards as ingested, with their lineage columns."""
    return cards.select(schemas.CARD_DIRECT.names)


@built_once
def _history_columns() -> dict[str, Column]:
    history = col("vehicle_history")
    return {
        name: card_fields.vehicle_history_value(history, key)
        for name, key in card_fields.HISTORY_COLUMNS.items()
    }


def with_history_columns(tokens: DataFrame) -> DataFrame:
    """Extract the known vehicle history keys into columns."""
    return tokens.withColumns(_history_columns())


def card_tokenized(tokens: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the typed fact table with one row per valid card."""
    return with_history_columns(valid_cards(tokens)).select(
        *schemas.CARD_TOKENIZED.names, *extra_columns
    )


def card_options(tokens: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each valid card's options into one row per equipment item."""
    option_groups = valid_cards(tokens).select(
        "card_id", inline("options"), *AUDIT_COLUMNS, *extra_columns
    )
    return option_groups.select(
        "card_id",
        "category",
        explode("items").alias("item"),
        *AUDIT_COLUMNS,
        *extra_columns
    )


def card_info(tokens: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each valid card's advert URL and the path its source file has after archiving."""
    return valid_cards(tokens).select(
        "card_id", "url", "source_file_name", *AUDIT_COLUMNS, *extra_columns
    )


def card_gallery(tokens: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each valid card's gallery into one row per photo, numbered from 0."""
    return valid_cards(tokens).select(
        "card_id",
        posexplode("gallery").alias("num", "url"),
        *AUDIT_COLUMNS,
        *extra_columns
    )


def price_history_entries(cards: DataFrame) -> DataFrame:
    """Explode `price_history` into one row per entry, with its parsed `date` and `price`."""
    entries = cards.withColumn(
        "entry", explode(prices.price_history_split(col("price_history")))
    )
    return entries.withColumns(prices.parse_price_history_entry(col("entry")))


def card_price_history(tokens: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per price history entry of each valid card. Malformed entries are kept with nulls."""
    return price_history_entries(valid_cards(tokens)).select(
        "card_id", "date", "price", *AUDIT_COLUMNS, *extra_columns
    )


CLEAN_TABLES: dict[str, Callable[..., DataFrame]] = {
    "card_tokenized": card_tokenized,
    "card_options": card_options,
    "card_info": card_info,
    "card_gallery": card_gallery,
    "card_price_history": card_price_history,
}
CARD_TABLES = {"card_direct": card_direct, **CLEAN_TABLES}


def resolve_table_selection(selection: str | None) -> list[str]:
    """Resolve a selection such as `card_direct;card_info` to card table names. None, '' and '*' select all."""
    if not selection or selection == "*":
        return list(CARD_TABLES)
    return [name for name in CARD_TABLES if name in selection.split(";")]


def build_derived_tables(
    validated_cards: DataFrame, selection: str | None = None, *extra_columns: str
) -> dict[str, DataFrame]:
    """Build the selected clean tables and rejects from `validate_cards` output. Only two parse the description."""
    tokens = tokenize(validated_cards)
    untyped = with_attributes(validated_cards, "source_file_name")
    clean_table_names = [
        name for name in resolve_table_selection(selection) if name in CLEAN_TABLES
    ]
    sources = {
        name: tokens if name == "card_tokenized" else untyped
        for name in clean_table_names
    }
    tables = {
        name: CLEAN_TABLES[name](source, *extra_columns)
        for name, source in sources.items()
    }
    return tables | {"rejected_cards": rejected_cards(tokens, *extra_columns)}
