"""Deduplicate scraped cards into one listing per advert.

Adverts are keyed by `url`. An observation is a valid, timestamped card, and a listing is an advert's latest
observation. `card_id` is not a unique key because different dealers use the same stock numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, length, max_by, min_by, struct, when

from forecourt.functions.text import words
from forecourt.operators.cards import tokenize, valid_cards
from forecourt.schemas import DOLLARS, INT, LONG, TEXT, TIMESTAMP, table, texts

LISTING = table(
    texts("url", "card_id", "VIN", "make", "model"),
    year=INT,
    body=TEXT,
    price_usd=DOLLARS,
    miles=LONG,
    location=TEXT,
    scrap_date=TIMESTAMP,
)
LISTING_ATTRIBUTES = LISTING.names[1:]
OBSERVATION_ORDER = ("scrap_date", "landed_at", "input_file_name")
MAX_MILEAGE_DIGITS = 9


def observations(cards: DataFrame) -> DataFrame:
    """Return parsed, valid cards that have a URL and scrape timestamp, adding `make`, `model` and `miles`."""
    dated_cards = cards.filter(col("url").isNotNull() & col("scrap_date").isNotNull())
    name = words(col("vehicle"))
    miles = when(length("milage") <= MAX_MILEAGE_DIGITS, col("milage").try_cast("long"))
    return valid_cards(tokenize(dated_cards)).withColumns(
        {"make": get(name, 0), "model": get(name, 1), "miles": miles}
    )


def first_observation(*columns: str) -> Column:
    """Return an aggregate expression that selects `columns` from a group's earliest observation as a struct."""
    return min_by(struct(*columns), struct(*OBSERVATION_ORDER))


def last_observation(*columns: str) -> Column:
    """Return an aggregate expression that selects `columns` from a group's latest observation as a struct."""
    return max_by(struct(*columns), struct(*OBSERVATION_ORDER))


def latest_listings(
    cards: DataFrame, columns: Sequence[str] = LISTING_ATTRIBUTES
) -> DataFrame:
    """Return `url` and the given columns from the latest observation of each advert.

    Partial aggregation keeps one row per advert in each task, and unused columns are pruned before the shuffle.
    """
    return (
        observations(cards)
        .groupBy("url")
        .agg(last_observation(*columns).alias("last"))
        .select("url", "last.*")
    )


def merge_listings(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert listings by `url`, updating only on a strictly newer `scrap_date`. `action` records each row's outcome."""
    old, new = col("old"), col("new")
    joined = current.select("url", struct(*LISTING_ATTRIBUTES).alias("old")).join(
        updates.select("url", struct(*LISTING_ATTRIBUTES).alias("new")), "url", "full"
    )
    action = when(old.isNull(), "inserted").when(
        new["scrap_date"] > old["scrap_date"], "updated"
    )
    merged = joined.withColumns(
        {
            "kept": when(action.isNull(), old).otherwise(new),
            "action": action.otherwise("unchanged"),
        }
    )
    return merged.select("url", "kept.*", "action")
