"""Write scraped cards to the landing zone as JSON, partitioned by run, model year and price range."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    md5,
    octet_length,
    regexp_count,
    when,
)
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.functions.prices import price_range, parse_scraped_price
from forecourt.functions.text import first_word, normalize_column
from forecourt.functions.utc import as_utc, format_utc_timestamp
from forecourt.operators.outcomes import has_landing_keys
from forecourt.sources.card_files import FOLDER_LEVELS, CardFolder
from forecourt.sources.tables import read_table, write_table

# File system limit on name length, in bytes. A single malformed title must not fail a run by exceeding it.
MAX_FOLDER_NAME_LENGTH = 255

# Characters that Spark percent-encodes (three bytes each) in partition paths, and values it cannot round-trip.
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\\[\]^{]"""
INVALID_PARTITION_PATTERN = r"\x00|^__HIVE_DEFAULT_PARTITION__\z"

# A year that is not a valid partition value is replaced by this prefix plus its hash.
# The prefix contains a space, so it cannot collide with a title's first word.
PLACEHOLDER_PREFIX = "see title "


def run_folder_name(start: datetime) -> str:
    """Format a run's start time, in UTC, as its folder name."""
    return as_utc(start).strftime("%Y-%m-%d-%H-%M-%S")


def landing_partition_columns(title: Column, price: Column) -> dict[str, Column]:
    """Return a site A card's `year` and `price_range` partition columns. The year is the title's first word, as is."""
    return {
        "year": first_word(title),
        "price_range": price_range(parse_scraped_price(price)),
    }


def _year_partition_value(year: Column) -> Column:
    n_bytes = (
        len("year=")
        + octet_length(year)
        + 2 * regexp_count(year, lit(PARTITION_ESCAPE_PATTERN))
    )
    is_invalid = (n_bytes > MAX_FOLDER_NAME_LENGTH) | year.rlike(
        INVALID_PARTITION_PATTERN
    )
    return when(is_invalid, concat(lit(PLACEHOLDER_PREFIX), md5(year))).otherwise(year)


def filter_writable_cards(cards: DataFrame) -> DataFrame:
    """Keep the site A cards that have landing keys and add their `landing_partition_columns`."""
    title = col("title")
    price = col("price_primary")
    return (
        cards.filter(has_landing_keys(title, price))
        .select(schemas.CARD.names)
        .withColumns(landing_partition_columns(title, price))
    )


def write_landing(
    cards: DataFrame, folder: CardFolder, run: str, mode: str = "overwrite"
) -> None:
    """Write cards as JSON Lines with normalized spaces, partitioned by `year` and `price_range`.

    Other runs are not affected.
    """
    normalized = cards.withColumns(
        {field.name: normalize_column(field) for field in cards.schema}
    )
    year = _year_partition_value(col("year").cast("string"))
    formatted = normalized.withColumns(
        {"scrap_date": format_utc_timestamp(col("scrap_date")), "year": year}
    )
    write_table(
        formatted,
        f"{folder.path}/run={run}",
        "json",
        mode,
        FOLDER_LEVELS[1:],
        {"ignoreNullFields": "false"},
    )


def read_landing(
    spark: SparkSession, folder: CardFolder, schema: StructType = schemas.CARD
) -> DataFrame:
    """Read the cards written by `write_landing`, including the run, year and price range partition columns."""
    cards = read_table(
        spark, folder.path, schemas.table(schema, schemas.texts(*FOLDER_LEVELS)), "json"
    )
    year = col("year")
    return cards.withColumn(
        "year",
        when(year.startswith(PLACEHOLDER_PREFIX), first_word(col("title"))).otherwise(
            year
        ),
    )
