"""Advert lifecycle and crawl health queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from forecourt.analytics import lifecycle, price_moves, quality, sketches
from forecourt.operators.frames import union_all
from forecourt.queries.defaults import FIRST_DAY, LAST_DAY, LAST_MONTH, NOW
from forecourt.sources.card_files import PackedFiles, read_cards
from forecourt.sources.tables import read_input


def _read_ads_and_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "ads"), read_input(
        spark, data_dir, "ads_archive"
    )


def advert_lifetimes(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the discovery time, visit count and outcome for each advert."""
    return lifecycle.advert_lifetimes(*_read_ads_and_archive(spark, data_dir), now)


def registry_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = LAST_MONTH
) -> DataFrame:
    """Reconstruct a point-in-time snapshot of the registry as of `moment`."""
    return lifecycle.registry_as_of(*_read_ads_and_archive(spark, data_dir), moment)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise advert status transitions and wait times between visits, by week."""
    return lifecycle.status_transitions(read_input(spark, data_dir, "ads_archive"))


def search_cell_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the yield of new adverts by model year and price band."""
    return lifecycle.search_cell_yield(
        advert_lifetimes(spark, data_dir), read_input(spark, data_dir, "ad_groups")
    )


def daily_inventory(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count added, removed and open adverts per day."""
    return lifecycle.daily_inventory(
        advert_lifetimes(spark, data_dir), first_day, last_day
    )


def listing_survival(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Estimate Kaplan-Meier listing survival per price band, treating open adverts as right-censored."""
    return lifecycle.listing_survival(
        advert_lifetimes(spark, data_dir, now), read_input(spark, data_dir, "ad_groups")
    )


def price_at_delisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last asking price for each delisted advert."""
    return price_moves.price_at_delisting(
        advert_lifetimes(spark, data_dir), read_input(spark, data_dir, "cards")
    )


def approx_most_visited_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate heavy hitters: URLs that account for a large share of scraper visits."""
    return sketches.approx_most_visited_urls(read_input(spark, data_dir, "ads_archive"))


def registry_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adverts whose registry and archive records are inconsistent."""
    return quality.registry_drift(*_read_ads_and_archive(spark, data_dir))


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values for each parsed field, by week."""
    return quality.field_quality(read_input(spark, data_dir, "cards"))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fetch outcomes by page type and hour."""
    page_types = ("search_pages", "advert_pages", "site_b_pages")
    fetches = [
        read_input(spark, data_dir, page_type).select(
            lit(page_type).alias("kind"), "status_code", "fetched_at"
        )
        for page_type in page_types
    ]
    return quality.fetch_health(union_all(fetches))


def card_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card ids that map to multiple VINs."""
    return quality.card_id_collisions(read_input(spark, data_dir, "cards"))


def scrapes_without_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful scrapes whose card is neither loaded nor pending in a readable file."""
    loaded = read_input(spark, data_dir, "cards")
    pending = read_cards(spark, PackedFiles.among(data_dir)).drop("corrupt")
    return quality.scrapes_without_cards(
        read_input(spark, data_dir, "ads_archive"), loaded.unionByName(pending)
    )
