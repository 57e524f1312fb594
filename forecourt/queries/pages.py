"""Queries that extract data from the stored pages of both sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt import schemas
from forecourt.functions.urls import site_a_url_keys, site_b_url_keys
from forecourt.operators import site_a, site_b
from forecourt.operators.frames import flatten_lists
from forecourt.operators.pages import (
    select_parsed_cards,
    explode_listing_links,
    search_results,
)
from forecourt.sites import SITE_A, SITE_B
from forecourt.sources.tables import read_input, read_pages


def _read_site_a_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_parsed_cards(
        site_a.parse_pages(read_pages(spark, data_dir, "advert_pages"))
    )


def url_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the registry path, file slug and site B card ID from each stored detail page's URL."""
    keys_a = {"site": lit("a"), **site_a_url_keys(col("url"), SITE_A.origin)}
    keys_b = {"site": lit("b"), **site_b_url_keys(col("url"), SITE_B.origin)}
    pages_a = read_input(spark, data_dir, "advert_pages").withColumns(keys_a)
    pages_b = read_input(spark, data_dir, "site_b_pages").withColumns(keys_b)
    return pages_a.unionByName(pages_b).select(
        "site", "page_id", "card_url", "slug", "card_id"
    )


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract advert links and their positions from the search pages of both sites."""
    links = explode_listing_links(
        search_results(read_pages(spark, data_dir, "search_pages"))
    )
    return links.select("page_id", "pos", "source_id", "page_url", "url")


def site_a_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site A page's parse status (parsed, empty or broken), card ID, title and price."""
    return site_a.parse_pages(read_pages(spark, data_dir, "advert_pages")).drop(
        "url", "card"
    )


def compose_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-part description for each parsed site A page."""
    return _read_site_a_cards(spark, data_dir).select("page_id", "description")


def compose_labels_and_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, price history and vehicle history strings for each parsed site A page."""
    return _read_site_a_cards(spark, data_dir).select(
        "page_id", "labels", "price_history", "vehicle_history"
    )


def extract_site_a_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full raw card from each parsed site A page."""
    ordered_cols = [
        name for name in schemas.CARD_DIRECT.names if name in schemas.CARD.names
    ]
    return flatten_lists(_read_site_a_cards(spark, data_dir)).select(
        "page_id", *ordered_cols
    )


def site_b_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site B page's parse status (parsed, empty or broken) and what is missing from broken pages."""
    return site_b.parse_pages(read_pages(spark, data_dir, "site_b_pages")).drop("card")


def extract_site_b_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each parsed site B page's card, including both prices, badges, exchange terms, photos and options."""
    cards = select_parsed_cards(
        site_b.parse_pages(read_pages(spark, data_dir, "site_b_pages"))
    )
    text_cols = (
        "title",
        "price_primary",
        "price_secondary",
        "exchange",
        "location",
        "description",
        "comment",
        "labels",
    )
    return flatten_lists(cards).select(
        "page_id", "url", *text_cols, "gallery", "options", "scrap_date"
    )
