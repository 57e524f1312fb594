"""Queries for site B card tables, embedded page state and the similar-advert graph."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import networks
from forecourt.operators import page_state, site_b
from forecourt.operators.frames import repartition_for_parsing
from forecourt.sources.tables import read_input


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "site_b_cards")


def _read_page_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        _read_cards(spark, data_dir).select("url", "scrap_date", "page_state")
    )


def site_b_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat row per site B card, with its card ID and with spaces normalised."""
    return site_b.card_table(_read_cards(spark, data_dir))


def site_b_card_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source URL of each site B card."""
    return site_b.url_table(_read_cards(spark, data_dir))


def site_b_card_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each site B card's photos into rows with a 1-based index."""
    return site_b.gallery_table(_read_cards(spark, data_dir))


def site_b_card_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each site B card's equipment options into rows."""
    return site_b.options_table(_read_cards(spark, data_dir))


def site_b_typed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the make, model, year, USD price, gearbox, mileage and body style from each site B card."""
    return site_b.typed_cards(_read_cards(spark, data_dir))


def extract_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the advert, photos and properties from each site B card's JSON page state."""
    return page_state.extract_page_state(_read_page_states(spark, data_dir))


def site_b_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the properties in each site B card's JSON page state into name/value rows."""
    return page_state.advert_properties(_read_page_states(spark, data_dir))


def similar_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from each site B advert to the similar adverts listed on its page."""
    return page_state.similar_adverts(_read_page_states(spark, data_dir))


def similar_advert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market groups as connected components of the similar-advert graph."""
    return networks.similar_advert_groups(_read_page_states(spark, data_dir))


def similar_advert_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each advert's exposure in the similar-advert graph."""
    return networks.similar_advert_rank(_read_page_states(spark, data_dir))
