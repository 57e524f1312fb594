"""Analytics queries on listings, prices and vehicles."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.analytics import (
    bundles,
    comparables,
    listings,
    market,
    price_moves,
    sketches,
    vehicles,
)
from forecourt.sources.tables import read_input


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "cards")


def latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per advert from its latest valid card."""
    return listings.latest_listings(_read_cards(spark, data_dir))


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's asking prices with their validity intervals (SCD Type 2)."""
    return price_moves.price_versions(_read_cards(spark, data_dir))


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's price changes from the deduplicated price history on its cards."""
    return price_moves.price_change_log(_read_cards(spark, data_dir))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained weekly asking price index that controls for changes in the vehicle mix."""
    return price_moves.weekly_price_index(_read_cards(spark, data_dir))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing counts and asking prices by make, model and year, with subtotals."""
    return market.market_rollup(_read_cards(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings priced far from the median for their model year."""
    return market.price_outliers(_read_cards(spark, data_dir))


def dealer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dealer's inventory, median price, share of listings with a price cut and top make."""
    return market.dealer_scorecard(_read_cards(spark, data_dir))


def cross_site_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median prices across the two sites by make, model and year."""
    return market.cross_site_price_gap(
        _read_cards(spark, data_dir), read_input(spark, data_dir, "site_b_cards")
    )


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five closest comparables for each listing."""
    return comparables.comparable_listings(_read_cards(spark, data_dir))


def relisted_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles relisted under a new advert and flag odometer rollbacks."""
    return vehicles.relisted_vehicles(_read_cards(spark, data_dir))


def vehicle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adverts for the same physical vehicle using shared VINs and photos."""
    return vehicles.vehicle_clusters(_read_cards(spark, data_dir))


def option_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of equipment options."""
    return bundles.option_bundles(_read_cards(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of vehicles and adverts, per week and overall."""
    return sketches.approx_distinct_vehicles(_read_cards(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles for each model year."""
    return sketches.approx_price_quantiles(_read_cards(spark, data_dir))
