"""Site A card queries: typed fields, validation and the clean lake tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.functions.card_fields import LABEL_FLAGS
from forecourt.operators import cards
from forecourt.queries.defaults import NOW
from forecourt.session import new_scratch_path
from forecourt.sources.tables import materialize, read_input


def _read_tokenized_cards(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    return cards.tokenize(cards.with_lineage(read_input(spark, data_dir, "cards"), now))


def _read_card_attributes(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    typed_cards = cards.with_attributes(read_input(spark, data_dir, "cards"), *names)
    return typed_cards.select("input_file_name", "scrap_date", *names)


def title_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model year, vehicle, USD price and price band for each card."""
    return _read_card_attributes(
        spark, data_dir, "year", "vehicle", "price_usd", "price_range"
    )


def label_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery, appointment and warranty flags and the VIN for each card."""
    return _read_card_attributes(spark, data_dir, *LABEL_FLAGS, "VIN")


def description_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transmission, engine, fuel, mileage, body, drive and colour for each card."""
    return _read_card_attributes(spark, data_dir, *schemas.DESCRIPTION_FIELDS.names)


def vehicle_history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each card's vehicle history into key-value rows."""
    return cards.vehicle_history_entries(read_input(spark, data_dir, "cards"))


def valid_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that pass validation, with the validated fields."""
    validated_fields = (*cards.REQUIRED_FIELDS, "price_usd")
    return cards.valid_cards(_read_tokenized_cards(spark, data_dir)).select(
        "input_file_name", "url", "scrap_date", *validated_fields
    )


def rejected_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cards that fail validation, listing all invalid fields for each."""
    return materialize(
        cards.rejected_cards(_read_tokenized_cards(spark, data_dir)),
        new_scratch_path(spark, "rejected-cards"),
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected cards."""
    return cards.batch_counts(_read_tokenized_cards(spark, data_dir))


def card_tokenized(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Build the typed fact table: one row per valid card, with its 28 attributes."""
    return cards.card_tokenized(_read_tokenized_cards(spark, data_dir, now))


def card_info(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the advert URL and archived file name for each valid card."""
    return cards.card_info(_read_tokenized_cards(spark, data_dir, now))


def card_options(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the equipment items for each valid card."""
    return cards.card_options(_read_tokenized_cards(spark, data_dir, now))


def card_gallery(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the photo URLs and their positions for each valid card."""
    return cards.card_gallery(_read_tokenized_cards(spark, data_dir, now))


def card_price_history(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Explode each valid card's price history into rows of date and price."""
    return cards.card_price_history(_read_tokenized_cards(spark, data_dir, now))
