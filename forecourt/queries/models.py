"""Queries that train a model and score every row."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import body_styles, delisting, segments, valuation
from forecourt.queries.defaults import DELISTING_CUTOFF, NOW, TRAINING_CUTOFF
from forecourt.sources.tables import read_input


def price_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a fair asking price for each listing from its vehicle features."""
    return valuation.price_model(read_input(spark, data_dir, "cards"), cutoff)


def quick_delisting_model(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    cutoff: datetime = DELISTING_CUTOFF,
) -> DataFrame:
    """Predict the probability that an advert is delisted within three weeks, using its first card."""
    cards = read_input(spark, data_dir, "cards")
    archive = read_input(spark, data_dir, "ads_archive")
    return delisting.quick_delisting_model(cards, archive, cutoff, now)


def body_style_imputation(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a body style for each listing using a model trained on labelled listings."""
    return body_styles.body_style_imputation(
        read_input(spark, data_dir, "cards"), cutoff
    )


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into eight market segments by age, mileage and price."""
    return segments.listing_segments(read_input(spark, data_dir, "cards"))
