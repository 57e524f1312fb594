"""Predict a fair asking price from a car's attributes."""

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, ln, when, zeroifnull

from forecourt.analytics.listings import latest_listings
from forecourt.models.features import (
    CAR_ATTRIBUTES,
    PLAUSIBLE_PRICES,
    clamp,
    is_train,
    time_split,
    with_car_features,
)
from forecourt.operators.frames import skew_join_lookup
from forecourt.session import stored

# Number of training rows at which a car model's residual correction gets half weight.
SHRINKAGE_PRIOR_COUNT = 5


def priced_listings(cards: DataFrame, *columns: str) -> DataFrame:
    """Return the latest listings that have a year, mileage and plausible price, with those fields and `columns`."""
    listings = latest_listings(
        cards, list(dict.fromkeys(("year", "miles", "price_usd", *columns)))
    )
    return listings.dropna(subset=["year", "miles"]).filter(
        col("price_usd").between(*PLAUSIBLE_PRICES)
    )


def with_fair_price(cars: DataFrame, as_of: datetime) -> DataFrame:
    """Add `predicted_price` to every row, fitting on the training rows that have a plausible price.

    Ridge regression predicts the log price. Hashed features collide on a large catalogue of car models, so
    predictions are corrected by the shrunk mean residual per make and model, using a lookup table of any size.
    """
    min_log_price, max_log_price = map(math.log, PLAUSIBLE_PRICES)
    label = when(
        is_train() & col("price_usd").between(*PLAUSIBLE_PRICES), ln("price_usd")
    )
    features_df = stored(
        with_car_features(cars, as_of).withColumn("label", label), "car-features"
    )
    train_df = features_df.dropna(subset=["label"])
    if train_df.isEmpty():
        return features_df.drop("features", "label").withColumn(
            "predicted_price", exp(lit((min_log_price + max_log_price) / 2))
        )
    regression = LinearRegression(solver="normal", regParam=0.003).fit(train_df)
    correction = F.sum(col("label") - col("prediction")) / (
        count("*") + SHRINKAGE_PRIOR_COUNT
    )
    corrections = (
        regression.transform(train_df)
        .groupBy("make", "model")
        .agg(correction.alias("correction"))
    )
    scored = skew_join_lookup(
        regression.transform(features_df), corrections, ["make", "model"], "left"
    )
    price = exp(
        clamp(
            col("prediction") + zeroifnull("correction"), min_log_price, max_log_price
        )
    )
    return scored.withColumn("predicted_price", price).drop(
        "features", "label", "prediction", "correction"
    )


def price_model(cards: DataFrame, cutoff: datetime) -> DataFrame:
    """Score every priced listing with a model trained only on listings scraped before `cutoff`."""
    listings = priced_listings(cards, *CAR_ATTRIBUTES, "scrap_date").withColumn(
        "split", time_split(cutoff)
    )
    return with_fair_price(listings, cutoff).select(
        "url", "split", "price_usd", "predicted_price"
    )
