"""Predict from an advert's first card whether it will be delisted soon."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    explode,
    lit,
    split,
)

from forecourt.analytics.listings import first_observation, observations
from forecourt.functions.urls import advert_url
from forecourt.functions.utc import DAY, timestamp_literal, add_seconds, time_bucket
from forecourt.models.features import (
    CAR_ATTRIBUTES,
    is_train,
    piecewise_linear_features,
    time_split,
    with_features,
)
from forecourt.models.valuation import with_fair_price
from forecourt.operators.outcomes import DELISTED
from forecourt.session import stored

# Piecewise-linear knots for the ratio of asking price to fair price, and for the number of photos.
MARKUP_KNOTS = (0.75, 0.92, 1.0, 1.08, 1.3)
PHOTO_KNOTS = (0, 1, 6, 20)


def _get_earliest_cards(cards: DataFrame, seen_before: datetime) -> DataFrame:
    eligible_cards = observations(cards).filter(
        col("scrap_date") < timestamp_literal(seen_before)
    )
    first_card = first_observation(
        *CAR_ATTRIBUTES, "labels", "n_photos", "price_usd", "scrap_date"
    ).alias("first")
    adverts = (
        eligible_cards.withColumn("n_photos", array_size("gallery"))
        .groupBy("url")
        .agg(first_card)
        .select("url", "first.*")
    )
    # Drop badges containing digits: they are amounts or VINs, which never recur.
    badges = F.filter(split("labels", r" *\| *"), lambda badge: ~badge.rlike("[0-9]"))
    return adverts.withColumn("badges", coalesce(badges, array())).drop("labels")


def _with_label(adverts: DataFrame, archive: DataFrame, horizon_days: int) -> DataFrame:
    first_seen_at = col("scrap_date")
    delisted_at = col("change_status_date")
    # Keep only each day's first and last delisting: a window of whole days that contains any delisting contains one of these.
    delistings = (
        archive.filter(col("ad_status") == DELISTED)
        .groupBy(advert_url().alias("url"), time_bucket(delisted_at, DAY))
        .agg(array(F.min(delisted_at), F.max(delisted_at)).alias("ends"))
        .select("url", explode("ends").alias("change_status_date"))
    )
    within_horizon = delistings.join(adverts, "url").filter(
        (delisted_at > first_seen_at)
        & (delisted_at <= add_seconds(first_seen_at, horizon_days * DAY))
    )
    delisted_urls = (
        within_horizon.select("url").distinct().withColumn("delisted", lit(True))
    )
    return adverts.join(delisted_urls, "url", "left").fillna({"delisted": False})


def quick_delisting_model(
    cards: DataFrame,
    archive: DataFrame,
    cutoff: datetime,
    now: datetime,
    horizon_days: int = 21,
) -> DataFrame:
    """Return whether each advert was `delisted` within `horizon_days` of first being seen, and the predicted `probability`.

    Only adverts first seen over `horizon_days` ago are included, and those first seen before `cutoff` are used for
    training. Features come from the first card: price relative to similar cars, number of photos and badges.
    """
    first_cards = _get_earliest_cards(
        cards, now - timedelta(days=horizon_days)
    ).withColumn("split", time_split(cutoff))
    priced_cards = with_fair_price(first_cards, cutoff)
    markup = (col("price_usd") / col("predicted_price")).alias("markup")
    labelled = _with_label(priced_cards, archive, horizon_days).select(
        "url", "split", "delisted", markup, "n_photos", "badges"
    )
    numeric_features = [
        *piecewise_linear_features(col("markup"), MARKUP_KNOTS),
        *piecewise_linear_features(col("n_photos"), PHOTO_KNOTS),
    ]
    adverts = with_features(
        stored(labelled, "labelled-adverts"), numeric_features, col("badges")
    )

    training_set = adverts.filter(is_train()).select(
        "features", col("delisted").cast("double").alias("label")
    )
    base_rate = training_set.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        probability = lit(0.5 if base_rate is None else base_rate)
    else:
        adverts = (
            LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4)
            .fit(training_set)
            .transform(adverts)
        )
        probability = vector_to_array(col("probability"))[1]
    return adverts.select("url", "split", "delisted", probability.alias("probability"))
