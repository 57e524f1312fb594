"""Approximate aggregations using fixed-size sketches, for dashboards where a full shuffle is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from forecourt.functions.card_fields import usable_vin
from forecourt.functions.urls import advert_url
from forecourt.functions.utc import utc_week
from forecourt.operators.cards import tokenize, valid_cards
from forecourt.schemas import DOLLARS

# 2^14 registers give a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_distinct_vehicles(cards: DataFrame) -> DataFrame:
    """Count valid cards and estimate distinct adverts and VINs per week. The `all` row merges the weekly sketches."""
    dated_cards = valid_cards(tokenize(cards.filter(col("scrap_date").isNotNull())))
    # HLL sketches ignore empty strings, so append a suffix to count empty URLs too.
    advert_key = concat("url", lit("#"))
    weekly_sketches = dated_cards.groupBy(
        utc_week(col("scrap_date")).cast("string").alias("week")
    ).agg(
        count("*").alias("n_cards"),
        hll_sketch_agg(advert_key, HLL_LOG_REGISTERS).alias("adverts"),
        hll_sketch_agg(usable_vin(col("VIN")), HLL_LOG_REGISTERS).alias("vehicles"),
    )
    period_sketches = weekly_sketches.withColumn(
        "week", explode(array("week", lit("all")))
    )
    return period_sketches.groupBy("week").agg(
        F.sum("n_cards").alias("n_cards"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("adverts", "vehicles")
        ),
    )


def approx_price_quantiles(
    cards: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate asking price percentiles per model year over all valid cards."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("price_usd").cast("long"), probabilities, QUANTILE_ACCURACY
    )
    return (
        valid_cards(tokenize(cards))
        .filter(col("year").isNotNull())
        .groupBy("year")
        .agg(
            count("*").alias("n_cards"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("prices"),
        )
        .select("year", "n_cards", explode("prices").alias("percent", "price"))
        .select("year", "percent", "n_cards", col("price").cast(DOLLARS))
    )


def approx_most_visited_urls(archive: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the URLs that account for more than `min_share` of all visits (heavy hitters).

    A frequent-items sketch yields at most `2 / min_share` candidates with no false negatives.
    A second pass counts only those candidates, so the raw visits are never shuffled.
    """
    visits = archive.select(advert_url().alias("url"))
    candidates = visits.freqItems(["url"], min_share / 2).select(
        explode("url_freqItems").alias("url")
    )
    return (
        visits.join(broadcast(candidates), "url", "left_semi")
        .groupBy("url")
        .agg(count("*").alias("approx_visits"))
        .withColumn("n_total", archive.groupBy().count().scalar())
        .filter(col("approx_visits") > min_share * col("n_total"))
    )
