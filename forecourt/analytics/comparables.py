"""Exact k-nearest-neighbour search for comparable listings, without a pairwise self-join.

Listings at the same point (make, model, year, mileage) share the same candidates, so the search runs on distinct
points. Each point keeps its top-ranked listings and collects candidates from a window of adjacent mileages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from forecourt.analytics.listings import latest_listings
from forecourt.operators.frames import skew_join_lookup
from forecourt.session import checkpointed

MODEL = ["make", "model"]
POINT = [*MODEL, "year", "miles"]

# Distinct mileages are sorted per bucket, which bounds the window partition size even for very common models.
MILEAGE_BUCKET_SIZE = 100_000


def _candidates_by_point(listings: DataFrame, top_n: int, max_years: int) -> DataFrame:
    """Return each point's `top_n` same-mileage listings within `max_years`, ranked by year gap, then URL."""
    row_num = row_number().over(Window.partitionBy(POINT).orderBy("url"))
    # Spark applies this limit map-side, so even a hot key shuffles only a few rows per task.
    top_listings = listings.withColumn("place", row_num).filter(col("place") <= top_n)
    exploded = top_listings.withColumn(
        "shift", explode(sequence(lit(-max_years), lit(max_years)))
    )
    candidate = struct(F.abs("shift").alias("year_gap"), "url", "miles", "price_usd")
    return exploded.groupBy(
        *MODEL, (col("year") + col("shift")).alias("year"), "miles"
    ).agg(F.slice(sort_array(collect_list(candidate)), 1, top_n).alias("candidates"))


def _nearest_by_point(points: DataFrame, top_n: int, max_miles: int) -> DataFrame:
    """Return the `top_n` nearest candidates, closest first, for each point with at least one listing."""
    miles = col("miles")

    def get_bucket(mileage: Column) -> Column:
        return floor(mileage / MILEAGE_BUCKET_SIZE)

    def to_sortable_struct(candidate: Column) -> Column:
        fields = [
            candidate[name].alias(name) for name in ("year_gap", "url", "price_usd")
        ]
        return struct(F.abs(candidate["miles"] - miles).alias("miles_gap"), *fields)

    # Replicate points near a bucket boundary into adjacent buckets, where they serve only as candidates.
    buckets = sequence(
        get_bucket(greatest(miles - max_miles, lit(0))), get_bucket(miles + max_miles)
    )
    mileage_window = (
        Window.partitionBy(*MODEL, "year", "stretch")
        .orderBy(miles)
        .rowsBetween(1 - top_n, top_n - 1)
    )
    return (
        points.withColumn("stretch", explode(buckets))
        .withColumn("nearby", flatten(collect_list("candidates").over(mileage_window)))
        .filter(
            (col("stretch") == get_bucket(miles))
            & (col("candidates")[0]["year_gap"] == 0)
        )
        .select(
            *POINT,
            F.slice(
                sort_array(transform("nearby", to_sortable_struct)), 1, top_n
            ).alias("nearest"),
        )
    )


def comparable_listings(
    cards: DataFrame, k: int = 5, max_years: int = 1, max_miles: int = 20_000
) -> DataFrame:
    """Return each listing's `k` nearest neighbours of the same make and model, by mileage gap, year gap, then URL."""
    listings = checkpointed(
        latest_listings(cards, [*POINT, "price_usd"]).dropna(subset=POINT)
    )
    # Fetch one extra candidate because a listing can match itself.
    top_n = k + 1
    nearest = _nearest_by_point(
        _candidates_by_point(listings, top_n, max_years), top_n, max_miles
    )
    comparables = F.filter(
        "nearest", lambda x: (x["url"] != col("url")) & (x["miles_gap"] <= max_miles)
    )
    return (
        skew_join_lookup(listings, nearest, POINT)
        .select(
            "url",
            "price_usd",
            posexplode(F.slice(comparables, 1, k)).alias("index", "other"),
        )
        .select(
            "url",
            (col("index") + 1).alias("position"),
            col("other.url").alias("comparable_url"),
            "other.miles_gap",
            (col("other.price_usd") - col("price_usd")).cast("long").alias("price_gap"),
        )
    )
