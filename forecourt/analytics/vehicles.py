"""Entity resolution for vehicles that appear in multiple adverts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    size,
)

from forecourt.analytics.listings import (
    first_observation,
    last_observation,
    observations,
)
from forecourt.functions.card_fields import usable_vin, vin
from forecourt.functions.utc import SECOND, whole_periods_between
from forecourt.operators.frames import skew_join_lookup
from forecourt.operators.graphs import connected_components
from forecourt.operators.ordering import apply_with_skew_handling, with_previous
from forecourt.session import stored

# Mileage decreases up to this size are treated as typos or estimates rather than odometer rollbacks.
ROLLBACK_MILES = 1_000

# Photos shared by more adverts than this are treated as placeholders, which do not identify a vehicle.
MAX_ADVERTS_PER_PHOTO = 10


def relisted_vehicles(cards: DataFrame) -> DataFrame:
    """Compare each relisted advert's first observation with the last observation of its VIN's previous advert."""
    columns = ("scrap_date", "price_usd", "miles", "location")
    adverts = (
        observations(cards)
        .groupBy("url")
        .agg(
            first_observation(*columns).alias("first"),
            last_observation("VIN", *columns).alias("last"),
        )
        .withColumn("VIN", usable_vin(col("last.VIN")))
        .dropna(subset=["VIN"])
    )
    current = col("first")
    previous = col("previous.last")
    order_cols = ["first.scrap_date", "url"]

    def with_previous_advert(df: DataFrame, block: Column | None) -> DataFrame:
        return with_previous(df, ["VIN"], order_cols, block, ["url", "last"])

    lagged = apply_with_skew_handling(
        stored(adverts, "adverts"), "VIN", order_cols, with_previous_advert
    )
    miles_change = current["miles"] - previous["miles"]
    is_same_dealer = (current["location"] == previous["location"]) & (
        current["location"] != ""
    )
    return lagged.filter(col("previous").isNotNull()).select(
        "url",
        "VIN",
        col("previous.url").alias("previous_url"),
        whole_periods_between(
            previous["scrap_date"], current["scrap_date"], SECOND
        ).alias("gap_seconds"),
        (current["price_usd"] - previous["price_usd"])
        .cast("long")
        .alias("price_change"),
        miles_change.alias("miles_change"),
        coalesce(miles_change < -ROLLBACK_MILES, lit(False)).alias("rollback"),
        coalesce(is_same_dealer, lit(False)).alias("same_dealer"),
    )


def _build_vin_edges(vins: DataFrame) -> DataFrame:
    """Link adverts that share a VIN to the one with the lowest URL, so the edge count is linear, not quadratic."""
    non_null_vins = vins.dropna(subset=["VIN"])
    shared_vins = (
        non_null_vins.groupBy("VIN")
        .agg(F.min("url").alias("dst"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    return skew_join_lookup(non_null_vins, shared_vins, ["VIN"]).select(
        col("url").alias("src"), "dst"
    )


def _build_photo_edges(cards: DataFrame) -> DataFrame:
    """Link adverts that share a photo to the one with the lowest URL, ignoring placeholder photos."""
    advert_photos = (
        cards.select("url", explode("gallery").alias("photo"))
        .filter(col("photo") != "")
        .distinct()
    )
    # One row over the limit is enough to detect a placeholder. Spark drops the rest map-side, before the shuffle.
    row_num = row_number().over(Window.partitionBy("photo").orderBy("url"))
    return (
        advert_photos.withColumn("place", row_num)
        .filter(col("place") <= MAX_ADVERTS_PER_PHOTO + 1)
        .groupBy("photo")
        .agg(collect_list("url").alias("urls"))
        .filter(size("urls").between(2, MAX_ADVERTS_PER_PHOTO))
        .select(explode("urls").alias("src"), array_min("urls").alias("dst"))
    )


def vehicle_clusters(cards: DataFrame) -> DataFrame:
    """Cluster adverts for the same vehicle using connected components over shared VINs and photos."""
    adverts = cards.filter(col("url").isNotNull())
    vins = stored(
        adverts.select("url", usable_vin(vin(col("labels"))).alias("VIN")).distinct(),
        "vins",
    )
    nodes = vins.select(col("url").alias("node")).distinct()
    clusters = connected_components(
        nodes, _build_vin_edges(vins).unionByName(_build_photo_edges(adverts))
    )
    return clusters.toDF("url", "cluster_url", "cluster_size")
