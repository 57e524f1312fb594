"""Impute missing body styles from the listings that have one."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, trim, when

from forecourt.analytics.listings import latest_listings
from forecourt.functions.text import is_missing
from forecourt.models.features import is_train, time_split
from forecourt.operators.frames import skew_join_lookup
from forecourt.session import stored

# Grouping keys for similar cars, from most to least specific.
PEER_GROUPS = (("make", "model"), ("model",), ("make",))


def _most_common_body(body_counts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    group_counts = body_counts.groupBy(*keys, "body").agg(F.sum("count").alias("count"))
    return group_counts.groupBy(*keys).agg(
        min_by("body", struct(-col("count"), "body")).alias("vote")
    )


def body_style_imputation(cards: DataFrame, cutoff: datetime) -> DataFrame:
    """Set each listing's `predicted_body` to the mode of its most specific peer group scraped before `cutoff`.

    The model is a set of lookup tables, so it scales with the car catalogue without being collected to the driver.
    """
    is_body_missing = is_missing(col("body"))
    labelled = latest_listings(
        cards, ["make", "model", "body", "scrap_date"]
    ).withColumns(
        {
            "split": when(is_body_missing, "missing").otherwise(time_split(cutoff)),
            "body": when(~is_body_missing, trim("body")),
        }
    )
    listings = stored(labelled, "listings")
    body_counts = listings.filter(is_train()).groupBy("make", "model", "body").count()
    predictions = listings.withColumn("predicted_body", lit(None).cast("string"))
    for keys in PEER_GROUPS:
        joined = skew_join_lookup(
            predictions, _most_common_body(body_counts, keys), keys, "left"
        )
        predictions = joined.withColumn(
            "predicted_body", coalesce("predicted_body", "vote")
        ).drop("vote")
    global_mode = _most_common_body(body_counts, ()).scalar()
    return predictions.select(
        "url",
        "split",
        "body",
        coalesce("predicted_body", global_mode).alias("predicted_body"),
    )
