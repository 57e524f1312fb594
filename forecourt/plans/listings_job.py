"""Maintain a table with the latest listing for each advert."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.analytics.listings import LISTING, latest_listings, merge_listings
from forecourt.sources.snapshots import SnapshotStore


def open_listings(spark: SparkSession, root: str) -> SnapshotStore:
    """Open the `listings` snapshot store. The `action` column records how the last merge affected each row."""
    return SnapshotStore(
        spark, root, {"listings": schemas.table(LISTING, action=schemas.TEXT)}
    )


def upsert_listings(cards: DataFrame, root: str) -> DataFrame:
    """Upsert landed cards into the listings table under `root` (initially empty) and return the stored table."""
    store = open_listings(cards.sparkSession, root)
    store.commit(
        replace={
            "listings": merge_listings(store.read("listings"), latest_listings(cards))
        }
    )
    return store.read("listings")
