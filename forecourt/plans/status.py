"""Single-row summary of the scrape backlog and market metrics, read from the live registry and lake."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from forecourt.analytics.listings import latest_listings
from forecourt.analytics.medians import price_counts, summarise_prices
from forecourt.operators.refresh import REFRESH_HOURS, due_ads
from forecourt.schemas import CHECKED_CARD
from forecourt.sources.lake import Lake
from forecourt.sources.registry import Registry


def live_status(
    registry: Registry, lake: Lake, now: datetime, refresh_hours: int = REFRESH_HOURS
) -> DataFrame:
    """Return counts of adverts, visits, due adverts, raw cards and listings, plus the mean and median listing price."""
    registry.refresh()
    ads = registry.read("ads")
    empty_cards = lake.spark.read.schema(CHECKED_CARD).parquet()
    cards = (
        lake.read_stored("card_direct")
        if lake.has_table("card_direct")
        else empty_cards
    )
    tables_to_count = {
        "n_ads": ads,
        "n_archived": registry.read("ads_archive"),
        "n_due": due_ads(ads, now, refresh_hours),
        "n_cards": cards,
    }
    mean_price = (F.sum(col("price_usd").cast("double") * col("n")) / F.sum("n")).alias(
        "mean_price"
    )
    price_summary = summarise_prices(
        price_counts(latest_listings(cards, ["price_usd"]), []), [], mean_price
    )
    return price_summary.select(
        *(
            df.groupBy().count().scalar().alias(name)
            for name, df in tables_to_count.items()
        ),
        zeroifnull("n_listings").alias("n_listings"),
        "mean_price",
        "median_price",
    )
