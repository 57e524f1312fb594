"""Emit an alert as soon as an incoming card shows that an advert's price has changed.

Each advert's latest price is stored in a table rather than in per-key Python state. Micro-batches therefore run
as plain DataFrame operations in the JVM, and a skewed advert key can be distributed across many tasks.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    percentile_approx,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.analytics.listings import observations
from forecourt.functions.utc import timestamp_literal
from forecourt.operators.frames import filter_by_keys
from forecourt.operators.ordering import (
    Running,
    apply_with_skew_handling,
    with_previous,
    with_running,
)
from forecourt.schemas import DOLLARS, LANDED_CARD, TEXT, TIMESTAMP, table
from forecourt.session import checkpointed
from forecourt.sources.snapshots import ChangeSet, SnapshotStore
from forecourt.sources.tables import read_table_stream
from forecourt.streaming.runner import Schedule, commit_each_batch

ALERT_TABLES = {
    "alerts": table(
        url=TEXT,
        scrap_date=TIMESTAMP,
        previous_scrap_date=TIMESTAMP,
        old_price=DOLLARS,
        new_price=DOLLARS,
    ),
    "last_prices": table(url=TEXT, scrap_date=TIMESTAMP, price_usd=DOLLARS),
}
PRICE_OBSERVATION_COLUMNS = ["scrap_date", "price_usd"]

# Each batch appends only the prices it updated. After this many batches, compact the table to one row per advert.
BATCHES_PER_COMPACTION = 16

MAX_CARDS = 50_000_000


def open_alerts(spark: SparkSession, root: str) -> SnapshotStore:
    """Open the store containing `alerts` and the `last_prices` state used to detect further price changes."""
    return SnapshotStore(spark, root, ALERT_TABLES)


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy("url").agg(
        F.max("scrap_date").alias("scrap_date"),
        max_by("price_usd", "scrap_date").alias("price_usd"),
    )


def filter_in_order_cards(new_cards: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Return cards that were their advert's latest visit on arrival, with the prior in-order visit as `previous`."""
    scraped_at = col("scrap_date")
    landed_at = col("landed_at")
    # Treat stored prices as cards that arrived before all others.
    min_timestamp = timestamp_literal(datetime.min)
    deliveries = new_cards.unionByName(
        last_prices.withColumn("landed_at", min_timestamp), allowMissingColumns=True
    )
    visits = (
        deliveries.groupBy("url", scraped_at)
        .agg(F.min(struct(landed_at, "input_file_name", "price_usd")).alias("first"))
        .select("url", scraped_at, "first.landed_at", "first.price_usd")
    )

    def drop_out_of_order(df: DataFrame, block: Column | None) -> DataFrame:
        """Drop visits that arrived after a more recent visit, and add `previous` to the remaining rows."""
        with_earliest = with_running(
            df,
            ["url"],
            ["scrap_date"],
            block,
            earliest=Running(F.min, landed_at, backward=True),
        )
        return with_previous(
            with_earliest.filter(landed_at == col("earliest")),
            ["url"],
            ["scrap_date"],
            block,
            PRICE_OBSERVATION_COLUMNS,
        )

    in_order_cards = apply_with_skew_handling(
        checkpointed(visits), "url", ["scrap_date"], drop_out_of_order
    )
    return in_order_cards.filter(landed_at > min_timestamp).select(
        "url", *PRICE_OBSERVATION_COLUMNS, "previous"
    )


def _compute_alert_changes(new_cards: DataFrame, store: SnapshotStore) -> ChangeSet:
    """Compute the changes to `alerts` and `last_prices` for a batch. Already processed cards have no effect."""
    last_prices = store.read("last_prices")
    matching_prices = last_prices
    if "last_prices" in store.folders:
        matching_prices = filter_by_keys(
            last_prices, xxhash64("url"), new_cards.select(xxhash64("url"))
        )
    in_order_cards = checkpointed(filter_in_order_cards(new_cards, matching_prices))
    alerts = in_order_cards.filter(
        col("price_usd") != col("previous.price_usd")
    ).select(
        "url",
        "scrap_date",
        col("previous.scrap_date").alias("previous_scrap_date"),
        col("previous.price_usd").alias("old_price"),
        col("price_usd").alias("new_price"),
    )
    new_prices = in_order_cards.drop("previous")
    if len(store.folders.get("last_prices", [])) < BATCHES_PER_COMPACTION:
        return ChangeSet(
            append={"alerts": alerts, "last_prices": _get_latest_prices(new_prices)}
        )
    return ChangeSet(
        {"last_prices": _get_latest_prices(last_prices.unionByName(new_prices))},
        {"alerts": alerts},
    )


def price_alerts(
    cards_path: str,
    store: SnapshotStore,
    schedule: Schedule,
    max_cards: int = MAX_CARDS,
    accept_late: bool = False,
) -> StreamingQuery:
    """Stream a Parquet table of cards and append every price change to `alerts`, evaluated in arrival order.

    Results do not depend on how cards are distributed across files: all pending files are read together and split
    by `landed_at` into batches of about `max_cards`. A card read after cards with a later `landed_at` could require
    retracting alerts, so it fails the query. With `accept_late`, it is processed as if it had just arrived.
    """
    landed_micros = unix_micros("landed_at")
    sort_key = struct(landed_micros, unix_micros("scrap_date"), "input_file_name")

    def process_batch(batch_df: DataFrame) -> ChangeSet:
        batch_df = checkpointed(batch_df)
        n_cards, min_key, max_key = batch_df.agg(
            count("*"), F.min(sort_key), F.max(sort_key)
        ).first()
        if not n_cards:
            return ChangeSet()
        high_water_mark = store.notes.get("reached", [])
        if list(min_key) < high_water_mark and not accept_late:
            raise ValueError(
                f"{min_key[-1]} landed before {high_water_mark[-1]}, which has been judged already."
            )
        if n_cards > max_cards:
            percentiles = [
                offset / n_cards for offset in range(max_cards, n_cards, max_cards)
            ]
            remaining_df = batch_df
            for boundary in sorted(
                set(
                    batch_df.agg(percentile_approx(landed_micros, percentiles)).first()[
                        0
                    ]
                )
            ):
                store.commit(
                    *_compute_alert_changes(
                        remaining_df.filter(landed_micros <= boundary), store
                    )
                )
                remaining_df = batch_df.filter(landed_micros > boundary)
            batch_df = remaining_df
        return _compute_alert_changes(batch_df, store)._replace(
            notes={"reached": max(list(max_key), high_water_mark)}
        )

    cards = read_table_stream(store.spark, cards_path, LANDED_CARD)
    new_cards = observations(cards).select(
        "url", *PRICE_OBSERVATION_COLUMNS, "landed_at", "input_file_name"
    )
    return commit_each_batch(new_cards, "append", store, schedule, process_batch)
