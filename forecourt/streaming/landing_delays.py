"""Join the scrape stream with the card stream to measure each card's landing delay.

Either side may arrive arbitrarily late, so no row can ever be evicted. That is too much for a state store, so
both sides are persisted as Parquet, sorted by day. A micro-batch reads back only the days that it overlaps, and
shuffles only the events that match its own URLs and time buckets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit, sequence, xxhash64
from pyspark.sql.streaming import StreamingQuery

from forecourt.analytics.quality import CLOCK_TOLERANCE, successful_scrapes
from forecourt.functions.utc import (
    DAY,
    SECOND,
    add_seconds,
    time_bucket,
    whole_periods_between,
)
from forecourt.operators.frames import filter_by_keys
from forecourt.schemas import LONG, TEXT, TIMESTAMP, table
from forecourt.sources.snapshots import ChangeSet, SnapshotStore
from forecourt.streaming.runner import Schedule, commit_each_batch

# An event is either a scrape (`row_id` and `ads_id` are set) or a card (`input_file_name` is set).
DELAY_TABLES = {
    "landing_delays": table(
        row_id=LONG, ads_id=LONG, url=TEXT, input_file_name=TEXT, delay_seconds=LONG
    ),
    "events": table(
        url=TEXT,
        at=TIMESTAMP,
        day=LONG,
        row_id=LONG,
        ads_id=LONG,
        input_file_name=TEXT,
        landed_at=TIMESTAMP,
    ),
}
SLOT_SECONDS = 4 * CLOCK_TOLERANCE


def open_delays(spark: SparkSession, root: str) -> SnapshotStore:
    """Open the store that holds `landing_delays` and the `events` that later arrivals are joined with."""
    return SnapshotStore(spark, root, DELAY_TABLES)


def _time_slots_within_tolerance(bucket_seconds: int) -> Column:
    return sequence(
        *(
            time_bucket(add_seconds(col("at"), sign * CLOCK_TOLERANCE), bucket_seconds)
            for sign in (-1, 1)
        )
    )


def _join_new_events(events: DataFrame) -> DataFrame:
    """Join scrapes to cards where either side `is_new`. The time bucket in the join key reduces skew from hot URLs."""
    event_time = col("at")
    scrapes = events.filter(col("row_id").isNotNull()).select(
        "url",
        time_bucket(event_time, SLOT_SECONDS).alias("slot"),
        "row_id",
        "ads_id",
        event_time.alias("scraped_at"),
        "is_new",
    )
    cards = events.filter(col("row_id").isNull()).select(
        "url",
        explode(_time_slots_within_tolerance(SLOT_SECONDS)).alias("slot"),
        event_time,
        "input_file_name",
        "landed_at",
        col("is_new").alias("card_is_new"),
    )
    return (
        scrapes.join(cards, ["url", "slot"])
        .filter(
            col("scraped_at").between(
                add_seconds(event_time, -CLOCK_TOLERANCE),
                add_seconds(event_time, CLOCK_TOLERANCE),
            )
        )
        .filter(col("is_new") | col("card_is_new"))
        .withColumn(
            "delay_seconds",
            whole_periods_between(col("scraped_at"), col("landed_at"), SECOND),
        )
    )


def landing_delays(
    archive: DataFrame, cards: DataFrame, store: SnapshotStore, schedule: Schedule
) -> StreamingQuery:
    """Append to `landing_delays` every scrape-card pair with the same URL and event times within `CLOCK_TOLERANCE`."""

    def build_changes(batch: DataFrame) -> ChangeSet:
        events = batch.withColumn("is_new", lit(True))
        if "events" in store.folders:
            days = (
                batch.select(explode(_time_slots_within_tolerance(DAY)).alias("day"))
                .agg(collect_set("day"))
                .first()[0]
            )
            join_keys = batch.select(
                "url", explode(_time_slots_within_tolerance(SLOT_SECONDS)).alias("slot")
            )
            prior_events = filter_by_keys(
                store.read("events").filter(col("day").isin(days)),
                xxhash64("url", time_bucket(col("at"), SLOT_SECONDS)),
                join_keys.select(xxhash64("url", "slot")),
            )
            events = events.unionByName(prior_events.withColumn("is_new", lit(False)))
        sorted_batch = batch.hint("rebalance", "day").sortWithinPartitions("day")
        return ChangeSet(
            append={"landing_delays": _join_new_events(events), "events": sorted_batch}
        )

    scrape_events = successful_scrapes(archive).select(
        "url", col("change_status_date").alias("at"), "row_id", "ads_id"
    )
    card_events = cards.select(
        "url", col("scrap_date").alias("at"), "input_file_name", "landed_at"
    )
    events = scrape_events.unionByName(card_events, allowMissingColumns=True).dropna(
        subset=["url", "at"]
    )
    return commit_each_batch(
        events.withColumn("day", time_bucket(col("at"), DAY)),
        "append",
        store,
        schedule,
        build_changes,
    )
