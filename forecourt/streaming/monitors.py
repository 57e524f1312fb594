"""Stateful streaming queries that monitor the crawl.

Cards can arrive weeks after they were scraped and must still be counted. These queries use no watermark, so
their results are independent of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    current_timestamp,
    max_by,
    session_window,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.analytics.listings import observations
from forecourt.functions.utc import HOUR, add_seconds, time_bucket
from forecourt.operators.cards import is_valid, tokenize
from forecourt.operators.outcomes import BAD_DATA
from forecourt.schemas import DOLLARS, DOUBLE, LONG, TEXT, TIMESTAMP, table
from forecourt.sources.snapshots import ChangeSet, SnapshotStore
from forecourt.streaming.runner import Schedule, commit_each_batch

MONITOR_TABLES = {
    "deliveries": table(
        url=TEXT, scrap_date=TIMESTAMP, card_id=TEXT, price_usd=DOLLARS
    ),
    "hourly_intake": table(
        hour_start=TIMESTAMP,
        n_cards=LONG,
        n_rejected=LONG,
        n_late=LONG,
        mean_price=DOUBLE,
    ),
    "scrape_sessions": table(
        process_log_id=LONG,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        n_attempts=LONG,
        n_bad=LONG,
    ),
}
SESSION_GAP = "30 minutes"


def open_monitor(spark: SparkSession, root: str) -> SnapshotStore:
    """Open the output store of a monitoring stream. Each stream requires a separate `root`."""
    return SnapshotStore(spark, root, MONITOR_TABLES)


def dedup_cards(
    cards: DataFrame, store: SnapshotStore, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate cards and append one row per visit to `deliveries`, regardless of how late they arrive.

    Uses an aggregation because `dropDuplicates` would shuffle every duplicate of a card to the same task.
    A visit is new if all of its deliveries so far have the same micro-batch timestamp.
    """
    key_columns = MONITOR_TABLES["deliveries"].names
    with_batch_time = observations(cards).select(
        *key_columns, current_timestamp().alias("batch_time")
    )
    visits = with_batch_time.groupBy(key_columns).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return commit_each_batch(
        visits.filter("is_new"),
        "update",
        store,
        schedule,
        lambda batch_df: ChangeSet(append={"deliveries": batch_df}),
    )


def hourly_intake(
    cards: DataFrame, store: SnapshotStore, schedule: Schedule
) -> StreamingQuery:
    """Maintain `hourly_intake`: total, rejected and late card counts and the mean price per scrape hour."""
    scraped_at = col("scrap_date")
    hourly_stats = (
        tokenize(cards.filter(scraped_at.isNotNull()))
        .withColumn("valid", is_valid())
        .groupBy(
            timestamp_seconds(time_bucket(scraped_at, HOUR) * HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("n_cards"),
            count_if(~col("valid")).alias("n_rejected"),
            count_if(col("landed_at") > add_seconds(scraped_at, HOUR)).alias("n_late"),
            avg(when(col("valid"), col("price_usd").cast("double"))).alias(
                "mean_price"
            ),
        )
    )

    def upsert(batch_df: DataFrame) -> ChangeSet:
        # Hourly counts only increase, so the row with the highest n_cards is the latest for its hour.
        combined = store.read("hourly_intake").unionByName(batch_df)
        latest = combined.groupBy("hour_start").agg(
            max_by(struct(*combined.columns), "n_cards").alias("row")
        )
        return ChangeSet(replace={"hourly_intake": latest.select("row.*")})

    return commit_each_batch(hourly_stats, "update", store, schedule, upsert)


def scrape_sessions(
    archive: DataFrame, store: SnapshotStore, schedule: Schedule
) -> StreamingQuery:
    """Maintain `scrape_sessions` by sessionizing each run's visits on gaps longer than `SESSION_GAP`.

    Sessions are merged within each partition before the shuffle, so even a high-volume run shuffles few rows.
    A late visit can merge two sessions, so the table is overwritten. It has at most two rows per run and hour.
    """
    visits = archive.select(
        col("change_status_process_log_id").alias("process_log_id"),
        "change_status_date",
        "ad_status",
    ).dropna(subset=["process_log_id"])
    sessions = visits.groupBy(
        "process_log_id", session_window("change_status_date", SESSION_GAP)
    ).agg(
        F.min("change_status_date").alias("first_at"),
        F.max("change_status_date").alias("last_at"),
        count("*").alias("n_attempts"),
        count_if(col("ad_status") == BAD_DATA).alias("n_bad"),
    )
    return commit_each_batch(
        sessions,
        "complete",
        store,
        schedule,
        lambda batch_df: ChangeSet(replace={"scrape_sessions": batch_df}),
    )
