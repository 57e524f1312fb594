"""Data quality checks that detect site layout changes and inconsistencies between crawl tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    sequence,
    timestamp_seconds,
    trim,
    when,
)

from forecourt.analytics.lifecycle import archived_visit_struct
from forecourt.functions.card_fields import usable_vin
from forecourt.functions.text import EN_DASH
from forecourt.functions.urls import advert_url
from forecourt.functions.utc import HOUR, MINUTE, add_seconds, time_bucket, utc_week
from forecourt.operators.cards import tokenize, valid_cards
from forecourt.operators.outcomes import RETIRED_STATUSES, SCRAPED
from forecourt.operators.pages import HTTP_OK

# These status codes mean the advert was removed, so they do not count as fetch failures.
HTTP_GONE = (404, 410)

MONITORED_FIELDS = (
    "card_id",
    "location",
    "VIN",
    "transmission",
    "engine",
    "fuel",
    "milage",
    "body",
    "drive",
    "color",
)

# Maximum timestamp difference between two records of the same visit.
CLOCK_TOLERANCE = MINUTE


def field_quality(cards: DataFrame) -> DataFrame:
    """Count nulls, blanks, dash placeholders and distinct remaining values per ingestion week and parsed field."""
    fields = tokenize(cards).select(
        utc_week(col("landed_at")).alias("week"),
        *(trim(name).alias(name) for name in MONITORED_FIELDS),
    )
    counts = (
        fields.unpivot("week", list(MONITORED_FIELDS), "field", "value")
        .groupBy("week", "field", "value")
        .count()
    )
    value = col("value")
    missing_checks = {
        "n_null": value.isNull(),
        "n_blank": value == "",
        "n_dash": value.isin(EN_DASH, "-"),
    }
    return counts.groupBy("week", "field").agg(
        F.sum("count").alias("n_rows"),
        *(
            F.sum(when(check, col("count")).otherwise(0)).alias(name)
            for name, check in missing_checks.items()
        ),
        count_if(~value.isin("", EN_DASH, "-")).alias("n_distinct"),
    )


def fetch_health(pages: DataFrame) -> DataFrame:
    """Count fetch outcomes per page `kind` and hour to detect site outages or crawler blocking."""
    status = col("status_code")
    hour = timestamp_seconds(time_bucket(col("fetched_at"), HOUR) * HOUR)
    counts = pages.groupBy("kind", hour.alias("hour_start")).agg(
        count("*").alias("n_fetches"),
        count_if(status == HTTP_OK).alias("n_ok"),
        count_if(status.isin(*HTTP_GONE)).alias("n_gone"),
        count_if(~status.isin(HTTP_OK, *HTTP_GONE)).alias("n_refused"),
        count_if(status.isNull()).alias("n_unanswered"),
    )
    return counts.withColumn(
        "failure_share", (col("n_refused") + col("n_unanswered")) / col("n_fetches")
    )


def card_id_collisions(cards: DataFrame) -> DataFrame:
    """Return card IDs that map to multiple VINs and are therefore unsafe as join keys between lake tables."""
    card_counts = (
        valid_cards(tokenize(cards))
        .groupBy("card_id", usable_vin(col("VIN")).alias("VIN"), "url", "location")
        .count()
    )
    id_stats = card_counts.groupBy("card_id").agg(
        count_distinct("VIN").alias("n_vins"),
        F.sum("count").alias("n_cards"),
        count_distinct("url").alias("n_urls"),
        count_distinct("location").alias("n_locations"),
    )
    return id_stats.filter(col("n_vins") > 1)


def registry_drift(ads: DataFrame, archive: DataFrame) -> DataFrame:
    """Reconcile the registry with each advert's latest archived visit and return mismatches labelled by `problem`."""
    registry_state = ads.select(
        "ads_id",
        col("ad_status").alias("registry_status"),
        col("change_status_date").alias("registry_date"),
    )
    last_visit = F.max(archived_visit_struct())
    archive_state = archive.groupBy("ads_id").agg(
        last_visit["ad_status"].alias("archive_status"),
        last_visit["change_status_date"].alias("archive_date"),
    )
    status = col("registry_status")
    time = col("registry_date")
    archive_status = col("archive_status")
    archive_time = col("archive_date")
    is_stale = (
        (status != archive_status)
        | time.isNull()
        | (time < add_seconds(archive_time, -CLOCK_TOLERANCE))
    )
    is_unarchived = archive_status.isNull() | (
        time > add_seconds(archive_time, CLOCK_TOLERANCE)
    )
    problem = (
        when(status.isNull(), when(~archive_status.isin(*RETIRED_STATUSES), "lost"))
        .when(
            status.isin(*RETIRED_STATUSES) | archive_status.isin(*RETIRED_STATUSES),
            "not_deleted",
        )
        .when(archive_status.isNotNull() & is_stale, "not_updated")
        .when((status == SCRAPED) & is_unarchived, "not_archived")
    )
    joined = registry_state.join(archive_state, "ads_id", "full")
    return joined.select(
        "ads_id", problem.alias("problem"), status, time, archive_status, archive_time
    ).dropna(subset=["problem"])


def successful_scrapes(archive: DataFrame) -> DataFrame:
    """Return successful archived visits with their full `url`. Each should have produced a card."""
    return archive.filter(col("ad_status") == SCRAPED).withColumn("url", advert_url())


def scrapes_without_cards(archive: DataFrame, cards: DataFrame) -> DataFrame:
    """Return successful scrapes that have no card with the same URL and a timestamp within `CLOCK_TOLERANCE`.

    Cards are merged into one interval per URL and time bucket, and the bucket is part of the join key. Each scrape
    is therefore compared with at most two intervals, regardless of how often its URL was visited.
    """
    bucket_size = 2 * CLOCK_TOLERANCE
    start = col("start")
    end = col("end")
    scraped_at = col("change_status_date")
    intervals = (
        cards.dropna(subset=["url", "scrap_date"])
        .groupBy(
            col("url").alias("covered_url"), time_bucket(col("scrap_date"), bucket_size)
        )
        .agg(
            add_seconds(F.min("scrap_date"), -CLOCK_TOLERANCE).alias("start"),
            add_seconds(F.max("scrap_date"), CLOCK_TOLERANCE).alias("end"),
        )
        .withColumn(
            "slot",
            explode(
                sequence(time_bucket(start, bucket_size), time_bucket(end, bucket_size))
            ),
        )
    )
    keys_match = (col("url") == col("covered_url")) & (
        time_bucket(scraped_at, bucket_size) == col("slot")
    )
    unmatched = successful_scrapes(archive).join(
        intervals, keys_match & scraped_at.between(start, end), "left_anti"
    )
    return unmatched.select(
        "row_id", "ads_id", "url", "change_status_process_log_id", "change_status_date"
    )
