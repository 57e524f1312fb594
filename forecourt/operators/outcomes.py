"""Classify scrape attempts and apply their outcomes to the advert registry and its archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from forecourt import schemas
from forecourt.functions.prices import parse_scraped_price
from forecourt.functions.text import first_word
from forecourt.operators.frames import skew_join_lookup
from forecourt.operators.ordering import number_rows
from forecourt.operators.pages import EMPTY, PARSED

# Values of `ad_status`. The last two remove an advert from the registry.
NEW, SCRAPED, DELISTED, BAD_DATA = 0, 2, 1, -1
RETIRED_STATUSES = (DELISTED, BAD_DATA)

# The attempt fields required to update the registry.
OUTCOME_SCHEMA = schemas.table(
    ads_id=schemas.LONG,
    process_log_id=schemas.LONG,
    attempted_at=schemas.TIMESTAMP,
    ad_status=schemas.INT,
)
VISIT_COLUMNS = ("change_status_process_log_id", "ad_status", "change_status_date")


def has_landing_keys(title: Column, price: Column) -> Column:
    """Check that a card has the first title word and integer price used in its landing folder path."""
    return first_word(title).isNotNull() & parse_scraped_price(price).isNotNull()


def is_promotion(url: Column) -> Column:
    """Check whether a URL has a query string, which indicates a promoted slot rather than an advert."""
    return url.contains("?")


def classify_outcomes(attempts: DataFrame) -> DataFrame:
    """Derive `ad_status` from each attempt's `url`, `parse_status`, `title` and `price_primary`."""
    parse_status = col("parse_status")
    outcome = (
        when(is_promotion(col("url")) | (parse_status == EMPTY), DELISTED)
        .when(
            (parse_status == PARSED)
            & has_landing_keys(col("title"), col("price_primary")),
            SCRAPED,
        )
        .otherwise(BAD_DATA)
    )
    return attempts.withColumn("ad_status", outcome)


def _outcomes_to_visits(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(
        "ads_id",
        col("process_log_id").alias("change_status_process_log_id"),
        "ad_status",
        col("attempted_at").alias("change_status_date"),
    )


def build_archive_rows(ads: DataFrame, outcomes: DataFrame, first_id: int) -> DataFrame:
    """Build one advert snapshot per attempt, with its outcome, run ID and timestamp. Unknown advert IDs are dropped."""
    snapshots = skew_join_lookup(
        _outcomes_to_visits(outcomes), ads.drop(*VISIT_COLUMNS), ["ads_id"]
    )
    return number_rows(snapshots, "row_id", start=first_id).select(
        schemas.ADS_ARCHIVE.names
    )


def select_effective_outcomes(visits: DataFrame) -> DataFrame:
    """Reduce the output of `build_archive_rows` to one outcome per advert with the same net effect.

    An outcome that retires the advert takes precedence. Otherwise the latest one is selected.
    """
    effective = F.max(
        struct(
            col("ad_status").isin(*RETIRED_STATUSES),
            _visit_order().alias("order"),
            "ad_status",
        )
    )
    return visits.groupBy("ads_id").agg(
        effective["order"]["change_status_process_log_id"].alias("process_log_id"),
        effective["order"]["change_status_date"].alias("attempted_at"),
        effective["ad_status"].alias("ad_status"),
    )


def _with_outcome_summary(ads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each advert to its aggregated attempts, adding `retired` (true if any retired it) and `last_scrape`."""
    status = col("ad_status")
    summary_df = (
        _outcomes_to_visits(outcomes)
        .groupBy("ads_id")
        .agg(
            bool_or(status.isin(*RETIRED_STATUSES)).alias("retired"),
            F.max(when(status == SCRAPED, _visit_order())).alias("last_scrape"),
        )
    )
    return ads.join(summary_df, "ads_id", "left").fillna({"retired": False})


def _visit_order() -> Column:
    return struct("change_status_date", "change_status_process_log_id")


def _apply_last_scrape(ads_with_summary: DataFrame) -> DataFrame:
    scrape = col("last_scrape")
    updates = {"ad_status": lit(SCRAPED)} | {
        name: scrape[name] for name in VISIT_COLUMNS if name != "ad_status"
    }
    is_latest = scrape >= _visit_order()
    updated_df = ads_with_summary.withColumns(
        {
            name: when(is_latest, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
    return updated_df.select(schemas.ADS.names)


def retired_ids(outcomes: DataFrame) -> DataFrame:
    """Return the distinct IDs of adverts with at least one `DELISTED` or `BAD_DATA` outcome."""
    return (
        outcomes.filter(col("ad_status").isin(*RETIRED_STATUSES))
        .select("ads_id")
        .distinct()
    )


def retire_ads(ads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Remove adverts with any `DELISTED` or `BAD_DATA` outcome from the registry."""
    return ads.join(retired_ids(outcomes), "ads_id", "left_anti")


def mark_scraped(ads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update each advert with its latest successful scrape, unless the registry already has a later visit."""
    return _apply_last_scrape(_with_outcome_summary(ads, outcomes))


def merge_outcomes(ads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Combine `retire_ads` and `mark_scraped` in one join. Attempt order and duplicates do not affect the result."""
    return _apply_last_scrape(
        _with_outcome_summary(ads, outcomes).filter(~col("retired"))
    )
