"""Select and prioritize the adverts that are due for scraping."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, try_divide, when

from forecourt.functions.urls import advert_url
from forecourt.functions.utc import (
    HOUR,
    timestamp_literal,
    add_seconds,
    whole_periods_between,
)
from forecourt.operators.ordering import number_rows
from forecourt.operators.outcomes import NEW, SCRAPED

REFRESH_HOURS = 24

# Default maximum length of the work list.
DEFAULT_LIST_LENGTH = 999_999

# Spark merges the top rows of every partition in a single task, which is only efficient for small limits.
SHORT_LIST = 1_000


def due_ads(
    ads: DataFrame, now: datetime, refresh_hours: int = REFRESH_HOURS
) -> DataFrame:
    """Return adverts that are new or were last scraped more than `refresh_hours` whole hours ago.

    Adds the absolute `url` and `age_hours`.
    """
    ads_with_age = ads.withColumns(
        {
            "url": advert_url(),
            "age_hours": whole_periods_between(
                col("change_status_date"), timestamp_literal(now), HOUR
            ),
        }
    )
    # Compare the stored date with a constant to enable Parquet predicate pushdown.
    is_stale = col("change_status_date") <= add_seconds(
        timestamp_literal(now), -(refresh_hours + 1) * HOUR
    )
    return ads_with_age.filter(
        (col("ad_status") == NEW) | ((col("ad_status") == SCRAPED) & is_stale)
    )


def has_due_ads(due_df: DataFrame) -> DataFrame:
    """Return a single row indicating whether `due_ads` found any adverts. Each task stops at its first match."""
    return due_df.limit(1).agg((count("*") > 0).alias("has_due"))


def refresh_priority(due_df: DataFrame, k: int = 0) -> DataFrame:
    """Return the top `k` rows of `due_ads`, new adverts first and then the stalest, with a one-based `priority`."""
    limit = k or DEFAULT_LIST_LENGTH
    score = when(col("ad_status") == NEW, 0.0).otherwise(
        try_divide("ad_status", col("age_hours") + 1)
    )
    scored_df = due_df.select("ads_id", "url", score.alias("score"))
    order = ["score", "ads_id"]
    if limit <= SHORT_LIST:
        scored_df = scored_df.orderBy(order).limit(limit)
    elif scored_df.count() > limit:
        # There is one score per hour of age. Use the counts per score to prune adverts beyond the limit before sorting.
        n_ahead = F.sum("count").over(Window.orderBy("score")) - col("count")
        top_scores = (
            scored_df.groupBy("score")
            .count()
            .withColumn("n_ahead", n_ahead)
            .filter(col("n_ahead") < limit)
        )
        scored_df = scored_df.filter(
            coalesce(col("score") <= top_scores.agg(F.max("score")).scalar(), lit(True))
        )
    ranked_df = number_rows(scored_df, "priority", order).filter(
        col("priority") <= limit
    )
    return ranked_df.select("ads_id", "url", "score", col("priority").cast("int"))


def ads_from_group_offset(
    due_df: DataFrame, ad_groups: DataFrame, fraction: float
) -> DataFrame:
    """Return due adverts from `fraction` of the maximum group ID onward, so that workers start at different offsets."""
    offset = ad_groups.agg(
        floor(F.max("ad_group_id") * lit(fraction).cast("decimal(16,15)")).cast("long")
    )
    ads_with_offset = due_df.select(
        "ads_id", "url", "ad_group_id", offset.scalar().alias("group_offset")
    )
    return ads_with_offset.filter(col("ad_group_id") >= col("group_offset"))
