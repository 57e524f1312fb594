"""Build registry rows from search results: one group per result page and one advert per new URL."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from forecourt import schemas
from forecourt.functions.utc import timestamp_literal
from forecourt.operators.ordering import number_rows
from forecourt.operators.outcomes import NEW
from forecourt.operators.pages import fetch_order, explode_listing_links

URL_KEY = ["source_id", "card_url"]


def find_new_urls(results: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the unregistered URLs in `search_results`, each with its occurrence count and first page ID."""
    links_by_url = explode_listing_links(results).groupBy(URL_KEY)
    url_stats = links_by_url.agg(
        count("*").alias("n_found"),
        F.min(fetch_order())["page_id"].alias("first_page_id"),
    )
    # Anti-join against `ads` only, not the archive, so a retired advert can be registered again.
    return url_stats.join(ads.select(URL_KEY).distinct(), URL_KEY, "left_anti")


def build_new_groups(
    results: DataFrame, first_id: int, page_size: int, run_id: int, now: datetime
) -> DataFrame:
    """Build an `ad_groups` row, plus `page_id`, for each `search_results` page with links. IDs follow fetch order."""
    nonempty_pages = results.filter(size("links") > 0).select(
        "page_id", "fetched_at", "year", "price_min", "page_num"
    )
    numbered = number_rows(
        nonempty_pages, "ad_group_id", ["fetched_at", "page_id"], first_id
    )
    return numbered.withColumns(
        {
            "page_size": lit(page_size),
            "process_log_id": lit(run_id).cast("long"),
            "insert_date": timestamp_literal(now),
        }
    )


def build_new_ads(
    urls: DataFrame, groups: DataFrame, first_id: int, run_id: int, now: datetime
) -> DataFrame:
    """Build an `ads` row per URL from `find_new_urls`, assigned to its first group from `build_new_groups`."""
    urls_with_group = urls.join(
        groups.select(col("page_id").alias("first_page_id"), "ad_group_id"),
        "first_page_id",
    )
    registration_columns = {
        "insert_process_log_id": lit(run_id).cast("long"),
        "insert_date": timestamp_literal(now),
        "change_status_process_log_id": lit(None).cast("long"),
        "ad_status": lit(NEW),
        "change_status_date": lit(None).cast(schemas.TIMESTAMP),
    }
    numbered = number_rows(urls_with_group, "ads_id", start=first_id)
    return numbered.withColumns(registration_columns).select(schemas.ADS.names)
