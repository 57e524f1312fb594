"""Operators on stored pages that do not depend on the layout of a detail page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, posexplode, struct, when

from forecourt.functions.lists import take_until_null
from forecourt.operators.frames import union_all
from forecourt.operators.markup import attribute, each, first, read_html
from forecourt.session import stored
from forecourt.sites import SITES, Site

HTTP_OK = 200

# Values of `parse_status`: a card was parsed, the advert was delisted, or the page is invalid.
PARSED, EMPTY, ERROR = "ok", "empty", "error"


def prefilter_html(selector: str) -> Column:
    """Return the HTML of successful fetches that contain the selector's class name.

    Other pages yield null, so their HTML is never sent to Python workers.
    """
    css_class = selector.partition(".")[2]
    return when(
        (col("status_code") == HTTP_OK) & col("html").contains(css_class), col("html")
    )


def fetch_order() -> Column:
    """Return a sort key that orders the fetches of a URL or search cell from oldest to newest."""
    return struct("fetched_at", "page_id")


def get_latest_pages(
    pages: DataFrame, target_urls: DataFrame, selector: str = ""
) -> DataFrame:
    """Return the latest stored page for each `url` in `target_urls`, with `prefilter_html(selector)` applied.

    Pages are deduplicated using only the key columns, and the HTML is then joined on the unique `page_id`,
    so frequently fetched URLs do not cause skew. The IDs are materialized first so that Spark can
    broadcast them when the set is small and avoid shuffling the HTML.
    """
    latest_df = pages.groupBy("url").agg(
        F.max(fetch_order())["page_id"].alias("page_id")
    )
    page_ids = latest_df.join(
        target_urls.select("url").distinct(), "url", "left_semi"
    ).select("page_id")
    prefiltered_df = pages.withColumn("html", prefilter_html(selector))
    return prefiltered_df.join(stored(page_ids, "page-ids"), "page_id", "left_semi")


def select_parsed_cards(parsed_pages: DataFrame) -> DataFrame:
    """Select `page_id` and the card fields from the successfully parsed rows of a site's `parse_pages` output."""
    return parsed_pages.filter(col("parse_status") == PARSED).select(
        "page_id", "card.*"
    )


def search_results(search_pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Parse the successfully fetched search pages of `sites`, replacing their HTML with relative `links`.

    Each list is truncated at the first result without a link.
    """

    def extract_site_links(site: Site) -> DataFrame:
        site_pages = search_pages.filter(
            (col("source_id") == site.origin) & (col("status_code") == HTTP_OK)
        )
        links = each(site.result_selector, first(site.link_selector, attribute("href")))
        return read_html(
            site_pages.withColumn("html", prefilter_html(site.result_selector)),
            links,
            "links",
        )

    return union_all(map(extract_site_links, sites)).withColumn(
        "links", take_until_null(col("links"))
    )


def explode_listing_links(results: DataFrame) -> DataFrame:
    """Explode `search_results` into one row per link, with the page columns, zero-based `pos` and absolute `url`."""
    links = results.withColumnRenamed("url", "page_url").select(
        "*", posexplode("links").alias("pos", "card_url")
    )
    return links.withColumn("url", concat("source_id", "card_url")).drop("links")
