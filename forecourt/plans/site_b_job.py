"""Site B ETL job: convert stored search and detail pages into landed cards and CSV tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.functions.prices import price_range
from forecourt.functions.urls import LANDING_FOLDER
from forecourt.operators import site_b
from forecourt.operators.frames import skew_join_lookup
from forecourt.operators.markup import materialize_parsed_html
from forecourt.operators.pages import (
    PARSED,
    get_latest_pages,
    explode_listing_links,
    search_results,
)
from forecourt.session import run_concurrently
from forecourt.sites import SITE_B, Site
from forecourt.sources.card_files import CardFolder
from forecourt.sources.landing import write_landing
from forecourt.sources.tables import read_table, write_table

CARD_SUBFOLDER = f"{LANDING_FOLDER}site_b/json"
TABLE_SUBFOLDER = f"{LANDING_FOLDER}site_b/csv"


def site_b_etl(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    base: str,
    run_folder: str,
    site: Site = SITE_B,
) -> dict[str, DataFrame]:
    """Join each search result to the card from its latest detail page, and write the cards under `base`.

    Cards are written with their page state, partitioned by the originating search's year and price band. The tables
    in `site_b.TABLES`, plus `failed_pages` for pages without a card, are written as CSV, read back and returned.
    Each page is parsed and stored once, regardless of how many results link to it.
    """
    results = search_results(search_pages, [site])
    links = materialize_parsed_html(
        explode_listing_links(results).select("url", "year", "price_min"), "links"
    )
    parsed = materialize_parsed_html(
        site_b.parse_pages(get_latest_pages(detail_pages, links, site_b.CARD_SELECTOR)),
        "parsed-pages",
    )
    has_card = col("parse_status") == PARSED
    joined = skew_join_lookup(links, parsed.filter(has_card), ["url"])
    cards = joined.select(
        "card.*", "year", price_range(col("price_min")).alias("price_range")
    )

    tables = {name: build_table(cards) for name, build_table in site_b.TABLES.items()}
    tables["failed_pages"] = parsed.filter(~has_card).select(
        "page_id", "url", "parse_status", "missing_class"
    )
    paths = {name: f"{base}/{TABLE_SUBFOLDER}/{run_folder}/{name}" for name in tables}
    write_tasks = [
        partial(write_table, table, paths[name], "csv")
        for name, table in tables.items()
    ]
    spark = search_pages.sparkSession
    run_concurrently(
        spark,
        [
            partial(write_landing, cards, CardFolder(base, CARD_SUBFOLDER), run_folder),
            *write_tasks,
        ],
    )
    return {
        name: read_table(spark, paths[name], table.schema, "csv")
        for name, table in tables.items()
    }
