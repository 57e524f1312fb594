"""Track the crawl frontier: which search result pages are pending, fetched or skipped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    replace,
    sequence,
    size,
    when,
    year,
)

from forecourt.functions.utc import utc_day
from forecourt.operators.frames import union_all
from forecourt.operators.pages import fetch_order
from forecourt.session import checkpointed
from forecourt.sites import BAND_WIDTH, SITES, Site

PENDING, SKIPPED, FETCHED = 0, 1, 2

# A search is keyed by site, model year and price band. Each of its result pages is a cell in the search grid.
SEARCH_KEY = ["source_id", "year", "price_min"]
CELL_KEY = [*SEARCH_KEY, "page_num"]


def _value_by_site(sites: Sequence[Site], values: Sequence[Column | int]) -> Column:
    return coalesce(
        *(
            when(col("source_id") == site.origin, value)
            for site, value in zip(sites, values)
        )
    )


def _fill_template(template: Column, **values: Column) -> Column:
    for name, value in values.items():
        template = replace(template, lit(f"{{{name}}}"), value.cast("string"))
    return template


def _with_url_template(searches: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Add each search's `url` template, leaving only the page number as a placeholder."""
    template = _value_by_site(
        sites, [lit(site.origin + site.search_path) for site in sites]
    )
    price_min = col("price_min")
    url = _fill_template(
        template,
        year=col("year"),
        price_min=price_min,
        price_max=price_min + BAND_WIDTH - 1,
    )
    return searches.withColumn("url", url)


def _with_page_url(pages: DataFrame) -> DataFrame:
    return pages.withColumn("url", _fill_template(col("url"), page_num=col("page_num")))


def build_searches(search_pages: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Generate all searches for the sites, for model years up to the year of the latest stored page."""
    last_year = search_pages.agg(year(utc_day(F.max("fetched_at")))).first()[0] or 0

    def build_site_searches(site: Site) -> DataFrame:
        years = search_pages.sparkSession.range(
            site.first_year, max(last_year + 1, site.first_year)
        )
        price_bands = sequence(lit(0), lit(site.highest_band), lit(BAND_WIDTH))
        return years.select(
            lit(site.origin).alias("source_id"),
            col("id").cast("int").alias("year"),
            explode(price_bands).alias("price_min"),
        )

    return union_all(map(build_site_searches, sites))


def _explode_pages(searches: DataFrame, sites: Sequence[Site]) -> DataFrame:
    last_page = _value_by_site(sites, [site.max_pages for site in sites])
    return searches.withColumn("page_num", explode(sequence(lit(1), last_page)))


def search_grid(searches: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Expand each search into one row per result page, with its `url`."""
    return _with_page_url(
        _explode_pages(_with_url_template(searches, sites), sites)
    ).select(*CELL_KEY, "url")


def summarize_grid(grid: DataFrame) -> DataFrame:
    """Return the page count and the first and last page URLs for each search."""
    return grid.groupBy(SEARCH_KEY).agg(
        count("*").alias("n_pages"),
        min_by("url", "page_num").alias("first_url"),
        max_by("url", "page_num").alias("last_url"),
    )


def prune_frontier(
    searches: DataFrame, results: DataFrame, sites: Sequence[Site] = SITES
) -> DataFrame:
    """Assign each page a `state` based on its latest successful fetch in `search_results`.

    Pages with links are marked fetched. An empty page ends its search, as does a partial page on a site with a
    fixed page size; other pages from that point on are skipped. Fetch statistics are joined and checkpointed per
    search before the pages are exploded, so they are computed once and the exploded rows are never shuffled.
    """
    page_num = col("page_num")
    n_links = col("n_links")
    full_page_size = _value_by_site(sites, [site.page_size or 1 for site in sites])
    fetch_stats = (
        results.filter(
            page_num.between(
                1, _value_by_site(sites, [site.max_pages for site in sites])
            )
        )
        .groupBy(CELL_KEY)
        .agg(max_by(size("links"), fetch_order()).alias("n_links"))
        .groupBy(SEARCH_KEY)
        .agg(
            collect_list(when(n_links > 0, page_num)).alias("fetched_pages"),
            F.min(when(n_links < full_page_size, page_num)).alias("final_page"),
        )
    )
    state = (
        when(array_contains("fetched_pages", page_num), FETCHED)
        .when(page_num >= col("final_page"), SKIPPED)
        .otherwise(PENDING)
    )
    searches_with_stats = checkpointed(searches.join(fetch_stats, SEARCH_KEY, "left"))
    return _explode_pages(searches_with_stats, sites).select(
        *CELL_KEY, state.alias("state")
    )


def summarize_frontier(frontier: DataFrame) -> DataFrame:
    """Return the page counts by state and the next page to fetch for each search."""
    state = col("state")
    return frontier.groupBy(SEARCH_KEY).agg(
        count_if(state == PENDING).alias("n_pending"),
        count_if(state == SKIPPED).alias("n_skipped"),
        count_if(state == FETCHED).alias("n_fetched"),
        F.min(when(state == PENDING, col("page_num"))).alias("next_page"),
    )


def next_search_pages(frontier: DataFrame, sites: Sequence[Site] = SITES) -> DataFrame:
    """Return the fetch queue: the first pending page of each unfinished search, with its URL.

    Later pages are deferred because this page may turn out to be the last.
    """
    pending = (
        frontier.filter(col("state") == PENDING)
        .groupBy(SEARCH_KEY)
        .agg(F.min("page_num").alias("page_num"))
    )
    return _with_page_url(_with_url_template(pending, sites))


def frontier_progress(frontier: DataFrame) -> DataFrame:
    """Return the total and pending page counts and the completion percentage for each site."""
    counts = frontier.groupBy("source_id").agg(
        count("*").alias("total_cells"),
        count_if(col("state") == PENDING).alias("cells_left"),
    )
    n_completed = (col("total_cells") - col("cells_left")).cast("decimal(14,0)")
    return counts.withColumn(
        "progress", (100 * n_completed / col("total_cells")).cast("decimal(6,3)")
    )
