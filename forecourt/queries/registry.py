"""Queries for the search frontier and individual advert registry maintenance steps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.operators import audit, discovery, frontier, outcomes, refresh
from forecourt.operators.pages import search_results
from forecourt.queries.defaults import FINDER_RUN, NOW
from forecourt.session import checkpointed, new_scratch_path
from forecourt.sites import SITE_A
from forecourt.sources.registry import Registry
from forecourt.sources.tables import materialize, read_input, read_pages


def _registry(spark: SparkSession, data_dir: str) -> Registry:
    return Registry(spark, new_scratch_path(spark, "registry"), data_dir)


def _build_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    searches = frontier.build_searches(read_input(spark, data_dir, "search_pages"))
    return frontier.prune_frontier(
        searches, search_results(read_pages(spark, data_dir, "search_pages"))
    )


def _read_site_a_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_results(read_pages(spark, data_dir, "search_pages"), [SITE_A])


def _read_due_ads(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    return refresh.due_ads(read_input(spark, data_dir, "ads"), now)


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.classify_outcomes(read_input(spark, data_dir, "scrape_attempts"))


def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the search grid and URLs for both sites, then summarise by model year and price band."""
    grid = frontier.search_grid(
        frontier.build_searches(read_input(spark, data_dir, "search_pages"))
    )
    return frontier.summarize_grid(
        materialize(grid, new_scratch_path(spark, "search-grid"))
    )


def prune_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the frontier and count pending, skipped and fetched search cells by model year and price band."""
    return frontier.summarize_frontier(
        materialize(
            _build_frontier(spark, data_dir), new_scratch_path(spark, "frontier")
        )
    )


def frontier_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl progress for each site's search grid."""
    return frontier.frontier_progress(_build_frontier(spark, data_dir))


def next_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page URL to fetch for each unfinished search."""
    return frontier.next_search_pages(_build_frontier(spark, data_dir))


def register_groups(
    spark: SparkSession, data_dir: str, now: datetime = NOW, run_id: int = FINDER_RUN
) -> DataFrame:
    """Append a group to the registry for every site A search page that has results."""
    registry = _registry(spark, data_dir)
    first_id = registry.next_id("ad_group_id")
    results = checkpointed(_read_site_a_results(spark, data_dir))
    groups = discovery.build_new_groups(
        results, first_id, SITE_A.page_size, run_id, now
    )
    registry.commit(append={"ad_groups": groups})
    return groups.select("page_id", *schemas.AD_GROUPS.names)


def new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links on site A's search pages that are not in the registry."""
    return discovery.find_new_urls(
        _read_site_a_results(spark, data_dir), read_input(spark, data_dir, "ads")
    )


def due_ads(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return adverts that are new or stale enough to be scraped again."""
    return _read_due_ads(spark, data_dir, now).select(
        "ads_id", "url", "ad_status", "age_hours"
    )


def has_due_ads(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Check whether any adverts are due for scraping."""
    return refresh.has_due_ads(_read_due_ads(spark, data_dir, now))


def refresh_priority(
    spark: SparkSession, data_dir: str, now: datetime = NOW, k: int = 0
) -> DataFrame:
    """Rank due adverts by scrape priority: new adverts first, then the least recently scraped."""
    return refresh.refresh_priority(_read_due_ads(spark, data_dir, now), k)


def ads_from_group_offset(
    spark: SparkSession, data_dir: str, now: datetime = NOW, fraction: float = 0.5
) -> DataFrame:
    """Select due adverts for one worker, starting from a group ID offset."""
    return refresh.ads_from_group_offset(
        _read_due_ads(spark, data_dir, now),
        read_input(spark, data_dir, "ad_groups"),
        fraction,
    )


def classify_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scrape attempt's outcome as scraped, delisted or bad."""
    return _read_outcomes(spark, data_dir).select(
        "ads_id", "process_log_id", "attempted_at", "ad_status"
    )


def archive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an advert snapshot to the archive for each scrape attempt and return the new rows."""
    registry = _registry(spark, data_dir)
    rows = outcomes.build_archive_rows(
        registry.read("ads"),
        _read_outcomes(spark, data_dir),
        registry.next_id("row_id"),
    )
    registry.commit(append={"ads_archive": rows})
    return registry.read_last_write("ads_archive")


def retire_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered adverts, excluding any with a delisted or bad scrape outcome."""
    return outcomes.retire_ads(
        read_input(spark, data_dir, "ads"), _read_outcomes(spark, data_dir)
    )


def mark_scraped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered adverts updated with their latest successful scrape. No rows are deleted."""
    return outcomes.mark_scraped(
        read_input(spark, data_dir, "ads"), _read_outcomes(spark, data_dir)
    )


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge scrape outcomes into the registry, updating scraped adverts and deleting retired ones."""
    registry = _registry(spark, data_dir)
    registry.commit(
        replace={
            "ads": outcomes.merge_outcomes(
                registry.read("ads"), _read_outcomes(spark, data_dir)
            )
        }
    )
    return registry.read("ads")


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawler run's completion status, duration, and group and outcome counts."""
    return audit.run_audit(
        *(
            read_input(spark, data_dir, name)
            for name in ("process_log", "ad_groups", "ads_archive")
        )
    )
