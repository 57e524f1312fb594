"""Finder and scraper jobs that keep the advert registry in sync with site A."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forecourt.functions.utc import timestamp_literal
from forecourt.operators import discovery, frontier, outcomes, site_a
from forecourt.operators.frames import skew_join_lookup
from forecourt.operators.markup import materialize_parsed_html
from forecourt.operators.pages import get_latest_pages, search_results
from forecourt.operators.refresh import REFRESH_HOURS, due_ads, refresh_priority
from forecourt.sites import SITE_A, Site
from forecourt.sources.card_files import CardFolder
from forecourt.sources.landing import (
    filter_writable_cards,
    run_folder_name,
    write_landing,
)
from forecourt.sources.registry import Registry, Run
from forecourt.sources.snapshots import ChangeSet


def discover_ads(
    search_pages: DataFrame, registry: Registry, run: Run, site: Site = SITE_A
) -> DataFrame:
    """Register the groups and new adverts found on stored search pages, and save the remaining crawl frontier.

    Returns the new adverts as stored. Only new rows are written; existing registry data is not copied.
    """
    registry.start_run(run, "finder")
    results = materialize_parsed_html(
        search_results(search_pages, [site]), "search-results"
    )
    cells = frontier.prune_frontier(
        frontier.build_searches(search_pages, [site]), results, [site]
    )

    def build_changes() -> ChangeSet:
        groups = discovery.build_new_groups(
            results,
            registry.next_id("ad_group_id"),
            site.page_size,
            run.run_id,
            run.now,
        )
        urls = discovery.find_new_urls(results, registry.read("ads"))
        ads = discovery.build_new_ads(
            urls, groups, registry.next_id("ads_id"), run.run_id, run.now
        )
        return ChangeSet(
            replace={
                "frontier": cells,
                "frontier_progress": frontier.frontier_progress(cells),
            },
            append={"ad_groups": groups, "ads": ads},
        )

    registry.finish_run(run, build_changes)
    return registry.read_last_write("ads")


def select_due_adverts(
    registry: Registry,
    run: Run,
    refresh_hours: int = REFRESH_HOURS,
    most_urgent: int | None = None,
) -> DataFrame:
    """Start a scraper run and return the `ads_id` and `url` of due adverts, optionally only the top `most_urgent`."""
    registry.start_run(run, "scraper")
    due = due_ads(registry.read("ads"), run.now, refresh_hours)
    return (due if most_urgent is None else refresh_priority(due, most_urgent)).select(
        "ads_id", "url"
    )


def scrape_adverts(
    selected_ads: DataFrame,
    pages: DataFrame,
    registry: Registry,
    landing: CardFolder,
    run: Run,
) -> DataFrame:
    """Finish a scraper run: parse each selected advert's latest stored page, land the cards and record the outcomes.

    Adverts without a stored page remain due. Changes committed by other jobs since the selection are preserved.
    Returns one row per attempt, with `ads_id`, `url`, the outcome `ad_status` and the page's `card`.
    """
    parsed = site_a.parse_pages(
        get_latest_pages(pages, selected_ads, site_a.OVERVIEW_SELECTOR)
    )
    visited = skew_join_lookup(selected_ads, parsed, ["url"]).withColumns(
        {
            "process_log_id": lit(run.run_id).cast("long"),
            "attempted_at": timestamp_literal(run.now),
        }
    )
    attempts = materialize_parsed_html(outcomes.classify_outcomes(visited), "attempts")

    # Write cards before updating the registry so that an interrupted run loses no data. A retry
    # overwrites them, but cards from a completed run are never overwritten.
    folder = run_folder_name(run.now)
    scraped = attempts.filter(col("ad_status") == outcomes.SCRAPED).select("card.*")
    mode = "append" if registry.notes.get("last_landed_run") == folder else "overwrite"
    write_landing(filter_writable_cards(scraped), landing, folder, mode)
    registry.finish_run(
        run,
        lambda: registry.outcome_changes(attempts)._replace(
            notes={"last_landed_run": folder}
        ),
    )
    registry.merge_appends()
    return attempts


def refresh_ads(
    pages: DataFrame,
    registry: Registry,
    landing: CardFolder,
    run: Run,
    refresh_hours: int = REFRESH_HOURS,
    most_urgent: int | None = None,
) -> DataFrame:
    """Run the scraper end to end: `select_due_adverts` followed by `scrape_adverts`."""
    return scrape_adverts(
        select_due_adverts(registry, run, refresh_hours, most_urgent),
        pages,
        registry,
        landing,
        run,
    )
