"""Tests for the crawl frontier and the finder and scraper jobs."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from forecourt import schemas
from forecourt.plans.registry_jobs import (
    discover_ads,
    select_due_adverts,
    refresh_ads,
    scrape_adverts,
)
from forecourt.queries import cards_sql, history, jobs, registry_sql
from forecourt.queries import registry as queries
from forecourt.sources.card_files import CardFolder
from forecourt.sources.landing import read_landing
from forecourt.sources.registry import Registry, Run
from tests import brute_force
from tests.html_pages import make_search_page, make_site_a_html, make_stored_page
from tests.support import (
    NOW,
    ORIGIN_A,
    ORIGIN_B,
    advert,
    ago,
    assert_same_rows,
    make_attempt,
    card,
    make_card_file,
    make_df,
    records,
    run_sql,
    read_table_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def read_searches(any_dir) -> list[dict]:
    """Return the stored search pages in fetch order, each with its extracted links."""
    pages = sorted(
        read_table_rows(any_dir, "search_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    return [page | {"links": brute_force.extract_links(page)} for page in pages]


@pytest.fixture(scope="module")
def expected_groups(any_dir, read_searches) -> dict[int, dict]:
    first_id = (
        max(group["ad_group_id"] for group in read_table_rows(any_dir, "ad_groups")) + 1
    )
    pages_with_links = (
        page
        for page in read_searches
        if page["source_id"] == ORIGIN_A and page["links"]
    )
    return dict(enumerate(pages_with_links, first_id))


@pytest.fixture(scope="module")
def unknown_links(any_dir, expected_groups) -> dict[str, list[int]]:
    """Map each unregistered link to its group IDs, one per occurrence."""
    registered_urls = {
        row["card_url"]
        for row in read_table_rows(any_dir, "ads")
        if row["source_id"] == ORIGIN_A
    }
    group_ids_by_link = defaultdict(list)
    for group_id, page in expected_groups.items():
        for link in page["links"]:
            group_ids_by_link[link].append(group_id)
    return {
        link: group_ids
        for link, group_ids in group_ids_by_link.items()
        if link not in registered_urls
    }


def test_frontier_and_progress_match_brute_force(spark, any_dir, read_searches):
    link_counts = defaultdict(dict)
    for page in read_searches:
        if page["status_code"] == 200:
            link_counts[page["source_id"], page["year"], page["price_min"]][
                page["page_num"]
            ] = len(page["links"])
    expected, expected_progress = [], []
    for origin, first_year, n_bands, n_pages, full_page_size in [
        (ORIGIN_A, 1900, 51, 100, 100),
        (ORIGIN_B, 1901, 50, 499, 1),
    ]:
        searches = [
            (origin, year, band * 10_000)
            for year in range(first_year, 2024)
            for band in range(n_bands)
        ]
        n_pending = 0
        for search in searches:
            pages_by_state, is_exhausted = defaultdict(list), False
            for page in range(1, n_pages + 1):
                n_links = link_counts[search].get(page)
                pages_by_state[
                    (
                        "fetched"
                        if n_links
                        else "skipped" if is_exhausted or n_links == 0 else "pending"
                    )
                ].append(page)
                is_exhausted |= n_links is not None and n_links < full_page_size
            counts = [
                len(pages_by_state[state])
                for state in ("pending", "skipped", "fetched")
            ]
            expected.append(
                (*search, *counts, min(pages_by_state["pending"], default=None))
            )
            n_pending += counts[0]
        total = len(searches) * n_pages
        percent = (Decimal(100 * (total - n_pending)) / total).quantize(
            Decimal(".001"), ROUND_HALF_UP
        )
        expected_progress.append((origin, total, n_pending, percent))
    assert (
        sorted(map(tuple, queries.prune_frontier(spark, any_dir).collect())) == expected
    )
    assert (
        sorted(map(tuple, queries.frontier_progress(spark, any_dir).collect()))
        == expected_progress
    )
    next_pages = queries.next_search_pages(spark, any_dir).collect()
    assert sorted(row[:4] for row in next_pages) == [
        (*row[:3], row[-1]) for row in expected if row[-1]
    ]
    assert all(
        parse_qs(urlsplit(row.url).query)["page"] == [str(row.page_num)]
        for row in next_pages
    )


def test_partial_page_ends_pagination_but_failed_fetch_does_not(spark, tmp_path):
    pages = [
        make_search_page(1, ORIGIN_A, ["/a"] * 100),
        make_search_page(2, ORIGIN_A, [], page_num=2, status_code=503),
        make_search_page(3, ORIGIN_A, ["/a"] * 40, page_num=3),
    ]
    frontier_df = queries.prune_frontier(
        spark, write_tables(tmp_path, search_pages=pages)
    )
    assert [tuple(row) for row in frontier_df.filter("n_fetched > 0").collect()] == [
        (ORIGIN_A, 2021, 10_000, 1, 97, 2, 2)
    ]


def test_group_ids_are_assigned_in_fetch_order(spark, any_dir, expected_groups):
    expected = [
        (
            page["page_id"],
            group_id,
            page["price_min"],
            100,
            page["year"],
            page["page_num"],
            1000,
            NOW,
        )
        for group_id, page in expected_groups.items()
    ]
    assert sorted(
        map(tuple, queries.register_groups(spark, any_dir).collect())
    ) == sorted(expected)


def test_new_urls_match_brute_force(spark, any_dir, expected_groups, unknown_links):
    expected = [
        (ORIGIN_A, link, len(ids), expected_groups[ids[0]]["page_id"])
        for link, ids in unknown_links.items()
    ]
    assert sorted(map(tuple, queries.new_urls(spark, any_dir).collect())) == sorted(
        expected
    )


def test_discovered_adverts_match_brute_force(spark, any_dir, unknown_links):
    actual = records(jobs.discover_ads(spark, any_dir))
    new_ids = {row.pop("ads_id") for row in actual}
    existing_ids = {
        row["ads_id"]
        for name in ("ads", "ads_archive")
        for row in read_table_rows(any_dir, name)
    }
    assert len(new_ids - existing_ids) == len(actual)
    expected = [
        (ORIGIN_A, link, group_ids[0], 1000, NOW, None, 0, None)
        for link, group_ids in unknown_links.items()
    ]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_finder_rerun_adds_groups_but_no_adverts(spark, tmp_path):
    pages = [
        make_search_page(1, ORIGIN_A, ["/a", "/A", "/a"]),
        make_search_page(2, ORIGIN_A, []),
    ]
    pages_df = make_df(spark, pages, schemas.SEARCH_PAGE)
    assert (
        discover_ads(
            pages_df, Registry(spark, str(tmp_path)), Run(1, ago(days=1))
        ).count()
        == 2
    )
    registry = Registry(spark, str(tmp_path))
    assert discover_ads(pages_df, registry, Run(2, NOW)).count() == 0
    assert sorted(row.ad_group_id for row in registry.read("ad_groups").collect()) == [
        1,
        2,
    ]
    assert sorted(row.ads_id for row in registry.read("ads").collect()) == [1, 2]
    assert (
        registry.read("frontier").count()
        == registry.read("frontier_progress").first().total_cells
        == 124 * 51 * 100
    )
    assert [run.start_date < run.end_date for run in registry.runs().collect()] == [
        True,
        True,
    ]


def test_failed_run_is_logged_as_unfinished_and_leaves_data_unchanged(spark, tmp_path):
    seed_dir = write_tables(tmp_path / "start", ads=[advert(1)])
    pages_df = make_df(
        spark, [make_search_page(1, ORIGIN_A, ["/a"])], schemas.SEARCH_PAGE
    )
    failing_df = pages_df.filter(raise_error("lost").isNull())
    with pytest.raises(PySparkException):
        discover_ads(
            failing_df, Registry(spark, f"{tmp_path}/registry", seed_dir), Run(1, NOW)
        )
    registry = Registry(spark, f"{tmp_path}/registry")
    assert records(registry.read("ads")) == [advert(1)]
    assert [run.end_date for run in registry.runs().collect()] == [None]
    assert [
        row.ads_id for row in discover_ads(pages_df, registry, Run(1, NOW)).collect()
    ] == [2]
    assert [run.end_date is not None for run in registry.runs().collect()] == [True]


def test_scraper_outcomes_match_brute_force(spark, any_dir):
    pages = brute_force.get_latest_pages(read_table_rows(any_dir, "advert_pages"))
    expected = []
    for due_ad in run_sql(registry_sql.DUE_ADS, any_dir):
        if due_ad["url"] in pages:
            status, card = brute_force.parse_site_a_card(pages[due_ad["url"]])
            price = (
                card["price_primary"].replace("$", "").replace(",", "").strip()
                if card
                else ""
            )
            if "?" in due_ad["url"] or status == "empty":
                outcome = (1, False, None, None, None)
            elif not price.isdigit():
                outcome = (-1, False, None, None, None)
            else:
                price_min = int(price) // 10_000 * 10_000
                outcome = (
                    2,
                    True,
                    card["card_id"],
                    card["title"].split()[0],
                    f"{price_min}-{price_min + 9_999}",
                )
            expected.append((due_ad["ads_id"], due_ad["url"], *outcome))
    assert sorted(map(tuple, jobs.refresh_ads(spark, any_dir).collect())) == sorted(
        expected
    )


def test_crawl_to_lake_matches_brute_force(spark, any_dir, unknown_links, tmp_path):
    pages = brute_force.get_latest_pages(read_table_rows(any_dir, "advert_pages"))
    due_urls = [row["url"] for row in run_sql(registry_sql.DUE_ADS, any_dir)] + [
        ORIGIN_A + link for link in unknown_links
    ]
    cards = [
        brute_force.parse_site_a_card(pages[url])[1]
        for url in due_urls
        if url in pages and "?" not in url
    ]
    expected_dir = write_tables(
        tmp_path, cards=[brute_force.normalize_spaces(card) for card in cards if card]
    )
    assert_same_rows(
        jobs.crawl_to_lake(spark, any_dir),
        run_sql(cards_sql.CARD_TOKENIZED, expected_dir),
    )


def test_scraper_lands_archives_and_retires_and_rerun_is_noop(spark, tmp_path):
    seed_dir = write_tables(
        tmp_path / "start", ads=[advert(ads_id) for ads_id in (1, 2, 3, 4)]
    )
    html_by_id = {
        1: make_site_a_html(),
        2: "<h1>Sold</h1>",
        3: make_site_a_html(price="Ask"),
    }
    pages = [
        make_stored_page(ads_id, f"{ORIGIN_A}/listing/{ads_id}/", html)
        for ads_id, html in html_by_id.items()
    ]
    pages_df = make_df(spark, pages, schemas.DETAIL_PAGE)
    landing = CardFolder(str(tmp_path))
    registry = Registry(spark, f"{tmp_path}/registry", seed_dir)
    assert refresh_ads(pages_df, registry, landing, Run(5, NOW)).count() == 3
    assert refresh_ads(pages_df, registry, landing, Run(6, NOW)).count() == 0

    scraped_ad = advert(
        1, ad_status=2, change_status_process_log_id=5, change_status_date=NOW
    )
    assert_same_rows(registry.read("ads"), [scraped_ad, advert(4)])
    assert dict(
        registry.read("ads_archive").select("ads_id", "ad_status").collect()
    ) == {1: 2, 2: 1, 3: -1}
    landed_df = read_landing(spark, landing).select(
        "run", "year", "price_range", "card_id"
    )
    assert [tuple(row) for row in landed_df.collect()] == [
        ("2023-06-01-00-00-00", "2021", "30000-39999", "S7")
    ]


def test_benign_markup_and_duplicate_json_key_do_not_retire_advert(spark, tmp_path):
    html = make_site_a_html(payload='{"a": 1, "a": 2, "bodystyle": "SUV"}').replace(
        "</dt><dd>", "</dt><br><dd><b>"
    )
    pages_df = make_df(
        spark,
        [make_stored_page(1, f"{ORIGIN_A}/listing/1/", html.replace("</dd>", ""))],
        schemas.DETAIL_PAGE,
    )
    registry = Registry(
        spark, f"{tmp_path}/registry", write_tables(tmp_path / "start", ads=[advert(1)])
    )
    [outcome] = refresh_ads(
        pages_df, registry, CardFolder(str(tmp_path)), Run(5, NOW)
    ).collect()
    assert (
        outcome.card.vehicle_history
        == "Clean title: Yes | Open recall: One|See dealer "
    )
    assert [row.ad_status for row in registry.read("ads").collect()] == [2]


def test_overlapping_jobs_on_same_registry_do_not_lose_updates(spark, tmp_path):
    registry_dir = f"{tmp_path}/registry"
    seed_dir = write_tables(tmp_path / "start", ads=[advert(1), advert(2)])
    scraper_registry = Registry(spark, registry_dir, seed_dir)
    finder_registry = Registry(spark, registry_dir, seed_dir)
    scraper_run = scraper_registry.new_run("scraper", NOW)
    finder_run = finder_registry.new_run("finder", NOW)
    due_adverts = select_due_adverts(scraper_registry, scraper_run)
    search_pages = [make_search_page(1, ORIGIN_A, ["/listing/2/", "/listing/3/"])]
    discover_ads(
        make_df(spark, search_pages, schemas.SEARCH_PAGE), finder_registry, finder_run
    )
    html_by_id = {1: make_site_a_html(), 2: "<h1>Sold</h1>", 3: make_site_a_html()}
    pages = [
        make_stored_page(ads_id, f"{ORIGIN_A}/listing/{ads_id}/", html)
        for ads_id, html in html_by_id.items()
    ]
    scrape_adverts(
        due_adverts,
        make_df(spark, pages, schemas.DETAIL_PAGE),
        scraper_registry,
        CardFolder(str(tmp_path)),
        scraper_run,
    )

    registry = Registry(spark, registry_dir)
    adverts_df = registry.ads_with_visit_counts().select(
        "card_url", "ad_status", "n_archived"
    )
    assert sorted(map(tuple, adverts_df.collect())) == [
        ("/listing/1/", 2, 1),
        ("/listing/3/", 0, 0),
    ]
    assert (
        registry.read("ad_groups").count(),
        registry.read("ads_archive").count(),
    ) == (1, 2)
    runs_df = (
        registry.runs()
        .filter("end_date is not null")
        .select("process_log_id", "process_desc")
    )
    assert sorted(map(tuple, runs_df.collect())) == [(1, "scraper"), (2, "finder")]


def test_concurrent_runs_match_isolated_runs_on_sample_data(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    outcomes = dict(
        jobs.refresh_ads(spark, input_dir).select("ads_id", "ad_status").collect()
    )
    visit_counts = Counter(
        row["ads_id"] for row in read_table_rows(input_dir, "ads_archive")
    ) + Counter(outcomes.keys())
    scraped_fields = {
        "ad_status": 2,
        "change_status_process_log_id": 1001,
        "change_status_date": NOW,
    }
    expected = [
        row | {"earlier_ads_id": None, "n_archived": 0}
        for row in records(jobs.discover_ads(spark, input_dir))
    ]
    expected += [
        row
        | (scraped_fields if ads_id in outcomes else {})
        | {"earlier_ads_id": ads_id, "n_archived": visit_counts[ads_id]}
        for row in read_table_rows(input_dir, "ads")
        if outcomes.get(ads_id := row["ads_id"], 2) == 2
    ]
    expected_without_id = [
        {name: value for name, value in row.items() if name != "ads_id"}
        for row in expected
    ]
    assert_same_rows(jobs.find_while_scraping(spark, input_dir), expected_without_id)


def test_live_status_reports_metrics_after_each_job(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        ads=[advert(1), advert(2), advert(3)],
        scrape_attempts=[
            make_attempt(1),
            make_attempt(2, parse_status="empty"),
            make_attempt(4, parse_status="empty"),
        ],
        search_pages=[make_search_page(1, ORIGIN_A, ["/listing/3/", "/new"])],
        advert_pages=[
            make_stored_page(1, f"{ORIGIN_A}/listing/3/", make_site_a_html())
        ],
        cards=[
            card(url=url, price_primary=price)
            for url, price in (("a", "$100"), ("b", "$200"), ("c", "Ask"))
        ],
        card_files=[
            make_card_file("a", url="a", price_primary="$700"),
            make_card_file("d", url="d", price_primary="$300"),
        ],
    )
    assert list(map(tuple, jobs.live_status(spark, input_dir).collect())) == [
        ("start", 3, 0, 3, 3, 2, 150, 150),
        ("merged", 2, 2, 1, 3, 2, 150, 150),
        ("found", 3, 2, 2, 3, 2, 150, 150),
        ("scraped", 3, 3, 1, 3, 2, 150, 150),
        ("streamed", 3, 3, 1, 5, 3, 400, 300),
    ]


def test_rediscovered_retired_advert_gets_new_id(spark, tmp_path):
    registry = Registry(spark, f"{tmp_path}/registry")
    search_pages_df = make_df(
        spark, [make_search_page(1, ORIGIN_A, ["/a"])], schemas.SEARCH_PAGE
    )
    not_found_df = make_df(
        spark,
        [make_stored_page(1, f"{ORIGIN_A}/a", "", status_code=404)],
        schemas.DETAIL_PAGE,
    )
    discover_ads(search_pages_df, registry, Run(1, NOW))
    refresh_ads(
        not_found_df, registry, CardFolder(str(tmp_path)), Run(2, NOW), most_urgent=1
    )
    assert [
        row.ads_id
        for row in discover_ads(search_pages_df, registry, Run(3, NOW)).collect()
    ] == [2]


@pytest.mark.parametrize("short_list", [0, 1_000])
def test_refresh_priority_ranks_new_adverts_first_then_stalest(
    spark, tmp_path, monkeypatch, short_list
):
    monkeypatch.setattr("forecourt.operators.refresh.SHORT_LIST", short_list)
    scrape_times = {2: ago(hours=24, minutes=59), 3: ago(hours=25), 4: ago(hours=99)}
    ads = [
        advert(9),
        *(
            advert(ads_id, ad_status=2, change_status_date=scraped_at)
            for ads_id, scraped_at in scrape_times.items()
        ),
    ]
    input_dir = write_tables(tmp_path, ads=ads)
    for k, expected in [(0, {9: 1, 4: 2, 3: 3}), (2, {9: 1, 4: 2})]:
        assert (
            dict(
                queries.refresh_priority(spark, input_dir, k=k)
                .select("ads_id", "priority")
                .collect()
            )
            == expected
        )


def test_each_attempt_on_registered_advert_is_archived_with_new_row_id(spark, any_dir):
    expected_sql = f"""
        SELECT ads.* REPLACE (process_log_id AS change_status_process_log_id, outcomes.ad_status AS ad_status,
            attempted_at AS change_status_date)
        FROM ads JOIN ({registry_sql.CLASSIFY_OUTCOMES}) outcomes USING (ads_id)"""
    appended_df = queries.archive_outcomes(spark, any_dir)
    assert_same_rows(appended_df.drop("row_id"), run_sql(expected_sql, any_dir))
    row_id_counts = Counter(
        row["row_id"]
        for row in records(appended_df) + read_table_rows(any_dir, "ads_archive")
    )
    assert None not in row_id_counts and set(row_id_counts.values()) == {1}


def test_scrapes_without_cards_match_brute_force(spark, any_dir):
    timestamps_by_url = defaultdict(set)
    for card in read_table_rows(any_dir, "cards") + brute_force.parse_card_file_rows(
        read_table_rows(any_dir, "card_files")
    ):
        timestamps_by_url[card["url"]] |= {card["scrap_date"]} - {None}
    expected = [
        (
            row["row_id"],
            row["ads_id"],
            url,
            row["change_status_process_log_id"],
            row["change_status_date"],
        )
        for row in read_table_rows(any_dir, "ads_archive")
        for url in [row["source_id"] + row["card_url"]]
        if row["ad_status"] == 2
        and all(
            abs(timestamp - row["change_status_date"]).total_seconds() > 60
            for timestamp in timestamps_by_url[url]
        )
    ]
    assert sorted(
        map(tuple, history.scrapes_without_cards(spark, any_dir).collect())
    ) == sorted(expected)
