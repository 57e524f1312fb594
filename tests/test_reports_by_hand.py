"""Boundary-case tests for each report and monitor, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from forecourt.queries import history, market, registry, streams
from tests.html_pages import make_stored_page
from tests.support import NOW, ORIGIN_A, ORIGIN_B, advert, ago, card, write_tables

MONDAY = datetime(2023, 5, 1)
SECOND = timedelta(seconds=1)
URL = f"{ORIGIN_A}/listing/1/"


def after_monday(**offset: float) -> datetime:
    return MONDAY + timedelta(**offset)


def make_priced_card(
    url: str, price: int, scraped_at: datetime = MONDAY, miles: int = 1_000, **overrides
) -> dict:
    description = f"2021, Manual, 2.0L, Gasoline, {miles} mi. | Wagon, AWD, Red"
    return card(
        url=url,
        price_primary=f"${price:,}",
        scrap_date=scraped_at,
        description=description,
        **overrides,
    )


def visit(
    row_id: int, ads_id: int, status: int, visited_at: datetime, **overrides
) -> dict:
    return advert(
        ads_id,
        row_id=row_id,
        ad_status=status,
        change_status_date=visited_at,
        **overrides,
    )


def group(ad_group_id: int, page_num: int = 1) -> dict:
    search_cell = {"price_min": 0, "page_size": 100, "year": 2021, "page_num": page_num}
    return search_cell | {
        "ad_group_id": ad_group_id,
        "process_log_id": 1,
        "insert_date": MONDAY,
    }


@pytest.fixture
def rows_of(spark, tmp_path):
    return lambda query, **tables: sorted(
        map(tuple, query(spark, write_tables(tmp_path, **tables)).collect())
    )


def test_latest_listings_ignores_invalid_cards_and_breaks_ties_by_landed_at(rows_of):
    cards = [
        make_priced_card("a", 1),
        make_priced_card("a", 2, landed_at=after_monday(hours=1)),
        card(url="a", price_primary="Ask"),
    ]
    assert [row[7] for row in rows_of(market.latest_listings, cards=cards)] == [2]


def test_price_versions_uses_lowest_price_per_visit_and_adds_version_when_price_reverts(
    rows_of,
):
    cards = [
        make_priced_card("a", price, after_monday(days=day))
        for day, price in [(0, 5), (1, 5), (1, 9), (2, 7), (3, 5)]
    ]
    assert rows_of(market.price_versions, cards=cards) == [
        ("a", 1, 5, MONDAY, after_monday(days=2), 2),
        ("a", 2, 7, after_monday(days=2), after_monday(days=3), 1),
        ("a", 3, 5, after_monday(days=3), None, 1),
    ]


def test_price_change_log_uses_latest_card_for_each_date(rows_of):
    cards = [
        make_priced_card("a", 1, price_history="3/01/23: $0 | 3/02/23: $500 "),
        make_priced_card(
            "a",
            1,
            after_monday(days=1),
            price_history="3/02/23: $200 | 3/05/23: $200 | 3/09/23: $150 ",
        ),
    ]
    expected = [
        ("a", date(2023, 3, 2), 0, 200, None, 1),
        ("a", date(2023, 3, 9), 200, 150, -25, 4),
    ]
    assert rows_of(market.price_change_log, cards=cards) == expected


def test_weekly_price_index_matches_adverts_only_in_consecutive_calendar_weeks(rows_of):
    cards = [make_priced_card(url, 100, MONDAY - SECOND) for url in "abc"]
    cards += [
        make_priced_card("a", 50),
        make_priced_card("b", 800),
        make_priced_card("c", 1, after_monday(days=7)),
        make_priced_card("a", 25, after_monday(days=7)),
    ]
    assert rows_of(market.weekly_price_index, cards=cards) == [
        (date(2023, 5, 1), 2, 1, 1, pytest.approx(2), pytest.approx(200)),
        (date(2023, 5, 8), 1, 1, 0, pytest.approx(0.5), pytest.approx(100)),
    ]


def test_market_rollup_distinguishes_null_model_from_subtotal(spark, tmp_path):
    cards = [
        make_priced_card("a", 10),
        make_priced_card("b", 30),
        make_priced_card("c", 110, title="2021 Avrona"),
    ]
    rollup_df = market.market_rollup(spark, write_tables(tmp_path, cards=cards)).filter(
        "level in (1, 2)"
    )
    summary = {
        (row.level, row.model): (row.n_listings, row.mean_price, row.median_price)
        for row in rollup_df.collect()
    }
    assert summary == {
        (1, None): (3, 50, 30),
        (2, "Tavemis"): (2, 20, 20),
        (2, None): (1, 110, 110),
    }


def test_price_outliers_excludes_exactly_one_third_and_three_times_median(rows_of):
    cards = [make_priced_card(str(price), price) for price in (99, 100, 300, 900, 901)]
    cards += [
        make_priced_card(f"few {price}", price, title="1999 Avrona")
        for price in (1, 300, 301, 9_000)
    ]
    expected = [("901", 2021, 901, 300, 5, "high"), ("99", 2021, 99, 300, 5, "low")]
    assert rows_of(market.price_outliers, cards=cards) == expected


def test_dealer_scorecard_groups_by_trimmed_address_and_excludes_unchanged_prices_from_cuts(
    rows_of,
):
    cards = [
        make_priced_card("a", 30),
        make_priced_card("a", 20, after_monday(days=1)),
        make_priced_card("c", 5, location=" "),
    ]
    cards += [
        make_priced_card(
            "b",
            50,
            after_monday(days=day),
            location=" 1 Depot Loop ",
            title="2021 Abra",
        )
        for day in (0, 1)
    ]
    assert rows_of(market.dealer_scorecard, cards=cards) == [
        ("1 Depot Loop", 2, 70, 35, 0.5, "Abra")
    ]


def test_cross_site_price_gap_joins_case_insensitively_and_uses_latest_prices(rows_of):
    def make_site_b_card(price_usd: int, day: int) -> dict:
        text_fields = {
            "url": f"{ORIGIN_B}/a/7",
            "title": "Продаётся AVRONA Tavemis, 2021 г.",
            "description": "2021 г.",
        }
        return text_fields | {
            "price_secondary": f"≈ {price_usd} $",
            "scrap_date": after_monday(days=day),
        }

    site_b_cards = [
        make_site_b_card(10, 0),
        make_site_b_card(450, 1),
        make_site_b_card(460, 1),
    ]
    actual = rows_of(
        market.cross_site_price_gap,
        cards=[make_priced_card("a", 100), make_priced_card("b", 200)],
        site_b_cards=site_b_cards,
    )
    assert actual == [("avrona", "tavemis", 2021, 2, 1, 150, 450, 3)]


def test_comparable_listings_year_and_mileage_bounds_are_inclusive(rows_of):
    cars = {
        "a": (2021, 0),
        "b": (2022, 20_000),
        "c": (2020, 20_001),
        "d": (2023, 40_001),
    }
    cards = [
        make_priced_card(url, year, miles=miles, title=f"{year} Avrona Tavemis")
        for url, (year, miles) in cars.items()
    ]
    assert rows_of(market.comparable_listings, cards=cards) == [
        ("a", 1, "b", 20_000, 1),
        ("b", 1, "a", 20_000, -1),
    ]


def test_relisted_vehicles_flags_odometer_rollback_only_above_1000_miles(rows_of):
    cards = [
        make_priced_card("a", 9, MONDAY, 5_000),
        make_priced_card("b", 7, after_monday(hours=1), 4_000),
    ]
    cards.append(
        make_priced_card(
            "c",
            8,
            after_monday(hours=3),
            2_999,
            location="",
            labels="VIN: 0v1028veef0w4ndw4",
        )
    )
    assert [
        row[:1] + row[2:] for row in rows_of(market.relisted_vehicles, cards=cards)
    ] == [
        ("b", "a", 3_600, -2, -1_000, False, True),
        ("c", "b", 7_200, 1, -1_001, True, False),
    ]


def test_advert_lifetimes_counts_whole_days_until_first_terminal_status(rows_of):
    archive = [
        visit(1, 1, 1, ago(days=58) - SECOND),
        visit(2, 1, -1, ago(days=1)),
        visit(3, 2, -1, ago(days=58)),
    ]
    assert [
        row[4:]
        for row in rows_of(
            history.advert_lifetimes, ads=[advert(3)], ads_archive=archive
        )
    ] == [
        (2, ago(days=58) - SECOND, "delisted", 1),
        (1, ago(days=58), "bad_data", 2),
        (0, None, "open", 60),
    ]


def test_registry_as_of_includes_events_at_cutoff_timestamp(rows_of):
    ads = [advert(1, insert_date=MONDAY), advert(2, insert_date=MONDAY + SECOND)]
    archive = [
        visit(1, 3, 1, MONDAY),
        visit(2, 4, 2, MONDAY),
        visit(3, 4, 1, MONDAY + SECOND),
    ]
    actual = rows_of(history.registry_as_of, ads=ads, ads_archive=archive)
    assert [(row[0], *row[3:]) for row in actual] == [(1, 0, None), (4, 2, MONDAY)]


def test_status_transitions_measures_first_visit_from_registration_and_duplicates_as_zero(
    rows_of,
):
    timestamps = [
        after_monday(hours=-1),
        after_monday(minutes=30),
        after_monday(minutes=30),
    ]
    archive = [
        visit(row_id, 1, 2, visited_at, insert_date=after_monday(hours=-3))
        for row_id, visited_at in enumerate(timestamps)
    ]
    expected = [
        (date(2023, 4, 24), 0, 2, 1, 2, 2),
        (date(2023, 5, 1), 2, 2, 2, 0.75, 1.5),
    ]
    assert rows_of(history.status_transitions, ads_archive=archive) == expected


def test_search_cell_yield_counts_promotion_only_group_as_empty(rows_of):
    ads = [
        advert(1, ad_group_id=2),
        advert(2, ad_group_id=3, card_url="/?top"),
        advert(3, ad_group_id=99),
    ]
    tables = {
        "ad_groups": [group(group_id, group_id) for group_id in range(1, 5)],
        "ads_archive": [visit(1, 4, 1, MONDAY)],
    }
    assert rows_of(history.search_cell_yield, ads=ads, **tables) == [
        (2021, 0, 4, 2, 2, 1, 0.5, 2)
    ]


def test_daily_inventory_includes_older_adverts_and_splits_days_at_midnight(rows_of):
    archive = [
        visit(1, 2, 1, MONDAY, insert_date=MONDAY - SECOND),
        visit(2, 3, -1, after_monday(days=-9), insert_date=MONDAY),
    ]
    days = rows_of(
        history.daily_inventory,
        ads=[advert(1, insert_date=ago(days=200))],
        ads_archive=archive,
    )
    expected_active_days = [
        (date(2023, 4, 30), 1, 0, 0, 2),
        (date(2023, 5, 1), 1, 1, 1, 1),
    ]
    assert (
        len(days) == 92
        and [day for day in days if day[1:] != (0, 0, 0, 1)] == expected_active_days
    )


def test_listing_survival_counts_advert_censored_on_event_day_as_at_risk(rows_of):
    terminal_events = [(1, 59), (-1, 59), (1, 57), (1, 57)]
    archive = [
        visit(index, index, status, ago(days=days))
        for index, (status, days) in enumerate(terminal_events)
    ]
    expected = [(0, 1, 4, 1, pytest.approx(0.75)), (0, 3, 2, 2, 0)]
    assert (
        rows_of(history.listing_survival, ads_archive=archive, ad_groups=[group(1)])
        == expected
    )


def test_price_at_delisting_includes_card_scraped_at_delisting_time(rows_of):
    scrape_time_by_price = {
        999: ago(days=60) - SECOND,
        200: ago(days=60),
        150: MONDAY,
        1: MONDAY + SECOND,
    }
    tables = {
        "cards": [
            make_priced_card(URL, *observation)
            for observation in scrape_time_by_price.items()
        ],
        "ads_archive": [visit(1, 1, 1, MONDAY)],
    }
    assert rows_of(history.price_at_delisting, **tables) == [
        (1, URL, MONDAY, 200, 150, MONDAY, 25)
    ]


def test_registry_drift_tolerates_up_to_60_seconds(rows_of):
    drifts = enumerate((-61, -60, 60, 61))
    ads = [
        advert(ads_id, ad_status=2, change_status_date=after_monday(seconds=drift))
        for ads_id, drift in drifts
    ]
    archive = [
        *(visit(ads_id, ads_id, 2, MONDAY) for ads_id in range(5)),
        visit(5, 5, 1, MONDAY),
    ]
    actual = rows_of(history.registry_drift, ads=[*ads, advert(5)], ads_archive=archive)
    assert [row[:2] for row in actual] == [
        (0, "not_updated"),
        (3, "not_archived"),
        (4, "lost"),
        (5, "not_deleted"),
    ]


def test_scrapes_without_cards_excludes_scrapes_within_60_seconds_of_a_card(rows_of):
    archive = [
        visit(drift, 1, 2, after_monday(seconds=drift)) for drift in (-61, -60, 60, 61)
    ]
    actual = rows_of(
        history.scrapes_without_cards,
        ads_archive=archive,
        cards=[make_priced_card(URL, 1)],
    )
    assert [row[0] for row in actual] == [-61, 61]


def test_field_quality_counts_nulls_blanks_and_dash_placeholders_separately(rows_of):
    cards = [
        make_priced_card("a", 1, card_id=value)
        for value in (None, "", " ", " - ", "–", "--", "x", " x", "X")
    ]
    actual = rows_of(history.field_quality, cards=cards)
    assert len(actual) == 10 and (date(2023, 5, 1), "card_id", 9, 1, 2, 2, 3) in actual


def test_card_id_collisions_compares_only_full_length_vins_case_insensitively(rows_of):
    vins = {"S1": ["a" * 17, "A" * 17, "B" * 16], "S2": ["A" * 17, "B" * 17, ""]}
    cards = [
        make_priced_card(vin, 1, card_id=card_id, labels=f"VIN: {vin}")
        for card_id in vins
        for vin in vins[card_id]
    ]
    assert rows_of(history.card_id_collisions, cards=cards) == [("S2", 2, 3, 3, 1)]


def test_fetch_health_does_not_count_404_as_failure(rows_of):
    fetches = enumerate([(200, 0), (404, 1), (503, 2), (None, 3_599), (200, 3_600)])
    pages = [
        make_stored_page(
            index, "u", "", status_code=code, fetched_at=after_monday(seconds=offset)
        )
        for index, (code, offset) in fetches
    ]
    actual = rows_of(history.fetch_health, advert_pages=pages)
    assert [row[1:] for row in actual] == [
        (MONDAY, 4, 1, 1, 1, 1, 0.5),
        (after_monday(hours=1), 1, 1, 0, 0, 0, 0),
    ]


def test_run_audit_reports_zero_counts_and_null_duration_for_idle_unfinished_run(
    rows_of,
):
    end_dates = {1: after_monday(seconds=9.9), 2: None}
    runs = [
        {"process_log_id": run_id, "start_date": MONDAY, "end_date": end_date}
        for run_id, end_date in end_dates.items()
    ]
    visits = enumerate([(2, 1), (2, 1), (-1, 1), (1, None)])
    archive = [
        visit(row_id, 1, status, NOW, change_status_process_log_id=run_id)
        for row_id, (status, run_id) in visits
    ]
    actual = rows_of(
        registry.run_audit, process_log=runs, ad_groups=[group(1)], ads_archive=archive
    )
    assert [row[6:] for row in actual] == [
        (True, 9, 1, 3, 2, 0, 1),
        (False, None, 0, 0, 0, 0, 0),
    ]


def test_scrape_sessions_splits_only_on_gaps_over_30_minutes(rows_of):
    timestamps = [MONDAY, after_monday(minutes=30), after_monday(hours=1) + SECOND]
    archive = [
        visit(row_id, 1, -1, visited_at, change_status_process_log_id=7)
        for row_id, visited_at in enumerate(timestamps)
    ]
    expected = [
        (7, timestamps[0], timestamps[1], 2, 2),
        (7, timestamps[2], timestamps[2], 1, 1),
    ]
    assert rows_of(streams.stream_scrape_sessions, ads_archive=archive) == expected


def test_hourly_intake_counts_only_delays_over_one_hour_as_late(rows_of):
    landed_at = after_monday(hours=1) + SECOND
    cards = [
        make_priced_card("a", 10, MONDAY, landed_at=landed_at),
        make_priced_card("b", 20, MONDAY + SECOND, landed_at=landed_at),
    ]
    cards.append(card(scrap_date=after_monday(hours=1), price_primary="Ask"))
    expected = [(MONDAY, 2, 0, 1, 15), (after_monday(hours=1), 1, 1, 0, None)]
    assert rows_of(streams.stream_hourly_intake, cards=cards) == expected


def test_dedup_cards_drops_late_duplicates_but_keeps_different_prices(rows_of):
    cards = [
        make_priced_card("a", 10),
        make_priced_card(
            "a", 10, landed_at=after_monday(days=999), input_file_name="again"
        ),
        make_priced_card("a", 11),
    ]
    assert rows_of(streams.stream_dedup_cards, cards=cards) == [
        ("a", MONDAY, "S1001", 10),
        ("a", MONDAY, "S1001", 11),
    ]


def test_price_alerts_ignores_out_of_order_cards(rows_of):
    cards = [
        make_priced_card("a", 10),
        make_priced_card("a", 99, after_monday(days=1), landed_at=after_monday(days=3)),
        make_priced_card("a", 8, after_monday(days=2)),
    ]
    assert rows_of(streams.stream_price_alerts, cards=cards) == [
        ("a", after_monday(days=2), MONDAY, 10, 8)
    ]
