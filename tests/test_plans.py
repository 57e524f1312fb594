"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from forecourt.operators.cards import build_derived_tables
from forecourt.operators.frames import skew_join_lookup
from forecourt.operators.pages import get_latest_pages
from forecourt.operators.site_a import OVERVIEW_SELECTOR
from forecourt.queries import cards, history, market, pages, registry, site_b
from forecourt.schemas import CHECKED_CARD
from forecourt.session import session_settings
from forecourt.sources.tables import input_path, read_input

NARROW_QUERIES = [
    *(
        cards.card_tokenized,
        cards.card_info,
        cards.card_options,
        cards.card_gallery,
        cards.card_price_history,
    ),
    *(
        site_b.site_b_card,
        site_b.site_b_card_gallery,
        site_b.site_b_card_options,
        site_b.site_b_typed_cards,
    ),
    *(registry.due_ads, registry.classify_outcomes),
]
JOIN_QUERIES = [
    *(
        registry.new_urls,
        registry.retire_ads,
        registry.mark_scraped,
        registry.run_audit,
        registry.frontier_progress,
    ),
    *(
        history.registry_drift,
        history.scrapes_without_cards,
        history.search_cell_yield,
        history.price_at_delisting,
    ),
    *(market.comparable_listings, market.dealer_scorecard, market.cross_site_price_gap),
]


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain(query) -> str:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", NARROW_QUERIES)
def test_narrow_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(plan_of, query):
    assert not re.search("Cartesian|Broadcast|SinglePartition", plan_of(query))


def test_description_is_split_once_per_card(plan_of):
    assert plan_of(cards.card_tokenized).count("split(description") == 1


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (cards.card_gallery, {"options", "comment", "labels", "vehicle_history"}),
        (cards.title_and_price, {"description", "gallery"}),
        (market.latest_listings, {"options", "gallery", "comment"}),
        (pages.url_keys, {"html"}),
        (site_b.site_b_card, {"page_state", "options"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, query, unread):
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan_of(query))))
    )
    assert scanned_columns and not scanned_columns & unread


@pytest.mark.parametrize(
    "name", ["card_options", "card_info", "card_gallery", "card_price_history"]
)
def test_stored_cards_are_not_revalidated(plan_of, name):
    def build_derived_table(spark, input_dir):
        return build_derived_tables(
            spark.read.schema(CHECKED_CARD).parquet(input_path(input_dir, "cards"))
        )[name]

    plan = plan_of(build_derived_table)
    assert "description" not in plan and re.search(
        "PushedFilters: .*EqualTo.is_valid,true", plan
    )


def test_unused_html_is_dropped_before_shuffle(plan_of):
    def read_latest_pages(spark, input_dir):
        pages_df = read_input(spark, input_dir, "advert_pages")
        return get_latest_pages(pages_df, pages_df, OVERVIEW_SELECTOR)

    plan = plan_of(read_latest_pages)
    assert plan.index("listing-overview") < plan.index("hashpartitioning")


def test_filters_are_pushed_down_to_parquet(plan_of):
    assert re.search(
        "PushedFilters: .*LessThanOrEqual.change_status_date", plan_of(registry.due_ads)
    )
    assert re.search(
        "PushedFilters: .*EqualTo.status_code,200", plan_of(pages.extract_listing_links)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_optimization_applies_between_aggregations(spark, capsys, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(20_000, numPartitions=8).selectExpr(
        "id", "least(id, 1000) AS key"
    )
    joined_df = (
        skew_join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
        .groupBy("key")
        .sum()
    )
    assert len(joined_df.collect()) == 1_001
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_comparable_listings_applies_window_limit_before_shuffle(plan_of):
    assert "row_number(), 6, Partial" in plan_of(market.comparable_listings)
