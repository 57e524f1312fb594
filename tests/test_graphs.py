"""Tests for connected components and PageRank on pathological graphs and on advert links."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, explode, lit

from forecourt.operators import graphs
from forecourt.queries import market, site_b, site_b_sql
from forecourt.schemas import LONG, table
from forecourt.session import session_settings
from tests import brute_force
from tests.support import (
    assert_same_rows,
    card,
    make_df,
    run_sql,
    read_table_rows,
    write_tables,
)

CHAIN_EDGES = [(node, node + 1) for node in range(700)]
HUB_EDGES = [(5_000, node) for node in range(1_000, 1_400)]
IRREGULAR_EDGES = [(-1, -1), (-2, -3), (-3, -2), (-2, -3), (1_001, 5_000)]


def make_edges_df(spark, edges):
    return make_df(
        spark,
        [{"src": source, "dst": target} for source, target in edges],
        table(src=LONG, dst=LONG),
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def advert_links(any_dir):
    return [
        (link["advert_id"], link["similar_id"])
        for link in run_sql(site_b_sql.SIMILAR_ADVERTS, any_dir)
    ]


@pytest.mark.parametrize("edges_per_block", [3, 10_000])
def test_connected_components_of_long_chain_and_hub(
    spark, monkeypatch, edges_per_block
):
    monkeypatch.setattr(graphs, "BATCHES_PER_BLOCK", 1)
    edges = CHAIN_EDGES + HUB_EDGES + IRREGULAR_EDGES
    edges_df = make_edges_df(spark, edges)
    nodes_df = edges_df.select(
        explode(array("src", "dst", lit(9_999))).alias("node")
    ).distinct()
    expected = brute_force.find_connected_components({9_999}.union(*edges), edges)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_block)}
    ):
        assert collect_sorted_rows(
            graphs.connected_components(nodes_df, edges_df)
        ) == sorted(expected)


def test_page_rank_with_sharded_hub_matches_brute_force(spark):
    edges = CHAIN_EDGES[:30] + HUB_EDGES + IRREGULAR_EDGES
    assert_same_rows(
        graphs.page_rank(make_edges_df(spark, edges), links_per_shard=50),
        brute_force.page_rank(edges),
    )


def test_similar_advert_groups_match_brute_force(spark, any_dir, advert_links):
    expected = brute_force.find_connected_components(
        set().union(*advert_links), advert_links
    )
    assert collect_sorted_rows(site_b.similar_advert_groups(spark, any_dir)) == sorted(
        expected
    )


def test_similar_advert_rank_matches_brute_force(spark, any_dir, advert_links):
    ranks_df = site_b.similar_advert_rank(spark, any_dir).withColumnRenamed(
        "advert_id", "node"
    )
    assert_same_rows(ranks_df, brute_force.page_rank(advert_links))


def test_vehicle_clusters_match_brute_force(spark, any_dir):
    cards = [row for row in read_table_rows(any_dir, "cards") if row["url"] is not None]
    urls_by_vin = defaultdict(set)
    urls_by_photo = defaultdict(set)
    for row in cards:
        vin = (row["labels"] or "").partition("VIN: ")[2].partition("|")[0]
        if re.fullmatch("[A-Za-z0-9]{17}", vin):
            urls_by_vin[vin.upper()].add(row["url"])
        for photo in filter(None, row["gallery"] or []):
            urls_by_photo[photo].add(row["url"])
    url_groups = [
        *urls_by_vin.values(),
        *(urls for urls in urls_by_photo.values() if len(urls) <= 10),
    ]
    expected = brute_force.find_connected_components(
        {row["url"] for row in cards}, url_groups
    )
    assert collect_sorted_rows(market.vehicle_clusters(spark, any_dir)) == sorted(
        expected
    )


def test_vehicle_clusters_ignore_photos_shared_by_more_than_ten_adverts(
    spark, tmp_path
):
    at_limit = [
        card(url=f"a{i}", labels="", gallery=["shared", "shared"]) for i in range(10)
    ]
    over_limit = [
        card(url=f"b{i}", labels="", gallery=["placeholder"]) for i in range(11)
    ]
    clusters_df = market.vehicle_clusters(
        spark, write_tables(tmp_path, cards=at_limit + at_limit + over_limit)
    )
    assert {(url[0], size) for url, _, size in clusters_df.collect()} == {
        ("a", 10),
        ("b", 1),
    }
