"""Tests for URL rules and trust propagation over the link graph. All hosts and pages are synthetic."""

import random
import time

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.corpus import TABLES
from forecourt.llm.link_trust import propagate_trust
from forecourt.llm.url_filter import (
    UrlRule,
    build_parent_domain_edges,
    host_links,
    classify_pages,
)
from tests.llm.corpora import rows_to_df, read_sample_rows, add_conflicting_columns

EDGES = "src string, dst string"
SEEDS = "host string, trusted boolean"


def page(page_id: int, host: str, *targets: str) -> tuple:
    return (
        page_id,
        f"https://{host}/",
        "".join(f'<a href="https://{target}/x">link</a>' for target in targets),
    )


def test_trust_and_distrust_match_dense_power_iteration(spark):
    rng, n_hosts = random.Random(0), 30
    links = [
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(90)
    ]
    links += [(1, target) for target in range(n_hosts)]
    seeds = {True: [1, 2], False: [0, 5]}
    edges_df = rows_to_df(
        spark,
        [*((str(src), str(dst)) for src, dst in links), (None, "1"), ("1", None)],
        EDGES,
    )
    seed_rows = [
        (str(host), trusted) for trusted, hosts in seeds.items() for host in hosts
    ]
    seeds_df = rows_to_df(
        spark, [*seed_rows, seed_rows[0], (None, True), ("3", None)], SEEDS
    )
    actual = sorted(
        propagate_trust(edges_df, seeds_df, 6, links_per_shard=4).collect(),
        key=lambda row: int(row.host),
    )

    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)
    for column, trusted, matrix in [
        ("trust", True, adjacency),
        ("distrust", False, adjacency.T),
    ]:
        scores = seed_scores = np.isin(np.arange(n_hosts), seeds[trusted]).astype(float)
        for _ in range(6):
            scores = (
                seed_scores
                + 0.85 * (scores / np.maximum(matrix.sum(axis=1), 1)) @ matrix
            )
        assert [row[column] for row in actual] == pytest.approx(scores.tolist())


def test_host_linking_to_blocked_host_is_blocked_unless_linked_from_trusted_host(spark):
    pages = [
        page(1, "farm.test", "bad.test"),
        page(2, "feeder.test", "farm.test"),
        page(3, "bad.test", "victim.test"),
        page(4, "victim.test"),
        page(5, "good.test", "reporter.test"),
        page(6, "reporter.test", "big-casino.test"),
        page(7, "big-casino.test"),
        page(8, "roads.test"),
    ]
    seeds_df = rows_to_df(
        spark, [("GOOD.test", True), ("bad.test", False), ("bad.test", True)], SEEDS
    )
    actual = classify_pages(
        rows_to_df(spark, pages, TABLES["pages"]), seeds=seeds_df, iterations=3
    ).collect()
    assert len(actual) == 8 and sorted(
        row.page_id for row in actual if row.verdict == "block"
    ) == [1, 2, 3, 7]


def test_seeds_and_parent_domains_apply_to_uncrawled_link_targets(spark):
    pages = [
        page(1, "farm.test", "casino.test"),
        page(2, "fan.test", "www.bad.test"),
        page(3, "reader.test", "library.test"),
    ]
    seeds_df = rows_to_df(spark, [("bad.test", False)], SEEDS)
    actual = classify_pages(
        rows_to_df(spark, pages, TABLES["pages"]), seeds=seeds_df
    ).collect()
    assert sorted((row.page_id, row.verdict) for row in actual) == [
        (1, "block"),
        (2, "block"),
        (3, "allow"),
    ]


def test_host_matching_ignores_port_userinfo_and_trailing_dot(spark):
    host_variants = [
        "bad.test:8080",
        "good.test@bad.test",
        "bad.test.",
        "a:b@bad.test.:",
    ]
    pages = [
        page(1, "farm.test", "BAD.test:443"),
        page(2, "bad.test@good.test"),
        *(page(3, h) for h in host_variants),
    ]
    seeds_df = rows_to_df(spark, [("bad.test.", False)], SEEDS)
    actual = classify_pages(
        rows_to_df(spark, pages, TABLES["pages"]), seeds=seeds_df, iterations=1
    ).collect()
    expected = dict.fromkeys(["farm.test", *host_variants], "block") | {
        "bad.test@good.test": "allow"
    }
    assert sorted((row.host, row.verdict) for row in actual) == sorted(expected.items())


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    cases = {
        "https://WWW.Example.COM/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://casino.com?q=/": ("casino.com", "", None, "block"),
        "://net/fr/\nÉ#/es/": ("net", "/fr/\nÉ", "net/fr/", "block"),
        "x://É.planet/es/?to=http://a.net/es/": ("É.planet", "/es/", None, "allow"),
        "http://a.net:80/es/"
        + "x" * 50_000: ("a.net:80", "/es/" + "x" * 50_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i or None, url, None) for i, url in enumerate(cases)] * 2
    result_df = classify_pages(
        add_conflicting_columns(rows_to_df(spark, rows, TABLES["pages"])),
        queries.URL_RULES,
        iterations=1,
    )
    assert sorted(
        (row.page_id or 0, row[1:5]) for row in result_df.collect()
    ) == sorted([*enumerate(cases.values())] * 2)


def test_host_links_include_only_followable_external_links(spark):
    html = """<A class=x HREF = 'HTTP://One.test?a'><a\nhref=//two.test><a href="//two.test/b"><a href="/own">
        <!-- <a href="//comment.test"> --><script>"<a href='//script.test'>"</script><abbr href="//tag.test">
        <a rel="external nofollow" href="//paid.test"><a href="//user.test" rel=ugc><a data-href="//data.test">"""
    pages_df = rows_to_df(
        spark,
        [(1, "http://src.test/", html + "<a <!--" * 20_000), (2, None, html)],
        TABLES["pages"],
    )
    assert sorted(map(tuple, host_links(pages_df).collect())) == [
        ("src.test", "one.test"),
        ("src.test", "two.test"),
    ]


def test_whitespace_padded_tag_does_not_cause_excessive_backtracking(spark):
    html = f'<a rel={" " * 100_000}"next" href="//one.test">'
    pages_df = rows_to_df(spark, [(1, "http://src.test/", html)], TABLES["pages"])
    start_time = time.monotonic()
    assert [row.dst for row in host_links(pages_df).collect()] == ["one.test"]
    assert time.monotonic() - start_time < 15


def test_parent_domain_edges_link_subdomains_and_skip_ip_addresses(spark):
    hosts = ["m.a.b.test", "b.test", "10.0.0.1", "", "a." * 200 + "test"]
    hosts_df = rows_to_df(spark, [(host,) for host in hosts], "host string")
    parent_edges = [("m.a.b.test", "a.b.test"), ("a.b.test", "b.test")]
    assert sorted(map(tuple, build_parent_domain_edges(hosts_df).collect())) == sorted(
        parent_edges + [edge[::-1] for edge in parent_edges]
    )


def test_empty_input_returns_no_rows_and_invalid_rule_raises(spark):
    assert (
        classify_pages(
            rows_to_df(spark, [], TABLES["pages"]), queries.URL_RULES
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="deny"):
        UrlRule("deny", "a.test")


def test_every_sample_page_gets_one_verdict(spark, data_root):
    actual = queries.url_verdicts(spark, str(data_root / "sf0.01")).collect()
    all_ids = sorted(
        row["page_id"] for row in read_sample_rows(data_root / "sf0.01", "pages")
    )
    assert sorted(row.page_id for row in actual) == all_ids
    trust_verdicts = {(row.host, row.verdict) for row in actual if row.rule is None}
    assert len(trust_verdicts) == len(dict(trust_verdicts)) and set(
        dict(trust_verdicts).values()
    ) == {"allow", "block"}
