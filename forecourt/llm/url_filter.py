"""Allow or block pages by URL, using a matching rule or, failing that, the host's trust scores in the link graph.

A URL that is null or has no `://` has an empty host and path. It matches no rule and is not in the link graph, so it
is allowed. A page without HTML has no links. Duplicate rows each get a verdict, but their links are deduplicated.
Other columns are ignored, and empty input produces no rows.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    bool_and,
    call_function,
    coalesce,
    col,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from forecourt.llm.link_trust import ITERATIONS, propagate_trust
from forecourt.operators.frames import skew_join_lookup
from forecourt.session import stored

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate an adult, gambling, pill-selling, advertising or spam site.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

# A non-seed host is blocked if its distrust exceeds its trust by more than this fraction of a seed's own score.
MAX_NET_DISTRUST = 0.5

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
COMMENT_OR_SCRIPT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
DOFOLLOW_HOST_PATTERN = (
    r"""(?i)<a(?=\s)(?![^<>]*\srel\s*=\s*+["']?[^"'<>=]*\b(?:nofollow|sponsored|ugc)\b)"""
    r"""[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
USERINFO_AND_PORT_PATTERN = r"(?s)^.*@|\.?(?::\d*)?\z"
DOMAIN_NAME_PATTERN = r"^(?=.{1,253}\z)[^:@]*\.[^\d.:@][^.:@]*\z"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"{self} needs a host and the verdict {ALLOW} or {BLOCK}.")

    @property
    def name(self) -> str:
        """The host and path, concatenated."""
        return self.host + self.path

    def covers(self, host: Column) -> Column:
        """Return whether `host` is the rule's host or one of its subdomains."""
        return (host == self.host) | host.endswith(f".{self.host}")


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first `://` up to a `/`, `?` or `#`, with ASCII letters lowercased."""
    return _lowercase_ascii(
        coalesce(regexp_extract(url, URL_PARTS_PATTERN, 1), lit(""))
    )


def bare_host(host: Column) -> Column:
    """Normalize a host for the link graph: lowercase it and strip any userinfo, port and trailing dot."""
    return regexp_replace(_lowercase_ascii(host), USERINFO_AND_PORT_PATTERN, "")


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to a `?` or `#`."""
    return coalesce(regexp_extract(url, URL_PARTS_PATTERN, 2), lit(""))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null. Block rules take precedence in a tie."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = [
        when(
            rule.covers(host) & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Return edges (`src`, `dst`) from each page's host to every host it links to, normalized with `bare_host`.

    Links in comments and scripts, and those marked `nofollow`, `sponsored` or `ugc`, are skipped as non-endorsements.
    """
    targets = regexp_extract_all(
        regexp_replace("html", COMMENT_OR_SCRIPT_PATTERN, ""),
        lit(DOFOLLOW_HOST_PATTERN),
        1,
    )
    src = bare_host(url_host(col("url")))
    links = pages.filter(src != "").select(
        src.alias("src"), array_distinct(targets).alias("dst")
    )
    return links.withColumn(
        "dst", explode(array_remove(transform("dst", bare_host), ""))
    )


def build_parent_domain_edges(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges between each `host` and its parent domain, recursively up to the second-level domain.

    These edges let a site's mirrors share its trust scores, while a parent of many hosts propagates little to each.
    """
    host = col("host")
    depth = size(split(host, r"\."))
    subdomains = hosts.filter(host.rlike(DOMAIN_NAME_PATTERN) & (depth > 2))
    levels = subdomains.select(host, explode(sequence(lit(3), depth)).alias("labels"))
    child, parent = (
        call_function("substring_index", host, lit("."), levels_up - col("labels"))
        for levels_up in (0, 1)
    )
    edges = [
        struct(src.alias("src"), dst.alias("dst"))
        for src, dst in ((child, parent), (parent, child))
    ]
    return levels.select(inline(array(*edges)))


def derive_seeds_from_hostnames(
    hosts: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return seed hosts: untrusted if the name contains a spam word, otherwise with `trusted` set by a host-wide rule."""
    host = col("host")
    has_spam_word = arrays_overlap(
        split(host, "[^a-z]+"), lit(list(spam_words)).cast("array<string>")
    )
    is_trusted = when(has_spam_word, False).otherwise(
        _match_longest_rule(host, lit("/"), rules)["verdict"] == ALLOW
    )
    return hosts.select(host, is_trusted.alias("trusted")).dropna()


def classify_hosts(
    edges: DataFrame,
    seeds: DataFrame,
    threshold: float = MAX_NET_DISTRUST,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return `trust`, `distrust` and `verdict` for each `host` in the graph. Seeds with conflicting labels are blocked."""
    deduplicated_seeds = seeds.groupBy("host").agg(bool_and("trusted").alias("trusted"))
    scores = propagate_trust(edges, deduplicated_seeds, iterations).join(
        deduplicated_seeds, "host", "left"
    )
    is_allowed = coalesce("trusted", col("distrust") - col("trust") <= threshold)
    return scores.select(
        "host",
        "trust",
        "distrust",
        when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
    )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    seeds: DataFrame | None = None,
    threshold: float = MAX_NET_DISTRUST,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule` and `verdict`, with its host's `trust` and `distrust`.

    `rules` are inlined in the query plan, so they suit a few hundred exceptions. Pass host lists of any size as
    `seeds` (`host`, `trusted`); they are added to those from `derive_seeds_from_hostnames`. The graph includes hosts
    that appear only as link targets, since the worst ones are seldom crawled. Rules match the host as it appears in
    the URL, while the graph uses its `bare_host`.
    """
    url = col("url")
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    normalized_host = bare_host(col("host")).alias("host")
    links = stored(host_links(pages).distinct(), "page-links")
    hosts = stored(
        parsed_urls.select(normalized_host).union(links.select("dst")).distinct(),
        "known-hosts",
    )
    all_seeds = derive_seeds_from_hostnames(hosts, rules)
    if seeds is not None:
        all_seeds = all_seeds.unionByName(
            seeds.select(normalized_host, "trusted").filter(col("host") != "")
        )
    host_scores = classify_hosts(
        links.unionByName(build_parent_domain_edges(hosts)),
        all_seeds,
        threshold,
        iterations,
    )

    rule = _match_longest_rule(col("host"), col("path"), rules)
    join_inputs = parsed_urls.withColumn(
        "node", normalized_host
    ), host_scores.withColumnRenamed("host", "node")
    return skew_join_lookup(*join_inputs, ["node"], "left").select(
        *parsed_urls.columns,
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], "verdict", lit(ALLOW)).alias("verdict"),
        *(coalesce(name, lit(0.0)).alias(name) for name in ("trust", "distrust")),
    )
