"""Tests for parsing stored pages into links and cards."""

import json
import random
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, replace, unhex

from forecourt import schemas
from forecourt.operators import page_state, site_a, site_b
from forecourt.operators.markup import (
    TEXT_FRAGMENTS,
    attribute,
    definition,
    each,
    first,
    record,
    select,
)
from forecourt.operators.pages import select_parsed_cards, get_latest_pages
from forecourt.operators.tags import IMPLIED_END_TAGS
from forecourt.queries import pages as queries
from forecourt.sources.tables import read_input
from tests import brute_force
from tests.html_pages import (
    make_search_page,
    make_site_a_html,
    make_site_b_html,
    make_stored_page,
)
from tests.support import (
    ORIGIN_A,
    ORIGIN_B,
    ago,
    make_df,
    records,
    read_table_rows,
    write_tables,
)

# Synthetic malformed fragments used to corrupt pages.
HTML_FRAGMENTS = [
    *"<>&=\"'/\0",
    "<!--",
    "</",
    "<?",
    "<script",
    "<style>",
    "<dt>",
    "&#xD800;",
    "&#" + "9" * 5_000,
]


@pytest.mark.parametrize(
    ("html", "value", "expected"),
    [
        ('<p class="ab">1</p><p class="b  a">2</p>', first("p.a"), "2"),
        ('<p title="class=a" data-class="a">1</p><P CLASS=a>2</P>', first(".a"), "2"),
        ("<div class=a>1<div>2</div>3</div>4", first("div.a"), "123"),
        ("<div><span class=a>1</div>2", first(".a"), "1"),
        ("<div class=a>1</span>2<br>3", first(".a"), "123"),
        (
            "<p class=a>1 < 2 &amp; 3<!-- <b> --><script>x</script> &#52;</p>",
            first(".a"),
            "1 < 2 & 3 4",
        ),
        (
            "<p class=a> a <b>&nbsp;</b>b<!---->c</p>",
            first(".a", TEXT_FRAGMENTS),
            ["a", "b", "c"],
        ),
        ("<ul><li>1<li>2<ul><li>3</ul><li>4</ul>", each("li"), ["1", "23", "3", "4"]),
        (
            "<table><tr><td>1<td>2<tr><td>3</table>",
            each("tr", each("td")),
            [["1", "2"], ["3"]],
        ),
        (
            "<dl><dt>a<dd>1<dt>b</dt><dt>c</dt> <dd>3</dl>",
            each("dt", definition(TEXT_FRAGMENTS)),
            [["1"], None, ["3"]],
        ),
        (
            "<dl><dt>a</dt><br><i>?</i><dd>1<dd>2<dt>b</dl><dd>3",
            each("dt", definition(TEXT_FRAGMENTS)),
            [["1"], None],
        ),
        (
            "<dl><dt>A<dd><b>x<dt><span>B<dd>y<dt>C",
            each("dt", definition(TEXT_FRAGMENTS)),
            [["x"], ["y"], None],
        ),
        ("<tr><td><b><i>1<td>2<tr><td>3", each("tr", each("td")), [["1", "2"], ["3"]]),
        ("<div class=a></div><div class=a><b>1</b></div>", first("div.a b"), None),
        ("<b>1</b>", each("div b"), None),
        (
            '<a title="a > b" href="/?a=1&copy=2&amp;b=&#51;">',
            first("a", attribute("href")),
            "/?a=1&copy=2&b=3",
        ),
        (
            "<a href><a href='x' href='y'><a>",
            each("a", attribute("href")),
            ["", "x", None],
        ),
        ('<script id="s">a &amp; <b></SCRIPT>', first("script#s"), "a &amp; <b>"),
        ("<!-- <p class=a>never closed", first(".a"), None),
        ('<p>1</p><img src="/cut-o', each("img"), []),
    ],
)
def test_select_extracts_values_from_html(html, value, expected):
    assert select(pa.array([html]), value).to_pylist() == [expected]
    assert select(pa.array(["<p", html, None, html]).slice(1), value).to_pylist() == [
        expected,
        None,
        expected,
    ]


def test_batch_parsing_of_malformed_html_matches_standard_parser():
    # Generate random pages to cover unclosed, misnested and unmatched tags.
    rng = random.Random(4)
    tags = ["div", "b", "ul", "li", "p", "dt", "dd", "tr", "td"]
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{0}>", "</{0}>", "<{0} class='a'>{0}</{0}>", " {0}")
    ]
    fragments += [
        "<br>",
        "</br>",
        "<!-- <p> -->",
        "<script>'</p>'</script>",
        "<b title='>'>",
        "<i title='<b'>",
        "é &amp; ",
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)]
    selectors = {selector.strip("."): selector for selector in [*tags, ".a"]}
    extracted = select(
        pa.array(pages),
        record(**{key: each(selector) for key, selector in selectors.items()}),
    )
    for html, texts in zip(pages, extracted.to_pylist(), strict=True):
        root = brute_force.parse_html(html, IMPLIED_END_TAGS)
        assert texts == {
            key: [element.text for element in root.all(selector)]
            for key, selector in selectors.items()
        }, html


@pytest.mark.parametrize(
    "junk",
    ["<div>", "</div>", "<a ", '<a b="', "<!--", "<script>", "<", "<b></i>", "&", "</"],
)
def test_pathological_html_is_parsed_in_linear_time(junk):
    start_time = time.process_time()
    select(pa.array([junk * 200_000]), first("div"))
    assert time.process_time() - start_time < 5


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2_400), st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3)
        ),
        max_size=12,
    )
)
def test_corrupt_page_does_not_fail_batch_or_affect_adjacent_pages(insertions):
    for valid_html, layout in [
        (make_site_a_html(), site_a.PAGE_LAYOUT),
        (make_site_b_html(), site_b.PAGE_LAYOUT),
    ]:
        html = valid_html
        for offset, fragment in insertions:
            html = html[:offset] + fragment + html[offset:]
        extracted = select(pa.array([valid_html, html, valid_html]), layout)
        extracted.validate(full=True)
        assert extracted[0] == extracted[2]


def test_invalid_utf8_does_not_fail_job(spark):
    pages_df = make_df(
        spark, [make_stored_page(1, "u", make_site_a_html())], schemas.DETAIL_PAGE
    )
    # Inject invalid UTF-8 into both an attribute and a text node.
    corrupt_df = pages_df.withColumn(
        "html", replace("html", lit("1"), unhex(lit("FF")).cast("string"))
    )
    [card] = records(select_parsed_cards(site_a.parse_pages(corrupt_df)))
    assert (card["gallery"][0], card["location"]) == (
        "/\ufffd.jpg?a=\ufffd&b=2",
        "\ufffd Depot Loop",
    )


def test_parses_site_a_page_into_card(spark):
    pages_df = make_df(
        spark, [make_stored_page(1, "u", make_site_a_html())], schemas.DETAIL_PAGE
    )
    assert records(select_parsed_cards(site_a.parse_pages(pages_df))) == [
        {
            "page_id": 1,
            "gallery": ["/1.jpg?a=1&b=2", "/2.jpg"],
            "card_id": "S7",
            "url": "u",
            "title": "2021 Avrona Tavemis Base",
            "price_primary": "$35,987",
            "price_history": "4/23/23: $37,119 | 5/31/23: $35,987 ",
            "options": [
                {"category": "Safety", "items": ["Rear Camera", "Lane Keeping"]},
                {"category": "features", "items": ["Tow Hitch", "Tow Hitch"]},
            ],
            "vehicle_history": "Clean title: Yes | Open recall: One|See dealer ",
            "comment": "Two|keys|.|Tax & fees|extra.",
            "location": "1 Depot Loop",
            "labels": "Home Delivery| Even Price|VIN: 030018VNTEHNZ7VD4|Included warranty",
            "description": (
                "2021, 6-Speed A/T, 3.9L V6  Turbo, Gasoline (24–31 mpg), 23 303 mi. | Sedan, AWD, Silver  metallic"
            ),
            "scrap_date": ago(hours=2),
        }
    ]


def test_site_a_page_statuses(spark):
    cases = [
        (
            {"html": make_site_a_html(basics={"Stock #": "-"})},
            "ok",
            "030018VNTEHNZ7VD4",
        ),
        (
            {
                "html": make_site_a_html(
                    basics={"Stock #": "–", "MPG": None, "Engine": ""}
                )
            },
            "ok",
            "–",
        ),
        ({"html": make_site_a_html(price="Ask")}, "ok", "S7"),
        (
            {
                "html": make_site_a_html(
                    basics={"Stock #": None, "VIN": "", "Engine": None}
                )
            },
            "empty",
            None,
        ),
        ({"html": make_site_a_html(basics={"Interior color": None})}, "error", None),
        ({"html": make_site_a_html(payload='{"bodystyle": 4}')}, "error", None),
        (
            {"html": make_site_a_html(payload='{"bodystyle": "SUV", "pri')},
            "error",
            None,
        ),
        ({"html": make_site_a_html(payload='{"bodystyle": "SUV"} x')}, "error", None),
        (
            {"html": make_site_a_html(payload='{"bodystyle": "SUV"}, "x": 1')},
            "error",
            None,
        ),
        (
            {
                "html": make_site_a_html(
                    payload='{"a": 1, "a": 2, "bodystyle": 4, "bodystyle": "SUV"}'
                )
            },
            "ok",
            "S7",
        ),
        (
            {"html": make_site_a_html().replace("</dt><dd>", "</dt><br><dd>")},
            "ok",
            "S7",
        ),
        ({"status_code": 404}, "empty", None),
        ({"status_code": None}, "error", None),
        ({"html": None}, "empty", None),
    ]
    pages = [
        make_stored_page(page_id, "u", make_site_a_html()) | case[0]
        for page_id, case in enumerate(cases)
    ]
    parsed_df = site_a.parse_pages(make_df(spark, pages, schemas.DETAIL_PAGE)).orderBy(
        "page_id"
    )
    assert [
        tuple(row) for row in parsed_df.select("parse_status", "card_id").collect()
    ] == [case[1:] for case in cases]


def test_site_a_pages_match_brute_force(spark, any_dir):
    def build_expected_row(page: dict) -> dict:
        status, card = brute_force.parse_site_a_card(page)
        summary_fields = {
            name: card and card[name] for name in ("card_id", "title", "price_primary")
        }
        return {
            "page_id": page["page_id"],
            "parse_status": status,
            **summary_fields,
            "card": brute_force.normalize_spaces(card),
        }

    parsed_df = site_a.parse_pages(read_input(spark, any_dir, "advert_pages")).drop(
        "url"
    )
    pages = sorted(
        read_table_rows(any_dir, "advert_pages"), key=lambda page: page["page_id"]
    )
    for row, page in zip(records(parsed_df.orderBy("page_id")), pages, strict=True):
        assert row == build_expected_row(page)


def test_parses_site_b_page_into_card_with_page_state(spark):
    pages_df = make_df(
        spark, [make_stored_page(1, "u", make_site_b_html())], schemas.DETAIL_PAGE
    )
    [card] = records(select_parsed_cards(site_b.parse_pages(pages_df)))
    assert card["price_primary"] == "104 980 р."
    assert card["labels"] == "Top|VIN"
    assert card["gallery"] == ["/0.jpeg", "/1.jpeg"]
    assert card["comment"] == 'Торг у капота.|Салон|"как новый".'
    assert card["options"][1] == {"category": "Защита", "items": []}
    assert json.loads(card["page_state"]) == {"note": "<b>a &amp; b</b>"}


def test_site_b_pages_match_brute_force(spark, any_dir):
    parsed_df = site_b.parse_pages(read_input(spark, any_dir, "site_b_pages"))
    parsed_df = parsed_df.withColumn("card", parsed_df["card"].dropFields("page_state"))
    pages = sorted(
        read_table_rows(any_dir, "site_b_pages"), key=lambda page: page["page_id"]
    )
    for row, page in zip(records(parsed_df.orderBy("page_id")), pages, strict=True):
        assert (
            row["parse_status"],
            row["missing_class"],
            row["card"],
        ) == brute_force.parse_site_b_card(page)


def test_link_extraction_stops_at_first_result_without_link(spark, tmp_path):
    pages = [
        make_search_page(1, ORIGIN_A, ["/a", "/a", None, "/b"]),
        make_search_page(2, ORIGIN_B, ["/c"]),
        make_search_page(3, ORIGIN_A, ["/d"], status_code=503),
    ]
    links_df = queries.extract_listing_links(
        spark, write_tables(tmp_path, search_pages=pages)
    )
    assert sorted(map(tuple, links_df.select("page_id", "pos", "url").collect())) == [
        (1, 0, f"{ORIGIN_A}/a"),
        (1, 1, f"{ORIGIN_A}/a"),
        (2, 0, f"{ORIGIN_B}/c"),
    ]


def test_links_match_brute_force(spark, any_dir):
    expected = [
        (page["page_id"], pos, page["source_id"], page["url"], page["source_id"] + link)
        for page in read_table_rows(any_dir, "search_pages")
        for pos, link in enumerate(brute_force.extract_links(page))
    ]
    assert sorted(
        map(tuple, queries.extract_listing_links(spark, any_dir).collect())
    ) == sorted(expected)


def test_latest_page_is_selected_by_fetch_time_then_id(spark):
    pages = [
        make_stored_page(9, "a", "", fetched_at=ago(hours=5)),
        make_stored_page(2, "a", ""),
        make_stored_page(3, "a", None, status_code=None),
        make_stored_page(4, "unwanted", ""),
    ]
    urls_df = make_df(
        spark,
        [{"url": "a"}, {"url": "a"}, {"url": "never fetched"}],
        schemas.texts("url"),
    )
    assert [
        row.page_id
        for row in get_latest_pages(
            make_df(spark, pages, schemas.DETAIL_PAGE), urls_df
        ).collect()
    ] == [3]


def test_page_state_accepts_valid_json_and_rejects_malformed_input(spark):
    advert = {
        "id": 1,
        "publicUrl": "u",
        "photos": [{"a": 1.5}, None],
        "properties": [{"name": "year", "value": 2020}],
    }
    state = json.dumps(
        {
            "props": {
                "initialState": {"advert": {"advert": advert, "similarAdverts": []}}
            }
        }
    )
    # Synthetic edge cases and malformed variants of a valid page state.
    duplicate_key_states = [
        '{"x": 1, "x": {"y": 2, "y": 3},' + state[1:],
        state.replace('"id"', '"id": 9, "id"'),
    ]
    valid_states = [state, f" {state}\n", *duplicate_key_states]
    suffixes = [
        "} junk",
        ',"x":1',
        ",{}",
        "]}",
        ',"complete":true} junk',
        f'],"list":[{{}},{state}',
        " x",
    ]
    invalid_states = [
        *(state + suffix for suffix in suffixes),
        state.replace('"', "'"),
        f"[{state}]",
        json.dumps(state),
    ]
    cards_df = make_df(
        spark,
        [{"url": text, "page_state": text} for text in valid_states + invalid_states],
        schemas.SITE_B_CARD,
    )
    rows = page_state.extract_page_state(cards_df).collect()
    adverts = {row.url: (row.advert_id, json.loads(row.advert_json)) for row in rows}
    assert adverts == dict.fromkeys(valid_states, (1, advert))
    assert {row[:3] for row in page_state.advert_properties(cards_df).collect()} == {
        (1, "year", "2020")
    }


def test_page_state_matches_brute_force(spark, any_dir):
    def has_id_and_url(entry) -> bool:
        return isinstance(entry, dict) and None not in (
            entry.get("id"),
            entry.get("publicUrl"),
        )

    expected = []
    for card in read_table_rows(any_dir, "site_b_cards"):
        match brute_force.parse_json_or_none(card["page_state"]):
            case {
                "props": {
                    "initialState": {
                        "advert": {
                            "advert": dict(advert),
                            "similarAdverts": list(similar),
                        }
                    }
                }
            }:
                list_fields = {
                    name: advert.get(name) for name in ("photos", "properties")
                }
                has_lists = all(
                    isinstance(value, list) for value in list_fields.values()
                )
                if has_lists and all(map(has_id_and_url, [advert, *similar])):
                    id_fields = {"id": advert["id"], "publicUrl": advert["publicUrl"]}
                    documents = [
                        advert,
                        *(
                            id_fields | {name: value}
                            for name, value in list_fields.items()
                        ),
                    ]
                    texts = [
                        json.dumps(document, sort_keys=True) for document in documents
                    ]
                    expected.append(
                        (
                            card["url"],
                            card["scrap_date"],
                            *id_fields.values(),
                            *map(len, list_fields.values()),
                            *texts,
                        )
                    )

    states = page_state.extract_page_state(
        read_input(spark, any_dir, "site_b_cards")
    ).collect()
    actual = [
        (*row[:6], *(json.dumps(json.loads(text), sort_keys=True) for text in row[6:]))
        for row in states
    ]
    assert expected
    assert sorted(actual) == sorted(expected)
