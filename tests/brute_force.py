"""Slow, pure Python reference implementations of logic that SQL cannot express, using standard library parsers."""

import ast
import json
import re
from collections.abc import Hashable, Iterable, Iterator
from datetime import datetime
from html.parser import HTMLParser
from itertools import takewhile

from forecourt import schemas
from tests.support import ORIGIN_A, ORIGIN_B


class Element:
    def __init__(
        self, tag: str = "", attributes: Iterable = (), parent: "Element | None" = None
    ):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def walk(self) -> Iterator["Element | str"]:
        for child in self.children:
            yield child
            if isinstance(child, Element) and child.tag != "script":
                yield from child.walk()

    def all(self, selector: str) -> list["Element"]:
        tag, _, class_name = selector.partition(".")
        elements = [
            node
            for node in self.walk()
            if isinstance(node, Element) and tag in ("", node.tag)
        ]
        return [
            node
            for node in elements
            if not class_name
            or class_name in (node.attributes.get("class") or "").split()
        ]

    def one(self, selector: str) -> "Element":
        head, _, rest = selector.partition(" ")
        element = next(iter(self.all(head)), Element())
        return element.one(rest) if rest else element

    def __bool__(self) -> bool:
        return bool(self.tag)

    @property
    def text(self) -> str:
        return "".join(node for node in self.walk() if isinstance(node, str))

    @property
    def pieces(self) -> list[str]:
        return [
            node.strip()
            for node in self.walk()
            if isinstance(node, str) and node.strip()
        ]


class TreeBuilder(HTMLParser):
    def __init__(self, implied_end_tags: dict):
        super().__init__()
        self.root = self.open = Element("root")
        self.in_text = False
        self.implied_ends = implied_end_tags

    def handle_starttag(self, tag, attrs):
        ancestor = self.open
        while ancestor.tag in ("b", "i", "span", *self.implied_ends.get(tag, ())):
            if ancestor.tag in self.implied_ends.get(tag, ()):
                self.open = ancestor.parent
            ancestor = ancestor.parent
        element = Element(tag, attrs, self.open)
        self.open.children.append(element)
        self.open = self.open if tag in ("img", "br", "meta") else element
        self.in_text = False

    def handle_endtag(self, tag):
        element = self.open
        while element and element.tag != tag:
            element = element.parent
        self.open = element.parent if element else self.open
        self.in_text = False

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        self.open.children.append(
            self.open.children.pop() + data if self.in_text else data
        )
        self.in_text = True


def parse_html(html: str | None, implied_end_tags: dict | None = None) -> Element:
    builder = TreeBuilder(implied_end_tags or {})
    # Per the HTML standard, an unclosed comment extends to the end of the document.
    builder.feed(f"{html or ''}<!-- -->")
    builder.close()
    return builder.root


def normalize_spaces(value):
    if isinstance(value, dict):
        return {key: normalize_spaces(item) for key, item in value.items()}
    if isinstance(value, list):
        return [normalize_spaces(item) for item in value]
    return re.sub("[  ]", " ", value) if isinstance(value, str) else value


def _take_until_null(values: Iterable) -> list:
    return list(takewhile(lambda value: value is not None, values))


def extract_links(page: dict) -> list[str]:
    """Extract the relative advert links from a stored search page."""
    selectors = {
        ORIGIN_A: ("div.vehicle-card", "a.image-gallery-link"),
        ORIGIN_B: ("div.listing-item", "a.listing-item__link"),
    }
    if page["status_code"] != 200 or page["source_id"] not in selectors:
        return []
    result_selector, link_selector = selectors[page["source_id"]]
    return _take_until_null(
        result.one(link_selector).attributes.get("href")
        for result in parse_html(page["html"]).all(result_selector)
    )


def parse_json_or_none(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def parse_site_a_card(page: dict) -> tuple[str, dict | None]:
    """Parse a stored site A page into (parse status, card), without normalizing spaces."""
    root = parse_html(page["html"])
    overview = root.one("section.listing-overview")
    content = root.one("div.basics-content-wrapper")

    def find_description_list(section: str) -> Element:
        return content.one(f"section.{section}-section dl.fancy-description-list")

    def extract_entries(section: str) -> list[tuple[str, list[str]]]:
        pairs = zip(
            find_description_list(section).all("dt"),
            [*find_description_list(section).all("dd"), Element()],
        )
        return [(dt.text.strip(), dd.pieces) for dt, dd in pairs]

    def format_history(entries: list[tuple[str, str]]) -> str:
        return " | ".join(map(": ".join, entries)) + " " * bool(entries)

    if page["status_code"] is None:
        return "error", None
    if page["status_code"] != 200 or not overview:
        return "empty", None
    if not find_description_list("basics"):
        return "error", None
    specs = {
        term.lower(): "".join(texts[:1]).partition("|")[0]
        for term, texts in extract_entries("basics")
    }
    ids = [
        specs[key] for key in ("stock #", "vin") if specs.get(key, "") not in ("", "-")
    ]
    if not ids:
        return "empty", None
    title = overview.one(".listing-title").text
    price = overview.one("div.price-section span.primary-price")
    badging = overview.one("div.vehicle-badging")
    body_style = (
        parse_json_or_none(badging.attributes.get("data-override-payload")) or {}
    ).get("bodystyle")
    required_fields = "transmission,engine,fuel type,mileage,drivetrain,exterior color,interior color,vin".split(
        ","
    )
    if not (
        title.strip()
        and price
        and isinstance(body_style, str)
        and specs.keys() >= set(required_fields)
    ):
        return "error", None

    mpg = specs.get("mpg", "").replace("0–0", "")
    parts = {
        key: value.replace(",", " ")
        for key, value in (specs | {"body": body_style}).items()
    }
    parts |= {
        "year": title.split()[0],
        "mpg": "" if mpg in ("", "–") else f" ({mpg} mpg)",
    }
    template = "{year}, {transmission}, {engine}, {fuel type}{mpg}, {mileage} | {body}, {drivetrain}, {exterior color}"
    rows = [
        [cell.text for cell in row.all("td")]
        for row in root.one("div.price-history").all("tr")
    ]
    extra_features = content.one("div.all-features-text-container")
    groups = extract_entries("features") + [("features", extra_features.pieces)] * bool(
        extra_features and find_description_list("features")
    )
    badges = [badge.text for badge in badging.all("span.sds-badge__label")] + [
        f"VIN: {specs['vin']}"
    ]
    photos = overview.one("div.modal-slides-and-controls").all("img.swipe-main-image")
    return "ok", {
        "gallery": _take_until_null(photo.attributes.get("src") for photo in photos),
        "card_id": ids[0],
        "url": page["url"],
        "title": title,
        "price_primary": price.text,
        "price_history": format_history(
            [row[::2] for row in rows] if all(len(row) == 3 for row in rows) else []
        ),
        "options": [
            {"category": category, "items": items} for category, items in groups
        ],
        "vehicle_history": format_history(
            [
                (term, "|".join(texts))
                for term, texts in extract_entries("vehicle-history")
            ]
        ),
        "comment": "|".join(content.one("div.sellers-notes").pieces).replace("\n", "|"),
        "location": content.one("div.dealer-address").text,
        "labels": "|".join(
            badges
            + ["Included warranty"] * bool(content.one("section.warranty_section"))
        ),
        "description": template.format_map(parts),
        "scrap_date": page["fetched_at"],
    }


def parse_site_b_card(page: dict) -> tuple[str, str | None, dict | None]:
    """Parse a stored site B page into (parse status, first missing CSS class, card without `page_state`)."""
    if page["status_code"] != 200:
        return "error" if page["status_code"] is None else "empty", None, None
    card = parse_html(page["html"]).one("div.card")
    selectors = ".title .price-primary .price-secondary div.params div.description .exchange-title .options-wrap".split()
    selectors = [selector.replace(".", ".card__") for selector in selectors]
    elements = {"card": card} | {
        selector.partition(".")[2]: card.one(selector) for selector in selectors
    }
    sections = elements["card__options-wrap"].all("div.card__options-section")
    elements["card__options-category"] = all(
        section.one(".card__options-category") for section in sections
    )
    if missing := [
        class_name for class_name, element in elements.items() if not element
    ]:
        return "error", missing[0], None

    def get_badge_label(badge: Element) -> str | None:
        labels_by_class = {"badge--top": "Top"} | dict.fromkeys(
            ["badge--parts", "badge--wreck", "badge--vin"], badge.text
        )
        return labels_by_class.get(
            "".join(badge.attributes.get("class", "").split()[1:2])
        )

    frames = card.one("div.gallery__stage-shaft").all("div.gallery__frame")
    srcsets = [
        frame.one("img").attributes.get("data-srcset", "").split() for frame in frames
    ]
    labels = map(get_badge_label, card.one("div.card__labels").all("div"))
    fields = {
        "url": page["url"],
        "title": elements["card__title"].text,
        "price_primary": elements["card__price-primary"].text,
        "price_secondary": elements["card__price-secondary"].text,
        "location": card.one("div.card__location").text,
        "labels": "|".join(label for label in labels if label is not None),
        "comment": "|".join(card.one("div.card__comment-text").pieces).replace(
            "\n", "|"
        ),
        "description": f"{elements['card__params'].text} | {elements['card__description'].text}",
        "exchange": elements["card__exchange-title"].text,
        "gallery": [tokens[0] for tokens in takewhile(bool, srcsets)],
        "options": [
            {
                "category": section.one(".card__options-category").text,
                "items": [item.text for item in section.all(".card__options-item")],
            }
            for section in sections
        ],
        "scrap_date": page["fetched_at"],
    }
    return "ok", None, fields


def get_latest_pages(pages: list[dict]) -> dict[str, dict]:
    return {
        page["url"]: page
        for page in sorted(
            pages, key=lambda page: (page["fetched_at"], page["page_id"])
        )
    }


def _parse_single_quoted_json(text: str):
    """Parse a record written as a Python literal, provided that it differs from JSON only in its quotes."""
    tree = ast.parse(text, mode="eval")
    escapes = set(re.findall(r"\\(.)", text))
    if "x" in escapes or any(
        isinstance(node, ast.Constant) and node.value is None for node in ast.walk(tree)
    ):
        raise ValueError(text)
    return ast.literal_eval(tree)


def parse_card_file_rows(files: list[dict]) -> list[dict]:
    """Parse `card_files` rows into cards, adding `corrupt`, `input_file_name` and `landed_at`."""

    def parse_card(text: str) -> dict:
        try:
            record = parse_json_or_none(text) or _parse_single_quoted_json(text)
            card = {name: record.get(name) for name in schemas.CARD.names}
            if not all(
                isinstance(card[name], list | None) for name in ("gallery", "options")
            ):
                raise ValueError(text)
            scraped_at = card["scrap_date"] and datetime.strptime(
                card["scrap_date"], "%Y-%m-%d %H:%M:%S"
            )
            group_defaults = {"category": None, "items": None}
            options = card["options"] and [
                group if group is None else group_defaults | group
                for group in card["options"]
            ]
            return card | {
                "scrap_date": scraped_at,
                "options": options,
                "corrupt": False,
            }
        except (AttributeError, SyntaxError, ValueError):
            return dict.fromkeys(schemas.CARD.names) | {"corrupt": True}

    return [
        parse_card(file["content"])
        | {"input_file_name": file["file_path"], "landed_at": file["landed_at"]}
        for file in files
        if file["content"].strip()
    ]


def find_connected_components(
    nodes: Iterable[Hashable], linked_sets: Iterable[Iterable[Hashable]]
) -> list[tuple]:
    """Return (node, smallest node in its component, component size) for each node."""
    components = {node: {node} for node in nodes}
    for linked_nodes in linked_sets:
        merged = set().union(*(components[node] for node in linked_nodes))
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def page_rank(links: Iterable[tuple]) -> list[dict]:
    edges = {(source, target) for source, target in links if source != target}
    nodes = {node for edge in edges for node in edge}
    out_neighbors = {
        node: [target for source, target in edges if source == node] for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not out_neighbors[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / len(out_neighbors[source])
        scores = next_scores
    edge_targets = [target for _, target in edges]
    return [
        {
            "node": node,
            "in_links": edge_targets.count(node),
            "out_links": len(out_neighbors[node]),
            "score": scores[node],
        }
        for node in nodes
    ]
