"""Parse stored site B detail pages into cards and normalize them into four tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_substr,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from forecourt import schemas
from forecourt.functions.lists import take_until_null
from forecourt.functions.text import (
    parse_digits,
    first_word,
    normalize_text,
    join_comment_lines,
    words,
)
from forecourt.functions.urls import site_b_card_id
from forecourt.operators.frames import built_once
from forecourt.operators.markup import (
    FULL_TEXT,
    TEXT_FRAGMENTS,
    attribute,
    each,
    first,
    read_html,
    record,
)
from forecourt.operators.pages import EMPTY, ERROR, HTTP_OK, PARSED, prefilter_html

# CSS selectors for the fields of a detail page.
CARD_SELECTOR = "div.card"
OPTION_GROUP = record(
    category=first(".card__options-category"), items=each(".card__options-item")
)
PAGE_LAYOUT = record(
    card=first(
        CARD_SELECTOR,
        record(
            title=first(".card__title"),
            price_primary=first(".card__price-primary"),
            price_secondary=first(".card__price-secondary"),
            params=first("div.card__params"),
            description=first("div.card__description"),
            exchange=first(".card__exchange-title"),
            options=each(".card__options-wrap div.card__options-section", OPTION_GROUP),
            location=first("div.card__location"),
            comment=first("div.card__comment-text", TEXT_FRAGMENTS),
            badges=each(
                "div.card__labels div",
                record(classes=attribute("class"), text=FULL_TEXT),
            ),
            photos=each(
                "div.gallery__stage-shaft div.gallery__frame",
                first("img", attribute("data-srcset")),
            ),
        ),
    ),
    state=first("script#__NEXT_DATA__"),
)

# Required fields mapped to their CSS classes, in validation order.
REQUIRED_CLASSES = {
    "card": "card",
    "card.title": "card__title",
    "card.price_primary": "card__price-primary",
    "card.price_secondary": "card__price-secondary",
    "card.params": "card__params",
    "card.description": "card__description",
    "card.exchange": "card__exchange-title",
    "card.options": "card__options-wrap",
}

# Badges converted to labels. The top badge is an icon without text; the others use their text as the label.
TOP_BADGE = "badge--top"
TEXT_BADGES = ("badge--parts", "badge--wreck", "badge--vin")

CARD_TEXT_FIELDS = (
    "title",
    "price_primary",
    "price_secondary",
    "location",
    "labels",
    "comment",
    "description",
    "exchange",
)
KILOMETRES = "км"
MAX_DIGITS = 10


@built_once
def _missing_class() -> Column:
    has_missing_category = exists(
        "card.options", lambda group: group["category"].isNull()
    )
    return coalesce(
        *(
            when(col(field).isNull(), css_class)
            for field, css_class in REQUIRED_CLASSES.items()
        ),
        when(has_missing_category, "card__options-category"),
    )


def _badge_label(badge: Column) -> Column:
    second_class = regexp_extract(badge["classes"], r"^\s*\S+\s+(\S+)", 1)
    return when(second_class == TOP_BADGE, "Top").when(
        second_class.isin(*TEXT_BADGES), badge["text"]
    )


@built_once
def _card_struct() -> Column:
    card = col("card")
    fields = {
        "url": col("url"),
        "title": card["title"],
        "price_primary": card["price_primary"],
        "price_secondary": card["price_secondary"],
        "location": coalesce(card["location"], lit("")),
        "labels": concat_ws("|", transform(card["badges"], _badge_label)),
        "comment": join_comment_lines(concat_ws("|", card["comment"])),
        "description": concat(card["params"], lit(" | "), card["description"]),
        "exchange": card["exchange"],
        "gallery": take_until_null(transform(card["photos"], first_word)),
        "options": card["options"],
        "page_state": col("state"),
        "scrap_date": col("fetched_at"),
    }
    return struct(*(fields[name].alias(name) for name in schemas.SITE_B_CARD.names))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into one row with `page_id`, `url`, `parse_status`, `missing_class` and `card`.

    `missing_class` identifies the first missing required element. `card` is null unless parsing succeeded.
    """
    prefiltered_df = pages.select(
        "page_id",
        "url",
        "status_code",
        "fetched_at",
        prefilter_html(CARD_SELECTOR).alias("html"),
    )
    parsed_df = read_html(prefiltered_df, PAGE_LAYOUT, "page").select("*", "page.*")
    validated_df = parsed_df.withColumn(
        "missing_class", when(col("status_code") == HTTP_OK, _missing_class())
    )
    status = (
        when(col("status_code").isNull() | col("missing_class").isNotNull(), ERROR)
        .when(col("status_code") != HTTP_OK, EMPTY)
        .otherwise(PARSED)
    )
    return validated_df.select(
        "page_id",
        "url",
        status.alias("parse_status"),
        "missing_class",
        when(status == PARSED, _card_struct()).alias("card"),
    )


def _card_id() -> Column:
    return site_b_card_id(col("url")).alias("card_id")


def card_table(cards: DataFrame) -> DataFrame:
    """Return one flat row per card, with its ID, normalized spaces and a single-line comment."""
    flat_df = cards.select(_card_id(), *CARD_TEXT_FIELDS, "scrap_date").withColumn(
        "comment", join_comment_lines(col("comment"))
    )
    return flat_df.withColumns(
        {name: normalize_text(col(name)) for name in ("card_id", *CARD_TEXT_FIELDS)}
    )


def url_table(cards: DataFrame) -> DataFrame:
    """Return the source URL of each card."""
    return cards.select(_card_id(), "url", "scrap_date")


def gallery_table(cards: DataFrame) -> DataFrame:
    """Return one row per photo, with a one-based index."""
    galleries = cards.select(_card_id(), "gallery", "scrap_date")
    photos = galleries.select(
        "card_id", posexplode("gallery").alias("ind", "url"), "scrap_date"
    )
    return photos.withColumn("ind", col("ind") + 1)


def options_table(cards: DataFrame) -> DataFrame:
    """Return one row per equipment item."""
    groups = cards.select(_card_id(), "options", "scrap_date").select(
        "card_id", inline("options"), "scrap_date"
    )
    return groups.select(
        "card_id", "category", explode("items").alias("item"), "scrap_date"
    )


TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "card": card_table,
    "card_url": url_table,
    "card_gallery": gallery_table,
    "card_options": options_table,
}


def typed_cards(cards: DataFrame) -> DataFrame:
    """Extract each card's make, model, year, USD price, gearbox, mileage and body for comparison with site A.

    Titles have the format `<"For sale" in Russian> Make Model, 2017 <year suffix>`.
    Descriptions have the format `year, gearbox, ..., kilometres | body, ...`.
    """
    description_parts = split("description", r" \| ", 2)
    tokenized_df = card_table(cards).withColumns(
        {
            "title_words": words(substring_index("title", ",", 1)),
            "running_gear": split(get(description_parts, 0), ", "),
            "coachwork": get(description_parts, 1),
        }
    )
    mileage = element_at("running_gear", -1)
    return tokenized_df.select(
        "card_id",
        "scrap_date",
        get("title_words", 1).alias("make"),
        get("title_words", 2).alias("model"),
        regexp_substr(get("running_gear", 0), lit("^[0-9]{4}"))
        .cast("int")
        .alias("year"),
        parse_digits(col("price_secondary"), MAX_DIGITS)
        .cast(schemas.DOLLARS)
        .alias("price_usd"),
        get("running_gear", 1).alias("gearbox"),
        when(mileage.endswith(KILOMETRES), parse_digits(mileage, MAX_DIGITS)).alias(
            "mileage_km"
        ),
        substring_index("coachwork", ", ", 1).alias("body"),
    )
