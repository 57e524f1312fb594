"""Parse stored site A detail pages into raw cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    get,
    lit,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from forecourt import schemas
from forecourt.functions import compose
from forecourt.functions.json_values import ANY, as_type, has_type, parse_object
from forecourt.functions.lists import lookup_last_value, take_until_null
from forecourt.functions.text import first_word, normalize_nested, join_comment_lines
from forecourt.operators.frames import built_once, with_column_once
from forecourt.operators.markup import (
    EXISTS,
    LOWER_CASE_TEXT,
    TEXT_FRAGMENTS,
    TRIMMED_TEXT,
    attribute,
    definition,
    each,
    first,
    read_html,
    record,
)
from forecourt.operators.pages import EMPTY, ERROR, PARSED, prefilter_html

# CSS selectors for the fields of a detail page.
OVERVIEW_SELECTOR = "section.listing-overview"
TERMS_SELECTOR = "dl.fancy-description-list dt"
DEFINITIONS = each(
    TERMS_SELECTOR, record(term=TRIMMED_TEXT, pieces=definition(TEXT_FRAGMENTS))
)
FACTS = each(
    TERMS_SELECTOR, record(term=LOWER_CASE_TEXT, pieces=definition(TEXT_FRAGMENTS))
)
PAGE_LAYOUT = record(
    overview=first(
        OVERVIEW_SELECTOR,
        record(
            title=first(".listing-title"),
            price=first("div.price-section span.primary-price"),
            photos=each(
                "div.modal-slides-and-controls img.swipe-main-image", attribute("src")
            ),
            payload=first("div.vehicle-badging", attribute("data-override-payload")),
            badges=each("div.vehicle-badging span.sds-badge__label"),
        ),
    ),
    content=first(
        "div.basics-content-wrapper",
        record(
            basics=first("section.basics-section", FACTS),
            features=first("section.features-section", DEFINITIONS),
            more_features=first("div.all-features-text-container", TEXT_FRAGMENTS),
            history=first("section.vehicle-history-section", DEFINITIONS),
            has_warranty=first("section.warranty_section", EXISTS),
            notes=first("div.sellers-notes", TEXT_FRAGMENTS),
            address=first("div.dealer-address"),
        ),
    ),
    price_rows=each("div.price-history tr", each("td")),
)

# Required and optional fields from the page's basics section.
REQUIRED_BASICS = (
    "transmission",
    "engine",
    "fuel type",
    "mileage",
    "drivetrain",
    "exterior color",
    "interior color",
    "vin",
)
OPTIONAL_BASICS = ("stock #", "mpg")


@built_once
def _basics_struct() -> Column:
    """Build a struct with the first text fragment of each field in the basics section. Missing fields are null."""
    terms = col("terms")
    definitions = col("definitions")

    def extract_field(key: str) -> Column:
        text = coalesce(get(lookup_last_value(terms, definitions, key), 0), lit(""))
        return when(array_contains(terms, key), substring_index(text, "|", 1)).alias(
            key
        )

    return when(
        terms.isNotNull(),
        struct(*map(extract_field, REQUIRED_BASICS + OPTIONAL_BASICS)),
    )


@built_once
def _parse_status() -> Column:
    basics = col("basics")
    required = [
        first_word(col("overview.title")),
        col("overview.price"),
        col("body_style"),
    ]
    required += [basics[key] for key in REQUIRED_BASICS]
    return (
        when(col("status_code").isNull(), ERROR)
        .when(col("overview").isNull(), EMPTY)
        .when(basics.isNull(), ERROR)
        .when(compose.card_id(basics).isNull(), EMPTY)
        .when(concat(*required).isNull(), ERROR)
        .otherwise(PARSED)
    )


def _options(features: Column, more_features: Column) -> Column:
    def build_group(category: Column, items: Column) -> Column:
        return struct(
            category.alias("category"), coalesce(items, array()).alias("items")
        )

    groups = transform(
        features, lambda feature: build_group(feature["term"], feature["pieces"])
    )
    extra_groups = when(
        more_features.isNotNull(), array(build_group(lit("features"), more_features))
    ).otherwise(array())
    return coalesce(concat(groups, extra_groups), array())


def _price_history(rows: Column) -> Column:
    """Extract the date and price from each row. The whole table is discarded unless every row has three cells."""
    is_valid = forall(rows, lambda cells: size(cells) == 3)
    pairs = transform(rows, lambda cells: array(get(cells, 0), get(cells, 2)))
    return compose.compose_history(when(is_valid, pairs))


def _vehicle_history(definitions: Column) -> Column:
    pairs = transform(
        definitions, lambda entry: array(entry["term"], concat_ws("|", entry["pieces"]))
    )
    return compose.compose_history(pairs)


@built_once
def _card_struct() -> Column:
    overview = col("overview")
    content = col("content")
    basics = col("basics")
    fields = {
        "gallery": take_until_null(overview["photos"]),
        "card_id": compose.card_id(basics),
        "url": col("url"),
        "title": overview["title"],
        "price_primary": overview["price"],
        "price_history": _price_history(col("price_rows")),
        "options": _options(content["features"], content["more_features"]),
        "vehicle_history": _vehicle_history(content["history"]),
        "comment": join_comment_lines(concat_ws("|", content["notes"])),
        "location": coalesce(content["address"], lit("")),
        "labels": compose.compose_labels(
            overview["badges"], basics["vin"], content["has_warranty"]
        ),
        "description": compose.compose_description(
            overview["title"], basics, col("body_style")
        ),
        "scrap_date": col("fetched_at"),
    }
    return struct(
        *(
            normalize_nested(fields[field.name], field.dataType).alias(field.name)
            for field in schemas.CARD
        )
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into one row with `page_id`, `url`, `parse_status` and the extracted columns.

    The extracted columns are the raw `card_id`, `title` and `price_primary`, plus the full `card` struct
    with normalized spaces. They are null for empty or invalid pages, which never fail the job.
    """
    prefiltered_df = pages.select(
        "page_id",
        "url",
        "status_code",
        "fetched_at",
        prefilter_html(OVERVIEW_SELECTOR).alias("html"),
    )
    parsed_df = read_html(prefiltered_df, PAGE_LAYOUT, "page").select("*", "page.*")
    parsed_df = parsed_df.withColumns(
        {
            "terms": col("content.basics.term"),
            "definitions": col("content.basics.pieces"),
        }
    )
    parsed_df = with_column_once(parsed_df, "basics", _basics_struct())
    parsed_df = with_column_once(
        parsed_df,
        "payload",
        parse_object(col("overview.payload"), schemas.table(bodystyle=ANY)),
    )
    style = col("payload.bodystyle")
    parsed_df = parsed_df.withColumn(
        "body_style", when(has_type(style, "STRING"), as_type(style, "string"))
    )
    card_columns = {
        "card_id": compose.card_id(col("basics")),
        "title": col("overview.title"),
        "price_primary": col("overview.price"),
        "card": _card_struct(),
    }
    return with_column_once(parsed_df, "parse_status", _parse_status()).select(
        "page_id",
        "url",
        "parse_status",
        *(
            when(col("parse_status") == PARSED, value).alias(name)
            for name, value in card_columns.items()
        ),
    )
