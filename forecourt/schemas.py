"""Explicit schemas for all input and output tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
DOLLARS = DecimalType(10, 0)


def table(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by `columns`."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def texts(*names: str) -> StructType:
    """Build a schema of string columns with the given names."""
    return table(**dict.fromkeys(names, TEXT))


GALLERY = ArrayType(TEXT)
OPTIONS = ArrayType(table(category=TEXT, items=ArrayType(TEXT)))

# A card is the record scraped from a single visit to an advert.
CARD = table(
    gallery=GALLERY,
    card_id=TEXT,
    url=TEXT,
    title=TEXT,
    price_primary=TEXT,
    price_history=TEXT,
    options=OPTIONS,
    vehicle_history=TEXT,
    comment=TEXT,
    location=TEXT,
    labels=TEXT,
    description=TEXT,
    scrap_date=TIMESTAMP,
)
LANDED_CARD = table(CARD, input_file_name=TEXT, landed_at=TIMESTAMP)
CARD_FILE = table(file_path=TEXT, content=TEXT, landed_at=TIMESTAMP)
SITE_B_CARD = table(
    texts(
        "url",
        "title",
        "price_primary",
        "price_secondary",
        "location",
        "labels",
        "comment",
        "description",
    ),
    exchange=TEXT,
    gallery=GALLERY,
    options=OPTIONS,
    page_state=TEXT,
    scrap_date=TIMESTAMP,
)

# Stored pages. A null status code means that the fetch itself failed.
DETAIL_PAGE = table(
    page_id=LONG, url=TEXT, html=TEXT, status_code=INT, fetched_at=TIMESTAMP
)
SEARCH_PAGE = table(DETAIL_PAGE, source_id=TEXT, year=INT, price_min=INT, page_num=INT)

# The advert registry.
ADS = table(
    ads_id=LONG,
    source_id=TEXT,
    card_url=TEXT,
    ad_group_id=LONG,
    insert_process_log_id=LONG,
    insert_date=TIMESTAMP,
    change_status_process_log_id=LONG,
    ad_status=INT,
    change_status_date=TIMESTAMP,
)
ADS_ARCHIVE = table(table(row_id=LONG), ADS)
AD_GROUPS = table(
    ad_group_id=LONG,
    price_min=INT,
    page_size=INT,
    year=INT,
    page_num=INT,
    process_log_id=LONG,
    insert_date=TIMESTAMP,
)
PROCESS_LOG = table(
    process_log_id=LONG,
    process_desc=TEXT,
    db_user=TEXT,
    host=TEXT,
    start_date=TIMESTAMP,
    end_date=TIMESTAMP,
)
PROCESS_ENDS = table(process_log_id=LONG, end_date=TIMESTAMP)
SCRAPE_ATTEMPT = table(
    ads_id=LONG,
    url=TEXT,
    process_log_id=LONG,
    attempted_at=TIMESTAMP,
    parse_status=TEXT,
    title=TEXT,
    price_primary=TEXT,
)

INPUT_TABLES = {
    "cards": LANDED_CARD,
    "card_files": CARD_FILE,
    "advert_pages": DETAIL_PAGE,
    "site_b_pages": DETAIL_PAGE,
    "search_pages": SEARCH_PAGE,
    "site_b_cards": SITE_B_CARD,
    "ads": ADS,
    "ads_archive": ADS_ARCHIVE,
    "ad_groups": AD_GROUPS,
    "scrape_attempts": SCRAPE_ATTEMPT,
    "process_log": PROCESS_LOG,
}

# Lake tables. Downstream consumers rely on the names and column order, including the spellings `milage` and `scrap_date`.
AUDIT = table(scrap_date=TIMESTAMP, source_id=TEXT, dl_loaded_date=TIMESTAMP)
CARD_DIRECT = table(
    texts(
        "card_id",
        "title",
        "price_primary",
        "price_history",
        "location",
        "labels",
        "description",
    ),
    table(
        vehicle_history=TEXT, comment=TEXT, options=OPTIONS, gallery=GALLERY, url=TEXT
    ),
    AUDIT,
    input_file_name=TEXT,
)
# The raw table's storage schema also includes each card's landing time and validity flag.
CHECKED_CARD = table(CARD_DIRECT, landed_at=TIMESTAMP, is_valid=BOOLEAN)
DESCRIPTION_FIELDS = table(
    table(transmission=TEXT, transmission_type=TEXT, engine=TEXT, engine_vol=DOUBLE),
    texts("fuel", "mpg", "milage", "milage_unit", "body", "drive", "color"),
)
CARD_TOKENIZED = table(
    table(card_id=TEXT, vehicle=TEXT, year=INT, price_usd=DOLLARS, location=TEXT),
    texts("home_delivery", "virtual_appointments", "included_warranty", "VIN"),
    DESCRIPTION_FIELDS,
    texts(
        "one_owner",
        "accidents_or_damage",
        "clean_title",
        "personal_use_only",
        "comment",
    ),
    AUDIT,
)
REJECTED_CARDS = table(
    texts("input_file_name", "card_id", "url", "price_primary", "description"),
    scrap_date=TIMESTAMP,
    reject_reasons=TEXT,
)

LAKE_TABLES = {
    "card_direct": CARD_DIRECT,
    "card_tokenized": CARD_TOKENIZED,
    "card_options": table(texts("card_id", "category", "item"), AUDIT),
    "card_info": table(texts("card_id", "url", "source_file_name"), AUDIT),
    "card_gallery": table(table(card_id=TEXT, num=INT, url=TEXT), AUDIT),
    "card_price_history": table(table(card_id=TEXT, date=DATE, price=DOLLARS), AUDIT),
    "rejected_cards": REJECTED_CARDS,
    "file_dispositions": table(
        input_file_name=TEXT,
        landed_at=TIMESTAMP,
        valid=BOOLEAN,
        action=TEXT,
        target_path=TEXT,
    ),
    "batch_counts": table(n_valid=LONG, n_rejected=LONG),
    "failed_pages": table(page_id=LONG, url=TEXT, parse_status=TEXT),
}
