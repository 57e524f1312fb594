"""DuckDB reference SQL for the queries in `cards`, plus fragments shared with other SQL modules."""

NOW = "TIMESTAMPTZ '2023-06-01 00:00:00+00'"
AUDIT_COLUMNS = f"scrap_date, 'site_a scrapper' AS source_id, {NOW} AS dl_loaded_date"

# Unicode whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\s\x0B\x85\pZ"


def parse_dollars(text: str) -> str:
    """Return SQL that parses a dollar price string, yielding NULL if it is malformed."""
    digits = f"regexp_replace({text}, '[$,]', '', 'g')"
    return rf"""CASE WHEN regexp_full_match({text}, '\$\d{{1,3}}(,\d\d\d)*') AND length({digits}) <= 10
                THEN TRY_CAST({digits} AS DECIMAL(10, 0)) END"""


def price_band(price: str) -> str:
    """Return SQL that maps a price to its price band label."""
    lower_bound = f"({price}::BIGINT // 10000 * 10000)"
    return f"coalesce({lower_bound} || '-' || ({lower_bound} + 9999), 'Unknown')"


def week(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the Monday of its UTC week."""
    return f"date_trunc('week', {timestamp} AT TIME ZONE 'UTC')::DATE"


def _badge_flag(badge: str) -> str:
    return f"CASE WHEN contains(labels, '{badge}') THEN 'Y' ELSE 'N' END"


def _missing_field_reason(field: str) -> str:
    return f"CASE WHEN {field} IS NULL OR trim({field}, ' ') IN ('', '–') THEN '{field}' END"


def _history_value(key: str) -> str:
    return f"list_filter(history, lambda entry: entry.key = '{key}')[-1].value"


# Defines the CTEs `tokens` (all cards with their typed fields) and `valid_cards`.
TOKENS_CTE = rf"""
parts AS (SELECT *, string_split(description, ', ') AS d FROM cards),
fields AS (
    SELECT *,
        TRY_CAST(regexp_extract(title[:4], '^ *([+-]?\d+) *$', 1) AS INTEGER) AS year,
        title[6:] AS vehicle,
        {parse_dollars("price_primary")} AS price_usd,
        {_badge_flag("Home Delivery")} AS home_delivery,
        {_badge_flag("Virtual Appointments")} AS virtual_appointments,
        {_badge_flag("Included warranty")} AS included_warranty,
        CASE WHEN contains(labels, 'VIN: ') THEN split_part(labels[strpos(labels, 'VIN: ') + 5:], '|', 1) ELSE '' END
            AS VIN,
        d[2] AS transmission,
        coalesce(list_filter(['IVT', 'CVT', 'DCT', 'DSG', 'Manual', 'Automatic'],
            lambda kind: contains(replace(replace(d[2], 'M/T', 'Manual'), 'A/T', 'Automatic'), kind))[1], '')
            AS transmission_type,
        d[3] AS engine,
        round(1000 * TRY_CAST(regexp_extract(d[3], '(\d+\.?\d*) ?L', 1) AS DECIMAL(30, 12)))::DOUBLE AS engine_vol,
        string_split(d[4], ' ')[1] AS fuel,
        CASE WHEN contains(d[4], '(') AND ends_with(d[4], ')') THEN d[4][strpos(d[4], '(') + 1:-2]
             WHEN d[4] IS NOT NULL THEN '' END AS mpg,
        regexp_extract(replace(string_split(d[5], '|')[1], ' ', ''), '\d+') AS milage,
        'mi.' AS milage_unit,
        string_split(d[5], ' | ')[2] AS body,
        d[6] AS drive,
        d[7] AS color,
        [{{'key': trim(part[:strpos(part, ': ') - 1], ' '), 'value': trim(part[strpos(part, ': ') + 2:], ' ')}}
            FOR part IN string_split(vehicle_history, '|') IF contains(part, ': ')] AS history
    FROM parts
),
tokens AS (
    SELECT *,
        CASE WHEN regexp_full_match(VIN, '[A-Za-z0-9]{{17}}') THEN upper(VIN) END AS usable_vin,
        concat_ws(',', {_missing_field_reason("card_id")}, {_missing_field_reason("transmission")}, {_missing_field_reason("engine")}, {_missing_field_reason("drive")},
            {_missing_field_reason("milage")}, CASE WHEN price_usd IS NULL THEN 'price_usd' END) AS reject_reasons
    FROM fields
),
valid_cards AS (SELECT * FROM tokens WHERE reject_reasons = '')
"""

_DESCRIPTION_COLUMNS = "transmission, transmission_type, engine, engine_vol, fuel, mpg, milage, milage_unit, body, drive, color"

TITLE_AND_PRICE = f"""
WITH {TOKENS_CTE}
SELECT input_file_name, scrap_date, year, vehicle, price_usd, {price_band("price_usd")} AS price_range FROM tokens
"""

LABEL_FIELDS = f"""
WITH {TOKENS_CTE}
SELECT input_file_name, scrap_date, home_delivery, virtual_appointments, included_warranty, VIN FROM tokens
"""

DESCRIPTION_FIELDS = f"WITH {TOKENS_CTE} SELECT input_file_name, scrap_date, {_DESCRIPTION_COLUMNS} FROM tokens"

VEHICLE_HISTORY_ENTRIES = f"""
WITH {TOKENS_CTE},
keyed AS (SELECT *, unnest(list_distinct([entry.key FOR entry IN history])) AS history_key FROM tokens)
SELECT input_file_name, scrap_date, history_key,
    list_filter(history, lambda entry: entry.key = history_key)[-1].value AS history_value
FROM keyed
"""

VALID_CARDS = f"""
WITH {TOKENS_CTE}
SELECT input_file_name, url, scrap_date, card_id, transmission, engine, drive, milage, price_usd FROM valid_cards
"""

REJECTED_CARDS = f"""
WITH {TOKENS_CTE}
SELECT input_file_name, card_id, url, price_primary, description, scrap_date, reject_reasons
FROM tokens WHERE reject_reasons <> ''
"""

BATCH_COUNTS = f"""
WITH {TOKENS_CTE}
SELECT count(*) FILTER (reject_reasons = '') AS n_valid, count(*) FILTER (reject_reasons <> '') AS n_rejected
FROM tokens
"""

CARD_TOKENIZED = f"""
WITH {TOKENS_CTE}
SELECT card_id, vehicle, year, price_usd, location, home_delivery, virtual_appointments, included_warranty, VIN,
    {_DESCRIPTION_COLUMNS},
    {_history_value("1-owner vehicle")} AS one_owner,
    {_history_value("Accidents or damage")} AS accidents_or_damage,
    {_history_value("Clean title")} AS clean_title,
    {_history_value("Personal use only")} AS personal_use_only,
    comment, {AUDIT_COLUMNS}
FROM valid_cards
"""

CARD_INFO = f"""
WITH {TOKENS_CTE}
SELECT card_id, url, replace(input_file_name, 'scrapped_data/', 'archived_data/') AS source_file_name, {AUDIT_COLUMNS}
FROM valid_cards
"""

CARD_OPTIONS = f"""
WITH {TOKENS_CTE}
SELECT card_id, section.category AS category, unnest(section.items) AS item, {AUDIT_COLUMNS}
FROM (SELECT card_id, scrap_date, unnest(options) AS section FROM valid_cards)
"""

CARD_GALLERY = f"""
WITH {TOKENS_CTE}
SELECT card_id, unnest(range(len(gallery)))::INTEGER AS num, unnest(gallery) AS url, {AUDIT_COLUMNS} FROM valid_cards
"""

# Defines the CTE `history_prices`: one row per price history entry of each valid card.
HISTORY_PRICES_CTE = rf"""
{TOKENS_CTE},
history_entries AS (
    SELECT card_id, url, scrap_date, string_split(unnest(string_split(trim(price_history, ' '), ' | ')), ': ') AS entry
    FROM valid_cards WHERE trim(price_history, ' ') <> ''
),
history_prices AS (
    SELECT card_id, url, scrap_date, {parse_dollars("entry[2]")} AS price,
        CASE WHEN regexp_full_match(entry[1], '\d\d?/\d\d?/\d\d')
             THEN TRY_CAST(regexp_replace(entry[1], '(\d+)/(\d+)/(\d+)', '20\3-\1-\2') AS DATE) END AS date
    FROM history_entries
)
"""

CARD_PRICE_HISTORY = f"WITH {HISTORY_PRICES_CTE} SELECT card_id, date, price, {AUDIT_COLUMNS} FROM history_prices"
