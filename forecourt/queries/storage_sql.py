"""DuckDB SQL equivalents of the queries in `storage`."""

from forecourt.queries.cards_sql import (
    AUDIT_COLUMNS,
    CARD_GALLERY,
    CARD_PRICE_HISTORY,
    WHITESPACE_CHARS,
    TOKENS_CTE,
    price_band,
)


def normalize_spaces(expr: str) -> str:
    """Build a SQL expression that replaces non-breaking and thin spaces with regular spaces."""
    return f"translate({expr}, chr(160) || chr(8201), '  ')"


_RAW_FIELDS = """
    card_id, title, price_primary, price_history, location, labels, description, vehicle_history, comment,
    CASE WHEN options IS NOT NULL THEN coalesce(array_to_string(
        [concat(section.category, ': ', array_to_string(section.items, '|'))
            FOR section IN options IF section IS NOT NULL], '; '), '') END AS options,
    CASE WHEN gallery IS NOT NULL THEN coalesce(array_to_string(gallery, '|'), '') END AS gallery,
    url
"""

CARD_DIRECT = f"SELECT {_RAW_FIELDS}, {AUDIT_COLUMNS}, input_file_name FROM cards"

WRITE_CSV_TABLE = f"""
SELECT coalesce(COLUMNS(* EXCLUDE (scrap_date, source_id, dl_loaded_date, input_file_name)), ''),
    scrap_date, source_id, dl_loaded_date, input_file_name
FROM ({CARD_DIRECT})
"""

WRITE_LANDING = rf"""
WITH foldered AS (
    SELECT *, regexp_extract(title, '[^{WHITESPACE_CHARS}]+') AS year,
        regexp_extract(regexp_replace(price_primary, '[$,]', '', 'g'), '^[{WHITESPACE_CHARS}]*(\d{{1,18}})[{WHITESPACE_CHARS}]*$', 1) AS price
    FROM cards
)
SELECT '2023-06-01-00-00-00' AS run, year, {price_band("price")} AS price_range, {normalize_spaces("card_id")} AS card_id,
    {normalize_spaces("url")} AS url, {normalize_spaces("title")} AS title, {normalize_spaces("price_primary")} AS price_primary,
    {normalize_spaces("comment")} AS comment, scrap_date
FROM foldered WHERE year <> '' AND price <> ''
"""

WRITE_PARTITIONED_TABLE = f"""
WITH {TOKENS_CTE}
SELECT year, {price_band("price_usd")} AS price_range, card_id, vehicle, price_usd, VIN, milage, scrap_date FROM valid_cards
"""

WRITE_SELECTED_TABLES = f"""
SELECT table_name, n_rows IS NOT NULL AS written, n_rows
FROM (
    SELECT 'card_direct' AS table_name, count(*) AS n_rows FROM cards
    UNION ALL SELECT 'card_gallery', count(*) FROM ({CARD_GALLERY})
    UNION ALL SELECT 'card_price_history', count(*) FROM ({CARD_PRICE_HISTORY})
    UNION ALL SELECT unnest(['card_tokenized', 'card_options', 'card_info']), NULL
)
"""

COPY_WAREHOUSE_TABLE = (
    f"SELECT {_RAW_FIELDS}, scrap_date, input_file_name, landed_at FROM cards"
)
