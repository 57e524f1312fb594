"""DuckDB SQL equivalents of the queries in `site_b`."""

from forecourt.queries.storage_sql import normalize_spaces

_CARD_ID = "regexp_extract(url, '[^/.:-]*$')"


def _parse_number(expr: str) -> str:
    digits = f"regexp_replace({expr}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({digits}) BETWEEN 1 AND 10 THEN TRY_CAST({digits} AS BIGINT) END"


SITE_B_CARD = f"""
SELECT {normalize_spaces(_CARD_ID)} AS card_id, {normalize_spaces("title")} AS title, {normalize_spaces("price_primary")} AS price_primary,
    {normalize_spaces("price_secondary")} AS price_secondary, {normalize_spaces("location")} AS location, {normalize_spaces("labels")} AS labels,
    replace({normalize_spaces("comment")}, chr(10), '|') AS comment, {normalize_spaces("description")} AS description,
    {normalize_spaces("exchange")} AS exchange, scrap_date
FROM site_b_cards
"""

SITE_B_CARD_URL = f"SELECT {_CARD_ID} AS card_id, url, scrap_date FROM site_b_cards"

SITE_B_CARD_GALLERY = f"""
SELECT card_id, generate_subscripts(gallery, 1)::INTEGER AS ind, unnest(gallery) AS url, scrap_date
FROM (SELECT {_CARD_ID} AS card_id, gallery, scrap_date FROM site_b_cards)
"""

SITE_B_CARD_OPTIONS = f"""
SELECT card_id, section.category AS category, unnest(section.items) AS item, scrap_date
FROM (SELECT {_CARD_ID} AS card_id, unnest(options) AS section, scrap_date FROM site_b_cards)
"""

SITE_B_TYPED_CARDS = rf"""
SELECT card_id, scrap_date, words[2] AS make, words[3] AS model,
    TRY_CAST(regexp_extract(description, '^\d{{4}}') AS INTEGER) AS year,
    ({_parse_number("price_secondary")})::DECIMAL(10, 0) AS price_usd,
    left_parts[2] AS gearbox,
    CASE WHEN ends_with(left_parts[-1], 'км') THEN {_parse_number("left_parts[-1]")} END AS mileage_km,
    right_parts[1] AS body
FROM (
    SELECT *, regexp_extract_all(split_part(title, ',', 1), '[^ ]+') AS words,
        string_split(split_part(description, ' | ', 1), ', ') AS left_parts,
        string_split(description[nullif(strpos(description, ' | '), 0) + 3:], ', ') AS right_parts
    FROM ({SITE_B_CARD})
)
"""

_VALID_STATES_CTE = """
states AS (
    SELECT scrap_date, CASE WHEN json_valid(page_state) THEN page_state -> '$.props.initialState.advert' END AS state
    FROM site_b_cards
),
linked AS (
    SELECT scrap_date, state, TRY_CAST(state ->> '$.advert.id' AS BIGINT) AS advert_id,
        [{'id': TRY_CAST(entry ->> 'id' AS BIGINT), 'url': entry ->> 'publicUrl'}
            FOR entry IN json_extract(state, '$.similarAdverts[*]')] AS entries
    FROM states
    WHERE (state ->> '$.advert.publicUrl') IS NOT NULL AND json_type(state, '$.advert.photos') = 'ARRAY'
        AND json_type(state, '$.advert.properties') = 'ARRAY' AND json_type(state, '$.similarAdverts') = 'ARRAY'
),
usable AS (
    SELECT * FROM linked
    WHERE advert_id IS NOT NULL AND len([entry FOR entry IN entries IF entry.id IS NULL OR entry.url IS NULL]) = 0
)
"""

SIMILAR_ADVERTS = f"""
WITH {_VALID_STATES_CTE}
SELECT advert_id, unnest(entries).id AS similar_id, unnest(entries).url AS similar_url, scrap_date FROM usable
"""

SITE_B_PROPERTIES = f"""
WITH {_VALID_STATES_CTE}
SELECT advert_id, property ->> 'name' AS name, property ->> 'value' AS value, scrap_date
FROM (SELECT *, unnest(json_extract(state, '$.advert.properties[*]')) AS property FROM usable)
"""
