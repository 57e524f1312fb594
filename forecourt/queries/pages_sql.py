"""DuckDB SQL equivalents of the queries in `pages` that do not require HTML parsing."""

URL_KEYS = """
SELECT 'a' AS site, page_id, url[length('https://site-a.example') + 1:] AS card_url,
    translate(split_part(url, '?', 1), '/.:', '---') AS slug, NULL::VARCHAR AS card_id
FROM advert_pages
UNION ALL
SELECT 'b', page_id, url[length('https://site-b.example') + 1:],
    translate(url, '/.:', '---'), regexp_extract(url, '[^/.:-]*$')
FROM site_b_pages
"""
