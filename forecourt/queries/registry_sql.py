"""DuckDB SQL equivalents of the queries in `registry` that do not require HTML parsing."""

from forecourt.queries.cards_sql import NOW, WHITESPACE_CHARS

SEARCH_GRID = """
WITH newest AS (SELECT year(max(fetched_at) AT TIME ZONE 'UTC') AS last_year FROM search_pages),
sites(source_id, first_year, highest_band, n_pages, path) AS (VALUES
    ('https://site-a.example', 1900, 500000, 100,
        '/shopping/results/?list_price_max={2}&list_price_min={1}&maximum_distance=all&page_size=100'
        || '&page={3}&stock_type=used&year_max={0}&year_min={0}&zip=60606'),
    ('https://site-b.example', 1901, 490000, 499,
        '/filter?year[min]={0}&year[max]={0}&price_usd[min]={1}&price_usd[max]={2}&page={3}')
),
years AS (SELECT *, unnest(generate_series(first_year, (SELECT last_year FROM newest)))::INTEGER AS year FROM sites),
bands AS (SELECT *, unnest(generate_series(0, highest_band, 10000))::INTEGER AS price_min FROM years)
SELECT source_id, year, price_min, n_pages::BIGINT AS n_pages,
    source_id || format(path, year, price_min, price_min + 9999, 1) AS first_url,
    source_id || format(path, year, price_min, price_min + 9999, n_pages) AS last_url
FROM bands
"""

_DUE_CTE = f"""
aged AS (
    SELECT *, source_id || card_url AS url, (epoch_us({NOW}) - epoch_us(change_status_date)) // 3600000000 AS age_hours
    FROM ads
),
due AS (SELECT * FROM aged WHERE ad_status = 0 OR (ad_status = 2 AND age_hours > 24))
"""

DUE_ADS = f"WITH {_DUE_CTE} SELECT ads_id, url, ad_status, age_hours FROM due"

HAS_DUE_ADS = f"WITH {_DUE_CTE} SELECT count(*) > 0 AS has_due FROM due"

REFRESH_PRIORITY = f"""
WITH {_DUE_CTE},
scored AS (SELECT ads_id, url, abs(coalesce(ad_status / nullif(1 + age_hours, 0), 0)) AS score FROM due)
SELECT *, (row_number() OVER (ORDER BY score, ads_id))::INTEGER AS priority FROM scored QUALIFY priority <= 999999
"""

ADS_FROM_GROUP_OFFSET = f"""
WITH {_DUE_CTE},
placed AS (SELECT ads_id, url, ad_group_id, (SELECT floor(max(ad_group_id) / 2)::BIGINT FROM ad_groups) AS group_offset
           FROM due)
SELECT * FROM placed WHERE ad_group_id >= group_offset
"""

CLASSIFY_OUTCOMES = rf"""
SELECT ads_id, process_log_id, attempted_at,
    CASE WHEN contains(url, '?') THEN 1
         WHEN parse_status = 'empty' THEN 1
         WHEN parse_status IS DISTINCT FROM 'ok' THEN -1
         WHEN title IS NULL OR regexp_full_match(title, '[{WHITESPACE_CHARS}]*') THEN -1
         WHEN regexp_full_match(regexp_replace(price_primary, '[$,]', '', 'g'), '[{WHITESPACE_CHARS}]*\d{{1,18}}[{WHITESPACE_CHARS}]*') THEN 2
         ELSE -1 END AS ad_status
FROM scrape_attempts
"""

_NOT_RETIRED_FILTER = (
    f"ads_id NOT IN (SELECT ads_id FROM ({CLASSIFY_OUTCOMES}) WHERE ad_status <> 2)"
)

RETIRE_ADS = f"SELECT * FROM ads WHERE {_NOT_RETIRED_FILTER}"

MARK_SCRAPED = f"""
WITH visits AS (
    SELECT ads_id, process_log_id AS run_id, attempted_at AS visited_at, ad_status, true AS is_attempt
    FROM ({CLASSIFY_OUTCOMES}) WHERE ad_status = 2
    UNION ALL
    SELECT ads_id, change_status_process_log_id, change_status_date, ad_status, false FROM ads
)
SELECT ads_id, source_id, card_url, ad_group_id, insert_process_log_id, insert_date,
    run_id AS change_status_process_log_id, visits.ad_status, visited_at AS change_status_date
FROM ads JOIN visits USING (ads_id)
QUALIFY row_number() OVER (
    PARTITION BY ads_id ORDER BY visited_at DESC NULLS LAST, run_id DESC NULLS LAST, is_attempt DESC) = 1
"""

MERGE_OUTCOMES = f"SELECT * FROM ({MARK_SCRAPED}) WHERE {_NOT_RETIRED_FILTER}"

_FROM_RUN_VISITS = (
    "FROM ads_archive WHERE change_status_process_log_id = run.process_log_id"
)

RUN_AUDIT = f"""
SELECT *, end_date IS NOT NULL AS finished, (epoch_us(end_date) - epoch_us(start_date)) // 1000000 AS duration_seconds,
    (SELECT count(*) FROM ad_groups WHERE ad_groups.process_log_id = run.process_log_id) AS n_groups,
    (SELECT count(*) {_FROM_RUN_VISITS}) AS n_attempts,
    (SELECT count(*) {_FROM_RUN_VISITS} AND ad_status = 2) AS n_scraped,
    (SELECT count(*) {_FROM_RUN_VISITS} AND ad_status = 1) AS n_delisted,
    (SELECT count(*) {_FROM_RUN_VISITS} AND ad_status = -1) AS n_bad
FROM process_log run
"""
