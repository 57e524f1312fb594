"""DuckDB SQL that reproduces the final results of the queries in `streams`."""

from forecourt.queries.cards_sql import TOKENS_CTE
from forecourt.queries.market_sql import LISTINGS_CTE
from forecourt.queries.registry_sql import MERGE_OUTCOMES

STREAM_DEDUP_CARDS = f"WITH {LISTINGS_CTE} SELECT DISTINCT url, scrap_date, card_id, price_usd FROM observations"

STREAM_HOURLY_INTAKE = f"""
WITH {TOKENS_CTE}
SELECT date_trunc('hour', scrap_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, count(*) AS n_cards,
    count(*) FILTER (reject_reasons <> '') AS n_rejected,
    count(*) FILTER (landed_at > scrap_date + INTERVAL 1 HOUR) AS n_late,
    avg(price_usd::DOUBLE) FILTER (reject_reasons = '') AS mean_price
FROM tokens WHERE scrap_date IS NOT NULL GROUP BY ALL
"""

STREAM_SCRAPE_SESSIONS = """
WITH visits AS (
    SELECT change_status_process_log_id AS process_log_id, change_status_date AS visited_at, ad_status,
        visited_at > lag(visited_at) OVER (PARTITION BY process_log_id ORDER BY visited_at) + INTERVAL 30 MINUTE
            AS after_gap
    FROM ads_archive WHERE process_log_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY process_log_id ORDER BY visited_at) AS burst FROM visits
)
SELECT process_log_id, min(visited_at) AS first_at, max(visited_at) AS last_at, count(*) AS n_attempts,
    count(*) FILTER (ad_status = -1) AS n_bad
FROM numbered GROUP BY process_log_id, burst
"""

STREAM_LANDING_DELAY = """
SELECT row_id, ads_id, url, input_file_name,
    (epoch_us(landed_at) - epoch_us(change_status_date)) // 1000000 AS delay_seconds
FROM ads_archive JOIN cards ON url = source_id || card_url
WHERE ad_status = 2 AND abs(epoch_us(scrap_date) - epoch_us(change_status_date)) <= 60000000
"""

STREAM_PRICE_ALERTS = f"""
WITH {LISTINGS_CTE},
accepted AS (
    SELECT * FROM observations
    QUALIFY coalesce(scrap_date > max(scrap_date) OVER (
        PARTITION BY url ORDER BY landed_at, scrap_date, input_file_name
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT url, scrap_date, lag(scrap_date) OVER visits AS previous_scrap_date, lag(price_usd) OVER visits AS old_price,
    price_usd AS new_price
FROM accepted WINDOW visits AS (PARTITION BY url ORDER BY scrap_date) QUALIFY old_price <> new_price
"""

STREAM_REGISTRY_MERGE = f"""
SELECT *, (SELECT count(*) FROM ads_archive WHERE ads_archive.ads_id = merged.ads_id)
    + (SELECT count(*) FROM scrape_attempts WHERE scrape_attempts.ads_id = merged.ads_id) AS n_archived
FROM ({MERGE_OUTCOMES}) merged
"""
