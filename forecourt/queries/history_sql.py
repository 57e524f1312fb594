"""DuckDB reference SQL for the queries in `history`."""

from forecourt.queries.cards_sql import NOW, TOKENS_CTE, week
from forecourt.queries.market_sql import LISTINGS_CTE

_ADVERTS_CTE = """
adverts AS (
    SELECT ads_id, source_id || card_url AS url, ad_group_id, insert_date FROM ads
    UNION ALL
    SELECT ads_id, source_id || card_url, ad_group_id, insert_date FROM ads_archive ANTI JOIN ads USING (ads_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY ads_id)
)
"""

_LATEST_VISIT_FILTER = "QUALIFY row_number() OVER (PARTITION BY ads_id ORDER BY change_status_date DESC, row_id DESC) = 1"

ADVERT_LIFETIMES = f"""
WITH {_ADVERTS_CTE},
endings AS (
    SELECT ads_id, change_status_date AS ended_at, ad_status FROM ads_archive WHERE ad_status IN (1, -1)
    QUALIFY row_number() OVER (PARTITION BY ads_id ORDER BY change_status_date, row_id) = 1
)
SELECT adverts.*, (SELECT count(*) FROM ads_archive WHERE ads_archive.ads_id = adverts.ads_id) AS n_attempts, ended_at,
    CASE ad_status WHEN 1 THEN 'delisted' WHEN -1 THEN 'bad_data' ELSE 'open' END AS fate,
    greatest((epoch_us(coalesce(ended_at, {NOW})) - epoch_us(insert_date)) // 86400000000, 0)::INTEGER AS days_listed
FROM adverts LEFT JOIN endings USING (ads_id)
"""

_LIFETIMES_CTE = (
    f"lives AS (SELECT * FROM ({ADVERT_LIFETIMES}) WHERE NOT contains(url, '?'))"
)

REGISTRY_AS_OF = f"""
WITH {_ADVERTS_CTE},
states AS (SELECT * FROM ads_archive WHERE change_status_date <= TIMESTAMPTZ '2023-05-01 00:00:00+00' {_LATEST_VISIT_FILTER})
SELECT ads_id, url, adverts.insert_date, coalesce(ad_status, 0) AS ad_status, change_status_date
FROM adverts LEFT JOIN states USING (ads_id)
WHERE adverts.insert_date <= TIMESTAMPTZ '2023-05-01 00:00:00+00' AND coalesce(ad_status, 0) NOT IN (1, -1)
"""

STATUS_TRANSITIONS = f"""
WITH steps AS (
    SELECT {week("change_status_date")} AS week, lag(ad_status, 1, 0) OVER visits AS from_status,
        ad_status AS to_status,
        (epoch_us(change_status_date) - epoch_us(coalesce(lag(change_status_date) OVER visits, insert_date)))
            / 3600000000 AS wait
    FROM ads_archive WINDOW visits AS (PARTITION BY ads_id ORDER BY change_status_date, row_id)
)
SELECT week, from_status, to_status, count(*) AS n_transitions, avg(wait) AS mean_wait_hours,
    max(wait) AS max_wait_hours
FROM steps GROUP BY ALL
"""

SEARCH_CELL_YIELD = f"""
WITH {_LIFETIMES_CTE}
SELECT year, price_min, count(DISTINCT ad_group_id) AS n_groups, count(*) FILTER (ads_id IS NULL) AS n_barren_groups,
    count(ads_id) AS n_adverts, count(*) FILTER (fate = 'open') AS n_open,
    count(ads_id) / count(DISTINCT ad_group_id) AS adverts_per_group,
    max(page_num) FILTER (ads_id IS NOT NULL) AS deepest_page
FROM ad_groups LEFT JOIN lives USING (ad_group_id) GROUP BY year, price_min
"""

DAILY_INVENTORY = f"""
WITH {_LIFETIMES_CTE},
stays AS (
    SELECT fate, (insert_date AT TIME ZONE 'UTC')::DATE AS came,
        CASE WHEN ended_at IS NOT NULL THEN greatest((ended_at AT TIME ZONE 'UTC')::DATE, came) END AS went
    FROM lives
),
calendar AS (SELECT unnest(generate_series(DATE '2023-03-01', DATE '2023-05-31', INTERVAL 1 DAY))::DATE AS day)
SELECT day, count(*) FILTER (came = day) AS n_added, count(*) FILTER (went = day AND fate = 'delisted') AS n_delisted,
    count(*) FILTER (went = day AND fate = 'bad_data') AS n_bad_data,
    count(came) FILTER (went IS NULL OR went > day) AS n_open
FROM calendar LEFT JOIN stays ON came <= day GROUP BY day
"""

LISTING_SURVIVAL = f"""
WITH {_LIFETIMES_CTE},
banded AS (SELECT price_min, days_listed, fate FROM lives JOIN ad_groups USING (ad_group_id)),
losses AS (SELECT price_min, days_listed, count(*) AS n_delisted FROM banded WHERE fate = 'delisted' GROUP BY ALL),
steps AS (
    SELECT price_min, losses.days_listed, count(*) AS n_at_risk, n_delisted
    FROM losses JOIN banded USING (price_min) WHERE banded.days_listed >= losses.days_listed GROUP BY ALL
)
SELECT *, product(1 - n_delisted / n_at_risk) OVER (PARTITION BY price_min ORDER BY days_listed) AS survival FROM steps
"""

PRICE_AT_DELISTING = f"""
WITH {LISTINGS_CTE},
priced AS (
    SELECT ads_id, advert.url, ended_at, arg_min(price_usd, seen) AS first_price,
        arg_max(price_usd, seen) AS last_price, max(scrap_date) AS last_seen_at
    FROM ({ADVERT_LIFETIMES}) advert
    LEFT JOIN observations ON observations.url = advert.url AND scrap_date BETWEEN insert_date AND ended_at
    WHERE fate = 'delisted' GROUP BY ALL
)
SELECT *, 100 * (first_price - last_price)::DOUBLE / nullif(first_price, 0)::DOUBLE AS discount_pct FROM priced
"""

REGISTRY_DRIFT = f"""
WITH archived AS (SELECT * FROM ads_archive {_LATEST_VISIT_FILTER}),
compared AS (
    SELECT ads_id, ads.ad_status AS registry_status, ads.change_status_date AS registry_date,
        archived.ad_status AS archive_status, archived.change_status_date AS archive_date,
        epoch(ads.change_status_date) - epoch(archived.change_status_date) AS lead_seconds
    FROM ads FULL JOIN archived USING (ads_id)
)
SELECT ads_id,
    CASE WHEN registry_status IS NULL AND archive_status NOT IN (1, -1) THEN 'lost'
         WHEN registry_status IS NOT NULL AND (registry_status IN (1, -1) OR archive_status IN (1, -1))
             THEN 'not_deleted'
         WHEN registry_status IS NOT NULL AND archive_status IS NOT NULL
             AND (registry_status <> archive_status OR registry_date IS NULL OR lead_seconds < -60) THEN 'not_updated'
         WHEN registry_status = 2 AND (archive_status IS NULL OR lead_seconds > 60) THEN 'not_archived'
    END AS problem,
    registry_status, registry_date, archive_status, archive_date
FROM compared WHERE problem IS NOT NULL
"""

FIELD_QUALITY = f"""
WITH {TOKENS_CTE},
entries AS (
    SELECT {week("landed_at")} AS week,
        unnest(['card_id', 'location', 'VIN', 'transmission', 'engine', 'fuel', 'milage', 'body', 'drive', 'color'])
            AS field,
        trim(unnest([card_id, location, VIN, transmission, engine, fuel, milage, body, drive, color]), ' ') AS value
    FROM tokens
)
SELECT week, field, count(*) AS n_rows, count(*) - count(value) AS n_null, count(*) FILTER (value = '') AS n_blank,
    count(*) FILTER (value IN ('–', '-')) AS n_dash,
    count(DISTINCT value) FILTER (value NOT IN ('', '–', '-')) AS n_distinct
FROM entries GROUP BY ALL
"""

FETCH_HEALTH = """
SELECT kind, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_fetches,
    count(*) FILTER (status_code = 200) AS n_ok, count(*) FILTER (status_code IN (404, 410)) AS n_gone,
    count(status_code) - n_ok - n_gone AS n_refused, n_fetches - count(status_code) AS n_unanswered,
    1 - (n_ok + n_gone) / n_fetches AS failure_share
FROM (
    SELECT 'search_pages' AS kind, status_code, fetched_at FROM search_pages UNION ALL
    SELECT 'advert_pages', status_code, fetched_at FROM advert_pages UNION ALL
    SELECT 'site_b_pages', status_code, fetched_at FROM site_b_pages
)
GROUP BY kind, hour_start
"""

CARD_ID_COLLISIONS = f"""
WITH {TOKENS_CTE}
SELECT card_id, count(DISTINCT usable_vin) AS n_vins, count(*) AS n_cards, count(DISTINCT url) AS n_urls,
    count(DISTINCT location) AS n_locations
FROM valid_cards GROUP BY card_id HAVING n_vins >= 2
"""
