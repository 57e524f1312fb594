"""DuckDB SQL equivalents of the queries in `market`."""

from forecourt.queries.cards_sql import HISTORY_PRICES_CTE, TOKENS_CTE, week
from forecourt.queries.site_b_sql import SITE_B_TYPED_CARDS

# Defines `observations` (numbered per advert by `seen`), `debuts` (first per advert) and `listings` (last per advert).
LISTINGS_CTE = f"""
{TOKENS_CTE},
observations AS (
    SELECT *, regexp_extract_all(vehicle, '[^ ]+')[1] AS make, regexp_extract_all(vehicle, '[^ ]+')[2] AS model,
        CASE WHEN length(milage) <= 9 THEN TRY_CAST(milage AS BIGINT) END AS miles,
        row_number() OVER (PARTITION BY url ORDER BY scrap_date, landed_at, input_file_name) AS seen
    FROM valid_cards WHERE url IS NOT NULL AND scrap_date IS NOT NULL
),
debuts AS (SELECT * FROM observations WHERE seen = 1),
listings AS (SELECT * FROM observations QUALIFY seen = max(seen) OVER (PARTITION BY url))
"""

LATEST_LISTINGS = f"""
WITH {LISTINGS_CTE}
SELECT url, card_id, VIN, make, model, year, body, price_usd, miles, location, scrap_date FROM listings
"""

PRICE_VERSIONS = f"""
WITH {LISTINGS_CTE},
visits AS (SELECT url, scrap_date, min(price_usd) AS price_usd FROM observations GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY scrap_date)
        - row_number() OVER (PARTITION BY url, price_usd ORDER BY scrap_date) AS island
    FROM visits
),
runs AS (SELECT url, price_usd, island, min(scrap_date) AS valid_from, count(*) AS n_visits FROM islands GROUP BY ALL)
SELECT url, (row_number() OVER by_time)::INTEGER AS version, price_usd, valid_from,
    lead(valid_from) OVER by_time AS valid_to, n_visits
FROM runs WINDOW by_time AS (PARTITION BY url ORDER BY valid_from)
"""

PRICE_CHANGE_LOG = f"""
WITH {HISTORY_PRICES_CTE},
daily AS (
    SELECT * FROM history_prices WHERE url IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, date ORDER BY scrap_date DESC NULLS LAST, price) = 1
),
steps AS (
    SELECT url, date, lag(price) OVER by_date AS old_price, price AS new_price, lag(date) OVER by_date AS old_date
    FROM daily WINDOW by_date AS (PARTITION BY url ORDER BY date)
)
SELECT url, date, old_price, new_price,
    100 * (new_price - old_price)::DOUBLE / nullif(old_price, 0)::DOUBLE AS change_pct,
    (date - old_date)::INTEGER AS days_since_previous
FROM steps WHERE old_price <> new_price
"""

WEEKLY_PRICE_INDEX = f"""
WITH {LISTINGS_CTE},
weekly AS (
    SELECT url, {week("scrap_date")} AS week, arg_max(price_usd, seen)::DOUBLE AS price FROM observations GROUP BY ALL
),
ratios AS (
    SELECT later.week, count(*) AS n_matched, count(*) FILTER (later.price < earlier.price) AS n_cut,
        count(*) FILTER (later.price > earlier.price) AS n_raised, geomean(later.price / earlier.price) AS weekly_ratio
    FROM weekly later JOIN weekly earlier ON earlier.url = later.url AND earlier.week = later.week - 7
    WHERE later.price > 0 AND earlier.price > 0 GROUP BY ALL
)
SELECT *, 100 * product(weekly_ratio) OVER (ORDER BY week) AS price_index FROM ratios
"""

MARKET_ROLLUP = f"""
WITH {LISTINGS_CTE}
SELECT (3 - bit_count(grouping(make, model, year)))::INTEGER AS level, make, model, year, count(*) AS n_listings,
    min(price_usd) AS min_price, max(price_usd) AS max_price, avg(price_usd::DOUBLE) AS mean_price,
    median(price_usd::DOUBLE) AS median_price, avg(miles::DOUBLE) AS mean_miles
FROM listings GROUP BY ROLLUP (make, model, year) HAVING count(*) > 0
"""

PRICE_OUTLIERS = f"""
WITH {LISTINGS_CTE},
compared AS (
    SELECT url, year, price_usd, median(price_usd::DOUBLE) OVER peers AS median_price, count(*) OVER peers AS n_peers
    FROM listings WHERE year IS NOT NULL WINDOW peers AS (PARTITION BY year)
)
SELECT *, CASE WHEN price_usd < median_price THEN 'low' ELSE 'high' END AS side
FROM compared WHERE n_peers >= 5 AND (3 * price_usd < median_price OR price_usd > 3 * median_price)
"""

DEALER_SCORECARD = f"""
WITH {LISTINGS_CTE},
stock AS (
    SELECT trim(listings.location, ' ') AS dealer, listings.make, listings.price_usd,
        listings.price_usd < debuts.price_usd AS was_cut, count(*) OVER (PARTITION BY dealer, listings.make) AS n_alike
    FROM listings JOIN debuts USING (url) WHERE dealer <> ''
)
SELECT dealer AS location, count(*) AS n_listings, sum(price_usd)::BIGINT AS stock_value,
    median(price_usd::DOUBLE) AS median_price, count(*) FILTER (was_cut) / count(*) AS cut_share,
    first(make ORDER BY n_alike DESC, make) FILTER (make IS NOT NULL) AS top_make
FROM stock GROUP BY dealer
"""

CROSS_SITE_PRICE_GAP = f"""
WITH {LISTINGS_CTE},
offers_b AS (
    SELECT * FROM ({SITE_B_TYPED_CARDS}) WHERE price_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, make, model, year ORDER BY scrap_date DESC, price_usd) = 1
),
a AS (SELECT lower(make) AS make, lower(model) AS model, year, count(*) AS n_a, median(price_usd::DOUBLE) AS median_a
      FROM listings GROUP BY 1, 2, 3),
b AS (SELECT lower(make) AS make, lower(model) AS model, year, count(*) AS n_b, median(price_usd::DOUBLE) AS median_b
      FROM offers_b GROUP BY 1, 2, 3)
SELECT make, model, year, n_a, n_b, median_a, median_b, median_b / nullif(median_a, 0) AS price_ratio
FROM a JOIN b USING (make, model, year)
"""

COMPARABLE_LISTINGS = f"""
WITH {LISTINGS_CTE}
SELECT own.url,
    (row_number() OVER (PARTITION BY own.url
        ORDER BY abs(other.miles - own.miles), abs(other.year - own.year), other.url))::INTEGER AS position,
    other.url AS comparable_url, abs(other.miles - own.miles) AS miles_gap,
    (other.price_usd - own.price_usd)::BIGINT AS price_gap
FROM listings own JOIN listings other USING (make, model)
WHERE other.url <> own.url AND abs(other.year - own.year) <= 1 AND abs(other.miles - own.miles) <= 20000
QUALIFY position <= 5
"""

RELISTED_VEHICLES = f"""
WITH {LISTINGS_CTE},
chained AS (
    SELECT url, listings.usable_vin AS VIN,
        lag(url) OVER (PARTITION BY listings.usable_vin ORDER BY debuts.scrap_date, url) AS previous_url
    FROM listings JOIN debuts USING (url) WHERE listings.usable_vin IS NOT NULL
)
SELECT chained.*, (epoch_us(debuts.scrap_date) - epoch_us(earlier.scrap_date)) // 1000000 AS gap_seconds,
    (debuts.price_usd - earlier.price_usd)::BIGINT AS price_change, debuts.miles - earlier.miles AS miles_change,
    coalesce(debuts.miles - earlier.miles < -1000, false) AS rollback,
    coalesce(nullif(debuts.location, '') = earlier.location, false) AS same_dealer
FROM chained JOIN debuts USING (url) JOIN listings earlier ON earlier.url = previous_url
"""
