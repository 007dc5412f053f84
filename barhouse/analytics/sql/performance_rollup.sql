-- Totals by sector, year and month.
WITH placed AS (
    SELECT * REPLACE (coalesce(sector, 'Unknown') AS sector),
        year(price_date)::INT AS price_year, month(price_date)::INT AS price_month
    FROM (${operators/raw_bars}) LEFT JOIN watchlist USING (symbol)
)
SELECT
    CASE
        WHEN sector IS NULL THEN 'all' WHEN price_year IS NULL THEN 'sector' WHEN price_month IS NULL THEN 'year'
        ELSE 'month'
    END AS level,
    sector, price_year, price_month, count(DISTINCT symbol) AS symbols, count(*) AS bars,
    count(*) FILTER (close_price > open_price) AS up_days, count(*) FILTER (close_price < open_price) AS down_days,
    ((20000 * up_days + count(*)) // (2 * count(*)))::DECIMAL(5, 0) * 0.01 AS win_rate_pct,
    sum(close_price::DECIMAL(19, 4) * volume) AS traded_value
FROM placed
GROUP BY ROLLUP (sector, price_year, price_month)
HAVING count(*) > 0
