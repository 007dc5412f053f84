-- The first breakout of each symbol, date and side in the whole feed.
WITH ranges AS (
    SELECT symbol, max(price_date) AS range_end, min(low_price) AS range_low, max(high_price) AS range_high
    FROM (
        FROM (${operators/raw_bars})
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC) <= 252
    )
    GROUP BY symbol
),
later AS (SELECT * FROM (${operators/usable_fetches}) JOIN ranges USING (symbol) WHERE price_date > range_end),
breakouts AS (
    SELECT *, 'HIGH' AS kind, range_high AS bound FROM later WHERE close_price > range_high
    UNION ALL SELECT *, 'LOW', range_low FROM later WHERE close_price < range_low
)
SELECT symbol, price_date, kind, close_price, bound, fetched_at
FROM breakouts
QUALIFY row_number() OVER (PARTITION BY symbol, price_date, kind ORDER BY fetched_at, close_price) = 1
