-- Each symbol's latest 100 dates.
WITH bars AS (
    SELECT * FROM (SELECT * REPLACE (upper(trim(symbol, ' ')) AS symbol) FROM raw_prices)
    WHERE symbol IS NOT NULL AND price_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY ${operators/winner_first}) = 1
)
SELECT symbol, price_date, (row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC))::INT AS recency,
    open_price, high_price, low_price, close_price, volume, fetched_at
FROM bars
QUALIFY recency <= 100
