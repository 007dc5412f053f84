-- Where the shorter average changes sides of the longer.
WITH bars AS (${operators/raw_bars}),
sided AS (
    SELECT *, CASE WHEN moving_avg_7d > moving_avg_30d THEN 'ABOVE' WHEN moving_avg_7d < moving_avg_30d THEN 'BELOW' END
        AS side
    FROM (${models/trends_of_bars})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price_date) >= 30
),
crossings AS (
    SELECT symbol, price_date, side, close_price, moving_avg_7d, moving_avg_30d FROM sided
    WHERE side IS NOT NULL
    QUALIFY side <> lag(side) OVER (PARTITION BY symbol ORDER BY price_date)
)
SELECT *, lead(price_date) OVER history AS next_date, lead(close_price) OVER history / close_price - 1 AS return_to_next
FROM crossings
WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
