-- Days loaded, highest close and latest close per symbol.
WITH latest AS (
    SELECT * FROM raw_prices
    WHERE price_date IS NOT NULL AND close_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC, ${operators/winner_first}) = 1
)
SELECT totals.*, price_date AS latest_date, close_price AS latest_close
FROM (SELECT symbol, count(*) AS days_loaded, max(close_price) AS max_close FROM raw_prices GROUP BY symbol) totals
LEFT JOIN latest ON latest.symbol IS NOT DISTINCT FROM totals.symbol
