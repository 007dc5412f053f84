-- The fetched rows with a symbol and a date.
SELECT * REPLACE (upper(trim(symbol, ' ')) AS symbol)
FROM fetched_bars
WHERE symbol IS NOT NULL AND price_date IS NOT NULL
