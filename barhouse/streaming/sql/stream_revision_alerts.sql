-- The restated closes of the whole feed.
SELECT symbol, price_date, count(DISTINCT record_id) AS reports,
    min(close_price) AS min_close, max(close_price) AS max_close,
    first(close_price ORDER BY fetched_at, close_price) AS first_close, min(fetched_at) AS first_fetched_at,
    last(close_price ORDER BY fetched_at, close_price) AS latest_close, max(fetched_at) AS latest_fetched_at,
    first_close = latest_close AS reverted
FROM (${operators/usable_fetches})
GROUP BY symbol, price_date
HAVING 1000 * max(close_price) > 1005 * min(close_price)
