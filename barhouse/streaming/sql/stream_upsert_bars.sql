-- The current bars of the whole feed.
SELECT symbol, price_date, open_price, high_price, low_price, close_price, volume, fetched_at, first_fetched_at
FROM (${operators/feed_bars})
JOIN (SELECT symbol, price_date, min(fetched_at) AS first_fetched_at FROM (${operators/usable_fetches}) GROUP BY 1, 2)
USING (symbol, price_date)
