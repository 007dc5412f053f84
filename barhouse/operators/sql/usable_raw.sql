-- The raw rows with a symbol, a date and a positive close and volume.
SELECT upper(trim(symbol, ' ')) AS symbol, price_date,
    open_price, high_price, low_price, close_price, volume, fetched_at
FROM raw_prices
WHERE symbol IS NOT NULL AND price_date IS NOT NULL AND close_price > 0 AND volume > 0
