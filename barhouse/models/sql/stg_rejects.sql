-- The raw rows that staging drops.
SELECT *,
    CASE
        WHEN symbol IS NULL THEN 'null_symbol'
        WHEN price_date IS NULL THEN 'null_date'
        WHEN coalesce(close_price, 0) <= 0 THEN 'bad_close'
        WHEN coalesce(volume, 0) <= 0 THEN 'bad_volume'
    END AS reason
FROM raw_prices
WHERE reason IS NOT NULL
