-- Every raw row with the list of the row-level checks that it breaks.
SELECT raw.*, list_filter([
    CASE WHEN raw.symbol IS NULL THEN 1 END,
    CASE WHEN price_date IS NULL THEN 2 END,
    CASE WHEN close_price > 0 THEN NULL ELSE 3 END,
    CASE WHEN high_price >= low_price THEN NULL ELSE 4 END,
    CASE WHEN volume = 0 AND NOT coalesce(zero_volume_ok, false) THEN 5 END,
    CASE WHEN open_price > 0 THEN NULL ELSE 6 END,
    CASE WHEN price_date > (SELECT max(loaded_at)::DATE FROM raw_prices) THEN 8 END,
    CASE WHEN close_price BETWEEN 0.01 AND 10000 THEN NULL ELSE 9 END,
    CASE WHEN high_price >= close_price THEN NULL ELSE 10 END,
    CASE WHEN low_price <= close_price THEN NULL ELSE 11 END,
    CASE WHEN volume < 10000000000 THEN NULL ELSE 14 END
], lambda id: id IS NOT NULL) AS broken
FROM raw_prices raw LEFT JOIN watchlist ON raw.symbol = watchlist.symbol
