-- One bar per symbol and date of the raw table and the fetch log together.
SELECT symbol, price_date, open_price, high_price, low_price, close_price, volume, fetched_at
FROM ((${operators/usable_raw}) UNION ALL BY NAME (${operators/usable_fetches}))
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY ${operators/winner_first}) = 1
