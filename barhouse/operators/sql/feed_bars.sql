-- One bar per symbol and date of the fetch log.
SELECT * FROM (${operators/usable_fetches})
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY ${operators/winner_first}) = 1
