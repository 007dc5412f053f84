-- One bar per symbol and date of the raw table, with its close and open in ticks.
SELECT *, (close_price * 10000)::BIGINT AS close_ticks, (open_price * 10000)::BIGINT AS open_ticks
FROM (${operators/usable_raw})
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY ${operators/winner_first}) = 1
