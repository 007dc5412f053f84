-- The staging model.
SELECT symbol, price_date, year(price_date)::INT AS price_year, month(price_date)::INT AS price_month,
    dayofweek(price_date)::INT AS day_of_week, open_price, high_price, low_price, close_price, volume,
    close_price - open_price AS price_change, ${operators/pct_change} AS pct_change,
    ${operators/direction} AS price_direction, fetched_at
FROM (${operators/usable_raw})
