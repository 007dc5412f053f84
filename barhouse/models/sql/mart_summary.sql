-- The daily summary mart.
WITH bars AS (${models/stg_prices})
SELECT * EXCLUDE (day_of_week, fetched_at, age) FROM (${models/trends_of_bars})
