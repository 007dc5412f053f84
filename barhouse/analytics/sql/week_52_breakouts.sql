-- New 52-week highs and lows.
WITH sides AS (
    SELECT symbol, price_date, unnest(['HIGH', 'LOW']) AS kind, unnest([1, -1]) AS way,
        unnest([high_price, low_price]) AS extreme
    FROM (${operators/raw_bars})
),
records AS (
    SELECT *, max({reach: way * extreme, day: price_date, extreme: extreme}) FILTER (extreme IS NOT NULL) OVER earlier
        AS held
    FROM sides
    WINDOW earlier AS (PARTITION BY symbol, kind ORDER BY price_date ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 251
)
SELECT symbol, price_date, kind, extreme AS new_extreme, held.extreme AS old_extreme, held.day AS old_date
FROM records
WHERE way * extreme > held.reach
