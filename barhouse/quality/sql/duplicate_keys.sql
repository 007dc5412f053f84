-- The normalised keys with several rows.
SELECT upper(trim(spelling, ' ')) AS symbol, price_date, count(*) AS row_count,
    count(DISTINCT [spelling]) AS spellings,
    count(DISTINCT (open_price, high_price, low_price, close_price, volume)) AS versions,
    min(close_price) AS min_close, max(close_price) AS max_close, spellings = row_count AS hidden
FROM (SELECT * RENAME (symbol AS spelling) FROM raw_prices)
GROUP BY 1, 2
HAVING count(*) > 1
