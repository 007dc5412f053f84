-- The six model tests.
WITH staged AS (${models/stg_prices}), mart AS (${models/mart_performance}),
results(model, column_name, test, rows_tested, failures) AS (
    SELECT 'stg_prices', 'symbol', 'not_null', count(*), count(*) - count(symbol) FROM staged
    UNION ALL SELECT 'stg_prices', 'price_date', 'not_null', count(*), count(*) - count(price_date) FROM staged
    UNION ALL SELECT 'stg_prices', 'close_price', 'not_null', count(*), count(*) - count(close_price) FROM staged
    UNION ALL SELECT 'stg_prices', 'volume', 'not_null', count(*), count(*) - count(volume) FROM staged
    UNION ALL SELECT 'mart_performance', 'symbol', 'not_null', count(*), count(*) - count(symbol) FROM mart
    UNION ALL SELECT 'mart_performance', 'symbol', 'unique', (SELECT count(*) FROM mart), count(symbol)
    FROM (SELECT symbol FROM mart GROUP BY symbol HAVING count(*) > 1)
)
SELECT *, failures = 0 AS passed FROM results
