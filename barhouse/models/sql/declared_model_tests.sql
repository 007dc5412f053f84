-- The tests of the keys, and the six further ones of the strict declarations.
WITH staged AS (${models/stg_prices}), mart AS (${models/mart_performance}),
results(model, column_name, test, rows_tested, failures) AS (
    SELECT 'stg_prices', 'open_price', 'not_null', count(*), count(*) - count(open_price) FROM staged
    UNION ALL SELECT 'stg_prices', 'day_of_week', 'accepted_values', count(*),
        count(DISTINCT day_of_week) FILTER (day_of_week NOT BETWEEN 1 AND 5) FROM staged
    UNION ALL SELECT 'stg_prices', 'price_date', 'relationships', count(*),
        count(*) FILTER (price_date NOT IN (SELECT session_date FROM market_sessions)) FROM staged
    UNION ALL SELECT 'mart_summary', 'pct_change', 'not_null', count(*), count(*) - count(pct_change) FROM staged
    UNION ALL SELECT 'mart_summary', 'symbol,price_date', 'unique', (SELECT count(*) FROM staged), count(*)
    FROM (SELECT 1 FROM staged GROUP BY symbol, price_date HAVING count(*) > 1)
    UNION ALL SELECT 'mart_performance', 'symbol', 'relationships', count(*),
        count(*) FILTER (symbol NOT IN (SELECT symbol FROM watchlist)) FROM mart
)
SELECT *, failures = 0 AS passed FROM results
UNION ALL SELECT * FROM (${models/build_and_test_models})
