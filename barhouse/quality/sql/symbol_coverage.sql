-- The loaded symbols against the expected ones.
WITH symbols AS (
    SELECT symbol, sum(loaded)::BIGINT AS row_count, min(loaded) = 0 AS expected
    FROM (SELECT symbol, 1 AS loaded FROM raw_prices UNION ALL SELECT symbol, 0 FROM watchlist)
    GROUP BY symbol
)
SELECT symbol, CASE WHEN NOT expected THEN 'unexpected' WHEN row_count = 0 THEN 'missing' ELSE 'present' END AS status,
    row_count, symbol IS NOT NULL AND row_count BETWEEN 1 AND 49 AS too_short,
    CASE WHEN NOT expected AND upper(trim(symbol, ' ')) IN (SELECT symbol FROM watchlist)
        THEN upper(trim(symbol, ' ')) END AS meant_symbol
FROM symbols
