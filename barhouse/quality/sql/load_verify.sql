-- Rows per symbol, with the table's totals.
SELECT symbol, row_number() OVER (ORDER BY symbol NULLS LAST) AS position, count(*) AS row_count,
    (sum(count(*)) OVER ())::BIGINT AS total_rows, count(*) OVER () AS total_symbols
FROM raw_prices
GROUP BY symbol
