-- The 14 checks, without their descriptions.
WITH findings(check_id) AS (
    SELECT unnest(broken) FROM (${quality/judged_rows})
    UNION ALL SELECT 7 FROM (SELECT symbol FROM raw_prices EXCEPT SELECT symbol FROM watchlist)
    UNION ALL SELECT 7 FROM (SELECT symbol FROM watchlist EXCEPT SELECT symbol FROM raw_prices)
    UNION ALL (SELECT 12 FROM raw_prices QUALIFY row_number() OVER (PARTITION BY symbol, price_date) > 1)
    UNION ALL (SELECT 13 FROM raw_prices WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) < 50)
),
results AS (
    SELECT id::INT AS check_id, count(findings.check_id) AS violations,
        violations = 0
            AND (id <> 8 OR (SELECT count(price_date) FROM raw_prices) > 0)
            AND (id <> 13 OR (SELECT count(symbol) FROM raw_prices) > 0) AS passed
    FROM range(1, 15) checks(id) LEFT JOIN findings ON findings.check_id = id
    GROUP BY id
)
SELECT *, (count(*) FILTER (NOT passed) OVER ())::INT AS checks_failed FROM results
