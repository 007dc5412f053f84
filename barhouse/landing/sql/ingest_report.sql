-- The response that decided each run and symbol.
SELECT run_date, symbol, response_id, outcome, CASE WHEN used THEN entries ELSE 0 END AS bars_landed,
    symbol_skipped AS skipped
FROM (${landing/response_outcomes})
JOIN (SELECT DISTINCT response_id, fetched_at FROM api_responses) USING (response_id)
QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY used DESC, fetched_at DESC, response_id DESC) = 1
