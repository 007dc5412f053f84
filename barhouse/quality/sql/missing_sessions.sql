-- The gaps inside each symbol's history.
WITH covered AS (
    SELECT DISTINCT upper(trim(symbol, ' ')) AS symbol, price_date
    FROM raw_prices JOIN market_sessions ON session_date = price_date
    WHERE symbol IS NOT NULL AND close_price > 0
),
steps AS (
    SELECT symbol, lag(price_date) OVER (PARTITION BY symbol ORDER BY price_date) AS date_before,
        price_date AS date_after
    FROM covered
)
SELECT symbol, min(session_date) AS gap_start, max(session_date) AS gap_end, count(*) AS sessions_missing,
    date_before, date_after
FROM steps JOIN market_sessions ON session_date > date_before AND session_date < date_after
GROUP BY symbol, date_before, date_after
