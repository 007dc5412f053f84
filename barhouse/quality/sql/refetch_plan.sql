-- The watched symbols that lack sessions, most urgent first, found by listing every session that is due.
WITH due AS (
    SELECT session_date, row_number() OVER (ORDER BY session_date DESC) AS age
    FROM market_sessions
    WHERE session_date < (SELECT max(loaded_at)::DATE FROM raw_prices)
),
covered AS (
    SELECT DISTINCT upper(trim(symbol, ' ')) AS symbol, age
    FROM raw_prices JOIN due ON session_date = price_date
    WHERE close_price > 0
),
extents AS (SELECT symbol, min(age) AS newest, max(age) AS oldest FROM covered GROUP BY symbol),
lacking AS (
    SELECT symbol, count(*) FILTER (age < newest) AS sessions_behind,
        count(*) FILTER (age > newest) AS sessions_missing, IF(max(age) <= 100, 'compact', 'full') AS output_size
    FROM (FROM extents JOIN due ON age <= oldest) ANTI JOIN covered USING (symbol, age)
    GROUP BY symbol
    UNION ALL
    SELECT symbol, NULL, NULL, 'full' FROM watchlist ANTI JOIN covered USING (symbol)
)
SELECT row_number() OVER (ORDER BY sessions_behind DESC NULLS FIRST, sessions_missing DESC, symbol) AS priority, *
FROM lacking SEMI JOIN watchlist USING (symbol)
