-- Every symbol on the trading calendar.
WITH bars AS (SELECT * FROM (${operators/raw_bars}) WHERE price_date IN (SELECT session_date FROM market_sessions)),
grid AS (
    SELECT symbol, session_date
    FROM (SELECT symbol, min(price_date) AS first_date, max(price_date) AS last_date FROM bars GROUP BY symbol)
    JOIN market_sessions ON session_date BETWEEN first_date AND last_date
)
SELECT grid.symbol, session_date, close_price, CASE WHEN price_date = session_date THEN volume ELSE 0 END AS volume,
    price_date AS source_date,
    (row_number() OVER (PARTITION BY grid.symbol, price_date ORDER BY session_date) - 1)::INT AS sessions_stale,
    price_date < session_date AS filled
FROM grid ASOF JOIN bars ON bars.symbol = grid.symbol AND session_date >= price_date
