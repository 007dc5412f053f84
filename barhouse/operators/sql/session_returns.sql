-- Log returns between bars on consecutive sessions.
WITH bars AS (${operators/raw_bars}),
steps AS (SELECT session_date, lag(session_date) OVER (ORDER BY session_date) AS day_before FROM market_sessions)
SELECT now.symbol, session_date, ln(now.close_ticks / earlier.close_ticks) AS log_return
FROM steps
JOIN bars now ON now.price_date = session_date
JOIN bars earlier ON earlier.symbol = now.symbol AND earlier.price_date = day_before
