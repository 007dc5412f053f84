-- How far each watched symbol lags behind after each run.
WITH reports AS (SELECT * FROM (${operators/keyed_fetches}) WHERE close_price > 0 AND price_date <= run_date),
due AS (SELECT symbol, unnest((SELECT list(DISTINCT run_date) FROM fetched_bars)) AS run_date FROM watchlist),
known AS (
    SELECT due.symbol, due.run_date, count(DISTINCT fetched_at) FILTER (reports.run_date = due.run_date) AS fetches,
        max(reports.run_date) AS last_run, max(price_date) AS latest_date
    FROM due LEFT JOIN reports ON reports.symbol = due.symbol AND reports.run_date <= due.run_date
    GROUP BY due.symbol, due.run_date
),
lagging AS (
    SELECT *, CASE WHEN latest_date IS NOT NULL THEN
        (SELECT count(*) FROM market_sessions WHERE session_date > latest_date AND session_date < run_date)
    END AS sessions_behind
    FROM known
)
SELECT *, coalesce(sessions_behind > 0, true) AS stale FROM lagging
