-- The least-squares line of each symbol's log close.
WITH points AS (
    SELECT *, ln(close_price) AS level, (price_date - max(price_date) OVER (PARTITION BY symbol)) / 365.25 AS elapsed
    FROM (${operators/raw_bars}) JOIN market_sessions ON session_date = price_date
)
SELECT symbol, count(*) AS bars, regr_slope(level, elapsed) AS yearly_slope,
    CASE WHEN count(DISTINCT close_price) > 1 THEN corr(level, elapsed) ** 2 END AS r_squared,
    exp(regr_intercept(level, elapsed)) AS trend_close, arg_max(close_price, price_date) / trend_close AS last_to_trend
FROM points
GROUP BY symbol
HAVING count(*) >= 50
