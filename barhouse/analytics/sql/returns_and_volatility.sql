-- Returns and rolling volatility.
WITH steps AS (
    SELECT symbol, price_date, (price_date - lag(price_date) OVER history)::INT AS days_since,
        close_ticks / lag(close_ticks) OVER history - 1 AS daily_return,
        ln(close_ticks / lag(close_ticks) OVER history) AS log_return,
        close_ticks / first_value(close_ticks) OVER history AS growth
    FROM (${operators/raw_bars})
    WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
)
SELECT *,
    CASE WHEN count(log_return) OVER last_30 = 30 THEN stddev_samp(log_return) OVER last_30 * sqrt(252) END
        AS volatility_30
FROM steps
WINDOW last_30 AS (PARTITION BY symbol ORDER BY price_date ROWS 29 PRECEDING)
