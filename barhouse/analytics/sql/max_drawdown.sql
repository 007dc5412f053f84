-- Each symbol's deepest fall from a peak.
WITH falls AS (
    SELECT *, max(close_price) OVER history AS peak, 1 - close_ticks / max(close_ticks) OVER history AS drawdown
    FROM (${operators/raw_bars})
    WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
),
troughs AS (
    SELECT symbol, price_date AS trough_date, close_price AS trough_close, peak AS peak_close FROM falls
    WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, price_date) = 1
)
SELECT symbol, max(drawdown) AS max_drawdown,
    max(price_date) FILTER (price_date < trough_date AND close_price = peak_close) AS peak_date,
    peak_close, trough_date, trough_close,
    min(price_date) FILTER (price_date > trough_date AND close_price >= peak_close) AS recovery_date,
    arg_max(drawdown, price_date) AS current_drawdown
FROM falls LEFT JOIN troughs USING (symbol)
GROUP BY symbol, peak_close, trough_date, trough_close
