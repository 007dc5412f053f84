-- Each symbol's figures, computed afresh from what was loaded by each run day.
WITH known AS (
    SELECT * FROM (SELECT DISTINCT run_date AS as_of FROM fetched_bars)
    JOIN (${operators/usable_fetches}) ON loaded_at::DATE <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, symbol, price_date ORDER BY ${operators/winner_first}) = 1
)
SELECT as_of, symbol, count(*) AS total_trading_days, max(price_date) AS last_date,
    arg_max(close_price, price_date) AS last_close,
    ((2 * sum((close_price * 10000)::BIGINT) + count(*)) // (2 * count(*)))::DECIMAL(10, 0) * 0.0001 AS avg_close_price,
    ((20000 * count(*) FILTER (close_price > open_price) + count(*)) // (2 * count(*)))::DECIMAL(5, 0) * 0.01
        AS win_rate_pct
FROM known
GROUP BY as_of, symbol
