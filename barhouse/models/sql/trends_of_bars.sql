-- The rows of `bars` with their moving averages and 252-row extremes.
SELECT *,
    ((2 * sum((close_price * 10000)::BIGINT) OVER last_7 + count(*) OVER last_7)
        // (2 * count(*) OVER last_7))::DECIMAL(10, 0) * 0.0001 AS moving_avg_7d,
    ((2 * sum((close_price * 10000)::BIGINT) OVER last_30 + count(*) OVER last_30)
        // (2 * count(*) OVER last_30))::DECIMAL(10, 0) * 0.0001 AS moving_avg_30d,
    max(high_price) OVER last_252 AS week_52_high,
    min(low_price) OVER last_252 AS week_52_low
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC, ${operators/winner_first}) AS age
    FROM bars
)
WINDOW last_7 AS (PARTITION BY symbol ORDER BY age DESC ROWS 6 PRECEDING),
    last_30 AS (PARTITION BY symbol ORDER BY age DESC ROWS 29 PRECEDING),
    last_252 AS (PARTITION BY symbol ORDER BY age DESC ROWS 251 PRECEDING)
