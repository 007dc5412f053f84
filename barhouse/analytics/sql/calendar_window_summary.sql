-- Averages and extremes over spans of days.
SELECT symbol, price_date, close_price,
    ((2 * sum(close_ticks) OVER days_7 + count(*) OVER days_7)
        // (2 * count(*) OVER days_7))::DECIMAL(10, 0) * 0.0001 AS avg_7_days,
    ((2 * sum(close_ticks) OVER days_30 + count(*) OVER days_30)
        // (2 * count(*) OVER days_30))::DECIMAL(10, 0) * 0.0001 AS avg_30_days,
    max(high_price) OVER days_364 AS high_52_weeks, min(low_price) OVER days_364 AS low_52_weeks,
    (count(*) OVER days_7)::INT AS bars_7_days, (count(*) OVER days_30)::INT AS bars_30_days,
    (count(*) OVER days_364)::INT AS bars_52_weeks
FROM (${operators/raw_bars})
WINDOW days_7 AS (PARTITION BY symbol ORDER BY price_date RANGE INTERVAL 6 DAYS PRECEDING),
    days_30 AS (PARTITION BY symbol ORDER BY price_date RANGE INTERVAL 29 DAYS PRECEDING),
    days_364 AS (PARTITION BY symbol ORDER BY price_date RANGE INTERVAL 363 DAYS PRECEDING)
