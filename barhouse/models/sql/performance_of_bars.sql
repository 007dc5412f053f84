-- The performance figures of each symbol in `bars`.
SELECT symbol, count(*) AS total_trading_days, min(price_date) AS first_date, max(price_date) AS last_date,
    min(low_price) AS all_time_low, max(high_price) AS all_time_high,
    ((2 * sum((close_price * 10000)::BIGINT) + count(*)) // (2 * count(*)))::DECIMAL(10, 0) * 0.0001 AS avg_close_price,
    ((2 * sum(volume) + count(*)) // (2 * count(*)))::BIGINT AS avg_daily_volume,
    count(*) FILTER (close_price > open_price) AS up_days,
    count(*) FILTER (close_price < open_price) AS down_days,
    count(*) FILTER (close_price = open_price OR open_price IS NULL) AS flat_days,
    ((20000 * up_days + count(*)) // (2 * count(*)))::DECIMAL(5, 0) * 0.01 AS win_rate_pct
FROM bars
GROUP BY symbol
