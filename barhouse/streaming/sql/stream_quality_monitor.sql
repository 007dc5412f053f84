-- The hourly quality figures of the whole feed.
WITH checked AS (
    SELECT date_trunc('hour', fetched_at) AS hour_start, symbol IS NULL OR price_date IS NULL AS null_key,
        (open_price > 0 AND close_price BETWEEN 0.01 AND 10000) IS NOT TRUE AS bad_price,
        (high_price >= low_price) IS NOT TRUE AS bad_range,
        (epoch_us(loaded_at) - epoch_us(fetched_at)) / 1000000 AS delay
    FROM (SELECT DISTINCT * FROM fetched_bars)
)
SELECT hour_start, count(*) AS records, count(*) FILTER (null_key) AS null_keys,
    count(*) FILTER (bad_price) AS bad_prices, count(*) FILTER (bad_range) AS bad_ranges,
    count(*) FILTER (null_key OR bad_price OR bad_range) AS failing, failing > 0 AS alert,
    count(*) FILTER (delay > 3600) AS late, floor(max(delay))::BIGINT AS max_delay_seconds
FROM checked
GROUP BY hour_start
