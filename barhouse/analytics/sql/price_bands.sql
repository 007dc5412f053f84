-- Deviation bands, weighted price and average true range.
WITH reaches AS (
    SELECT *, [high_price, low_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date)] AS reach
    FROM (${operators/raw_bars})
)
SELECT symbol, price_date, close_price, avg(close_price) OVER last_30 AS band_middle,
    band_middle + 2 * stddev_pop(close_price) OVER last_30 AS band_upper,
    band_middle - 2 * stddev_pop(close_price) OVER last_30 AS band_lower,
    sum(close_ticks::HUGEINT * volume) OVER last_30 / sum(volume) OVER last_30 / 10000 AS weighted_price,
    avg(CASE WHEN list_count(reach) = 3 THEN list_max(reach) - list_min(reach) END) OVER last_14 AS avg_true_range
FROM reaches
WINDOW last_30 AS (PARTITION BY symbol ORDER BY price_date ROWS 29 PRECEDING),
    last_14 AS (PARTITION BY symbol ORDER BY price_date ROWS 13 PRECEDING)
QUALIFY count(*) OVER last_30 = 30
