-- Days with three times the usual volume.
SELECT symbol, price_date, volume, sum(volume) OVER earlier / 30 AS usual_volume, volume / usual_volume AS volume_ratio,
    close_ticks / lag(close_ticks) OVER history - 1 AS day_return,
    lead(close_ticks, 5) OVER history / close_ticks - 1 AS return_next_5
FROM (${operators/raw_bars})
WINDOW history AS (PARTITION BY symbol ORDER BY price_date),
    earlier AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 30 AND 10 * volume::HUGEINT >= sum(volume) OVER earlier
