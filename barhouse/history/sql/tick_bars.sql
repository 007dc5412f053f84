-- Daily bars from events.
WITH bars AS (
    SELECT upper(trim(event_type, ' ')) AS symbol, ts::DATE AS price_date,
        first(value ORDER BY ts, event_id, value) AS open_price, max(value) AS high_price, min(value) AS low_price,
        last(value ORDER BY ts, event_id, value) AS close_price, count(*) AS volume
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value) AND value > 0
    GROUP BY 1, 2
)
SELECT *, ${operators/direction} AS price_direction,
    avg(close_price) OVER (PARTITION BY symbol ORDER BY price_date ROWS 6 PRECEDING) AS moving_avg_7d
FROM bars
