-- Each symbol by weekday and by month.
WITH bars AS (
    SELECT *, avg(volume) OVER (PARTITION BY symbol) AS usual_volume,
        CASE WHEN open_price > 0 THEN (${operators/pct_change} * 100)::HUGEINT END AS hundredths
    FROM (${operators/raw_bars})
),
slotted AS (
    SELECT *, unnest(['weekday', 'month']) AS kind, unnest([dayofweek(price_date), month(price_date)])::INT AS slot
    FROM bars
)
SELECT symbol, kind, slot, count(*) AS bars,
    ((20000 * count(*) FILTER (close_price > open_price) + count(*)) // (2 * count(*)))::DECIMAL(5, 0) * 0.01
        AS win_rate_pct,
    (sign(sum(hundredths)) * ((200 * abs(sum(hundredths)) + count(hundredths))
        // nullif(2 * count(hundredths), 0)))::DECIMAL(20, 0) * 0.0001 AS avg_pct_change,
    avg(volume) / max(usual_volume) AS relative_volume
FROM slotted
GROUP BY symbol, kind, slot
