-- Weekly, monthly, quarterly and yearly bars.
WITH periods AS (
    SELECT symbol, grain, date_trunc(grain, price_date)::DATE AS period_start,
        first(open_price ORDER BY price_date) FILTER (open_price IS NOT NULL) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price,
        last(close_price ORDER BY price_date) AS close_price,
        sum(volume)::DECIMAL(38, 0) AS total_volume, count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM (${operators/raw_bars}))
    GROUP BY 1, 2, 3
)
SELECT *, close_price / lag(close_price) OVER (PARTITION BY symbol, grain ORDER BY period_start) - 1 AS period_return
FROM periods
