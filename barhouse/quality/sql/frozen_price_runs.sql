-- Stretches of five or more bars with one close.
WITH marked AS (
    SELECT *, max(price_date) OVER (PARTITION BY symbol) AS last_date,
        row_number() OVER (PARTITION BY symbol ORDER BY price_date)
            - row_number() OVER (PARTITION BY symbol, close_price ORDER BY price_date) AS stretch
    FROM (${operators/raw_bars})
)
SELECT symbol, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS bars, close_price,
    sum(volume)::DECIMAL(38, 0) AS total_volume, max(price_date) = max(last_date) AS ongoing
FROM marked
GROUP BY symbol, close_price, stretch
HAVING count(*) >= 5
