-- Closes far from the median of their neighbourhood.
WITH centred AS (
    SELECT *, median(close_ticks::DOUBLE) OVER around AS middle, (count(*) OVER around)::INT AS neighbourhood_bars
    FROM (${operators/raw_bars})
    WINDOW around AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT symbol, price_date, close_price, (middle * 10)::DECIMAL(11, 0) * 0.00001 AS median_close, neighbourhood_bars,
    close_ticks / middle AS ratio
FROM centred
WHERE neighbourhood_bars >= 5 AND (close_ticks > 2 * middle OR close_ticks < middle / 2)
