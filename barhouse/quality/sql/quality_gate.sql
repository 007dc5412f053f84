-- The eight checks of the daily run, without their descriptions.
WITH counts AS (
    SELECT unnest(range(1, 9))::INT AS check_id, unnest(found) AS violations
    FROM (
        SELECT [
            count(*) - count(symbol),
            count(*) - count(price_date),
            count(*) - count(*) FILTER (close_price > 0),
            count(*) - count(*) FILTER (high_price >= low_price),
            count(*) - count(*) FILTER (open_price > 0),
            greatest(0, 3 - count(DISTINCT [symbol])),
            count(*) - count(DISTINCT (symbol, price_date)),
            count(*) - count(*) FILTER (close_price BETWEEN 0.01 AND 10000)
        ] AS found
        FROM raw_prices
    )
)
SELECT *, violations = 0 AS passed, max(violations) OVER () > 0 AS blocked FROM counts
