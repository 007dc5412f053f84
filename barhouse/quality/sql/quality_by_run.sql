-- The row-level checks of each run.
WITH verdicts AS (
    SELECT run_date, symbol, unnest([1, 2, 3, 4, 6, 9, 10, 11, 14]) AS check_id,
        unnest([
            symbol IS NOT NULL, price_date IS NOT NULL, close_price > 0, high_price >= low_price, open_price > 0,
            close_price BETWEEN 0.01 AND 10000, high_price >= close_price, low_price <= close_price,
            volume < 10000000000
        ]) AS holds
    FROM (SELECT DISTINCT * FROM fetched_bars)
),
counts AS (
    SELECT run_date, check_id, count(*) AS records, count(*) FILTER (holds IS NOT TRUE) AS violations,
        count(DISTINCT symbol) FILTER (holds IS NOT TRUE) AS symbols_affected, violations / records AS violation_rate
    FROM verdicts
    GROUP BY run_date, check_id
)
SELECT *, lag(violation_rate) OVER (PARTITION BY check_id ORDER BY run_date) AS previous_rate,
    coalesce(violations > 0 AND previous_rate = 0, false) AS newly_failing
FROM counts
