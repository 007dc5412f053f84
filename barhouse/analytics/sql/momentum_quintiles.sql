-- Monthly fifths by six-month return.
WITH closes AS (
    SELECT symbol, date_trunc('month', price_date)::DATE AS month_start, arg_max(close_ticks, price_date) AS ticks
    FROM (${operators/raw_bars})
    GROUP BY 1, 2
),
moves AS (
    SELECT now.symbol, now.month_start, now.ticks / past.ticks - 1 AS momentum, later.ticks / now.ticks - 1 AS ahead
    FROM closes now
    JOIN closes past ON past.symbol = now.symbol AND past.month_start = now.month_start - INTERVAL 6 MONTHS
    LEFT JOIN closes later ON later.symbol = now.symbol AND later.month_start = now.month_start + INTERVAL 1 MONTH
),
fifths AS (
    SELECT *, count(*) OVER (PARTITION BY month_start) AS n,
        (1 + 5 * (row_number() OVER (PARTITION BY month_start ORDER BY momentum, symbol) - 1) // n)::INT AS quintile
    FROM moves
)
SELECT month_start, quintile, count(*) AS symbols, count(ahead) AS followed,
    median(momentum) AS median_momentum, median(ahead) AS median_forward
FROM fifths
WHERE n >= 5
GROUP BY month_start, quintile
