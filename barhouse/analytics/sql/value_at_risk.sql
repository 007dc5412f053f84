-- Value at risk and expected shortfall from the 100 returns before each bar.
WITH steps AS (
    SELECT symbol, price_date,
        close_ticks / lag(close_ticks) OVER (PARTITION BY symbol ORDER BY price_date) - 1 AS daily_return
    FROM (${operators/raw_bars})
),
pasts AS (
    SELECT *, list_sort(list(daily_return) OVER earlier)[1:5] AS worst
    FROM steps
    WINDOW earlier AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
    QUALIFY count(daily_return) OVER earlier = 100
)
SELECT symbol, price_date, daily_return, -worst[5] AS var_95, -list_avg(worst) AS shortfall_95,
    daily_return < worst[5] AS breach
FROM pasts
