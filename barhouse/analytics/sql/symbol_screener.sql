-- One line per watched symbol.
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY age) AS recency
    FROM (SELECT *, (SELECT max(loaded_at)::DATE FROM raw_prices) - price_date AS age FROM (${operators/raw_bars}))
    WHERE age >= 0
),
lines AS (
    SELECT symbol, sector, max(price_date) AS last_date, arg_min(close_price, age) AS last_close,
        arg_min(close_ticks, age) / arg_min(close_ticks, age) FILTER (age >= 30) - 1 AS return_30d,
        arg_min(close_ticks, age) / arg_min(close_ticks, age) FILTER (age >= 91) - 1 AS return_91d,
        arg_min(close_ticks, age) / arg_min(close_ticks, age) FILTER (age >= 365) - 1 AS return_365d,
        CASE WHEN max(high_price) FILTER (recency <= 252) > 0
            THEN last_close / max(high_price) FILTER (recency <= 252) END AS share_of_high
    FROM aged JOIN watchlist USING (symbol)
    GROUP BY symbol, sector
)
SELECT *, CASE WHEN sector IS NOT NULL AND return_91d IS NOT NULL
    THEN rank() OVER (PARTITION BY sector ORDER BY return_91d DESC NULLS LAST) END AS sector_rank
FROM lines
