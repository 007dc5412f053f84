-- Each symbol's streaks by direction.
WITH marked AS (
    SELECT *, max(price_date) OVER (PARTITION BY symbol) AS last_date,
        row_number() OVER (PARTITION BY symbol ORDER BY price_date)
            - row_number() OVER (PARTITION BY symbol, price_direction ORDER BY price_date) AS stretch
    FROM (SELECT *, ${operators/direction} AS price_direction FROM (${operators/raw_bars}))
),
stretches AS (
    SELECT symbol, price_direction, count(*) AS size, min(price_date) AS began, max(price_date) AS ended,
        max(price_date) = max(last_date) AS ongoing
    FROM marked
    GROUP BY symbol, price_direction, stretch
)
SELECT symbol, price_direction, count(*) AS streaks, sum(size)::BIGINT AS bars, max(size) AS longest,
    first(began ORDER BY size DESC, began) AS longest_start, first(ended ORDER BY size DESC, began) AS longest_end,
    coalesce(max(size) FILTER (ongoing), 0) AS current_length
FROM stretches
GROUP BY symbol, price_direction
