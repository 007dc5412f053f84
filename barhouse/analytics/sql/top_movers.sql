-- The three leader boards of each date.
WITH bars AS (
    SELECT price_date, symbol, close_price, CASE WHEN open_price > 0 THEN ${operators/pct_change} END AS pct_change,
        close_price::DECIMAL(19, 4) * volume AS traded_value
    FROM (${operators/raw_bars})
),
entries AS (
    SELECT *, 'active' AS board, traded_value AS score FROM bars
    UNION ALL SELECT *, 'gainers', pct_change FROM bars WHERE pct_change > 0
    UNION ALL SELECT *, 'losers', -pct_change FROM bars WHERE pct_change < 0
)
SELECT price_date, board,
    (row_number() OVER (PARTITION BY price_date, board ORDER BY score DESC, symbol))::INT AS place,
    symbol, close_price, pct_change, traded_value
FROM entries
QUALIFY place <= 10
