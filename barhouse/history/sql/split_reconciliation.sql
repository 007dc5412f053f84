-- Announced splits beside the price steps at their dates, and lasting jumps without an announcement.
WITH steps AS (
    SELECT symbol, price_date, lag(price_date) OVER history AS previous_date, close_ticks AS this,
        lag(close_ticks, 2) OVER history AS earlier, lag(close_ticks) OVER history AS prior,
        lead(close_ticks) OVER history AS later
    FROM (${operators/raw_bars})
    WINDOW history AS (PARTITION BY symbol ORDER BY price_date)
),
judged AS (
    SELECT symbol, price_date, previous_date,
        (
            SELECT product(ratio) FROM (${history/announced_splits})
            WHERE split_symbol = symbol AND split_date > previous_date AND split_date <= price_date
        ) AS announced,
        prior / this AS observed_ratio,
        earlier + later IS NOT NULL AND (
            least(earlier, prior) / greatest(this, later) >= 1.4 OR least(this, later) / greatest(earlier, prior) >= 1.4
        ) AS jumped
    FROM steps
)
SELECT symbol, price_date, previous_date, announced AS announced_ratio, observed_ratio,
    CASE WHEN announced IS NULL THEN 'unannounced'
        WHEN observed_ratio / announced BETWEEN 1 / 1.2 AND 1.2 THEN 'confirmed' ELSE 'contradicted' END AS status
FROM judged
WHERE announced IS NOT NULL OR jumped
